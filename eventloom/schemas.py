"""Table schemas of the event warehouse, the operational tables and the discussion tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Issue label record carried by issue events.
LABEL = StructType(
    [
        StructField("id", LongType()),
        StructField("node_id", StringType()),
        StructField("url", StringType()),
        StructField("name", StringType()),
        StructField("color", StringType()),
        StructField("default", BooleanType()),
        StructField("description", StringType()),
    ]
)
LABELS = ArrayType(LABEL)

# The flat event table: 25 nullable columns, appended by every load.
FLAT_EVENT = StructType(
    [
        StructField("event_id", StringType()),
        StructField("event_type", StringType()),
        StructField("created_at", TimestampType()),
        StructField("actor_id", LongType()),
        StructField("actor_login", StringType()),
        StructField("actor_display_login", StringType()),
        StructField("actor_gravatar_id", StringType()),
        StructField("actor_url", StringType()),
        StructField("actor_avatar_url", StringType()),
        StructField("actor_type", StringType()),
        StructField("actor_site_admin", BooleanType()),
        StructField("repo_id", LongType()),
        StructField("repo_name", StringType()),
        StructField("repo_url", StringType()),
        StructField("public", BooleanType()),
        StructField("payload_ref", StringType()),
        StructField("payload_ref_type", StringType()),
        StructField("payload_push_id", LongType()),
        StructField("payload_size", LongType()),
        StructField("payload_distinct_size", LongType()),
        StructField("payload_head", StringType()),
        StructField("payload_before", StringType()),
        StructField("payload_issue_labels", LABELS),
        StructField("etl_create_ts", TimestampType()),
        StructField("etl_create_id", StringType()),
    ]
)
FLAT_COLUMNS = [f.name for f in FLAT_EVENT.fields]

# Columns of the deduplicated staging view.
STAGING_COLUMNS = [
    "event_id",
    "event_type",
    "created_at",
    "actor_login",
    "actor_id",
    "repo_name",
    "repo_id",
    "payload_ref",
    "payload_size",
    "payload_distinct_size",
    "payload_issue_labels",
    "etl_create_ts",
]

# Raw archive lines as stored in a line table: one row per text line of an hourly archive.
ARCHIVE_LINE = StructType(
    [
        StructField("source_file", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)

FILE_LISTING = StructType(
    [
        StructField("bucket", StringType()),
        StructField("name", StringType()),
        StructField("size", LongType()),
        StructField("updated", TimestampType()),
    ]
)

LOG_RESOURCE = StructType(
    [
        StructField("type", StringType()),
        StructField(
            "labels",
            StructType([StructField("service_name", StringType()), StructField("job_name", StringType())]),
        ),
    ]
)

PIPELINE_LOG = StructType(
    [
        StructField("insert_id", StringType()),
        StructField("log_name", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("severity", StringType()),
        StructField("textPayload", StringType()),
        StructField("resource", LOG_RESOURCE),
    ]
)

# A discussion item as the poller writes it; absent keys are NULL.
DISCUSSION_ITEM = StructType(
    [
        StructField("id", LongType()),
        StructField("by", StringType()),
        StructField("time", LongType()),
        StructField("type", StringType()),
        StructField("title", StringType()),
        StructField("url", StringType()),
        StructField("text", StringType()),
        StructField("score", LongType()),
        StructField("descendants", LongType()),
        StructField("parent", LongType()),
        StructField("kids", ArrayType(LongType())),
        StructField("dead", BooleanType()),
        StructField("deleted", BooleanType()),
        StructField("parts", ArrayType(LongType())),
        StructField("poll", LongType()),
    ]
)
DISCUSSION_DOCUMENT = StructType(
    [
        StructField("stories", ArrayType(DISCUSSION_ITEM)),
        StructField("comments", ArrayType(DISCUSSION_ITEM)),
        StructField("fetched_at", StringType()),
    ]
)

DEAD_LETTER = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("original_event", StringType()),
        StructField("error_message", StringType()),
        StructField("error_type", StringType()),
        StructField("retryable", BooleanType()),
        StructField("source", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("retry_count", IntegerType()),
        StructField("max_retries", IntegerType()),
        StructField("context", MapType(StringType(), StringType())),
    ]
)

FILE_AUDIT = StructType(
    [
        StructField("source_file", StringType()),
        StructField("records_in", LongType()),
        StructField("records_out", LongType()),
        StructField("errors", LongType()),
        StructField("rules_failed", LongType()),
        StructField("warnings", LongType()),
        StructField("success", BooleanType()),
    ]
)

# Storage columns the partitioned event table adds to the 25 flat columns.
STORAGE_COLUMNS = StructType(
    [
        StructField("event_date", DateType()),
        StructField("source_hour", TimestampType()),
        StructField("source_file", StringType()),
    ]
)

# Keyed dimension tables.
REPOSITORY = StructType(
    [
        StructField("repo_id", LongType()),
        StructField("repo_name", StringType()),
        StructField("owner_id", LongType()),
        StructField("owner_name", StringType()),
        StructField("description", StringType()),
        StructField("language", StringType()),
        StructField("created_at", TimestampType()),
        StructField("updated_at", TimestampType()),
        StructField("pushed_at", TimestampType()),
        StructField("size", LongType()),
        StructField("stargazers_count", LongType()),
        StructField("watchers_count", LongType()),
        StructField("forks_count", LongType()),
        StructField("open_issues_count", LongType()),
        StructField("has_issues", BooleanType()),
        StructField("has_wiki", BooleanType()),
        StructField("has_pages", BooleanType()),
        StructField("has_projects", BooleanType()),
        StructField("is_fork", BooleanType()),
        StructField("default_branch", StringType()),
        StructField("license", StringType()),
        StructField("topics", ArrayType(StringType())),
        StructField("last_updated", TimestampType()),
    ]
)

USER = StructType(
    [
        StructField("user_id", LongType()),
        StructField("login", StringType()),
        StructField("name", StringType()),
        StructField("email", StringType()),
        StructField("bio", StringType()),
        StructField("location", StringType()),
        StructField("blog", StringType()),
        StructField("company", StringType()),
        StructField("type", StringType()),
        StructField("followers_count", LongType()),
        StructField("following_count", LongType()),
        StructField("public_repos_count", LongType()),
        StructField("public_gists_count", LongType()),
        StructField("created_at", TimestampType()),
        StructField("updated_at", TimestampType()),
        StructField("site_admin", BooleanType()),
        StructField("hireable", BooleanType()),
        StructField("twitter_username", StringType()),
        StructField("last_updated", TimestampType()),
    ]
)

# Event types known to the processor; anything else is reported but kept.
KNOWN_EVENT_TYPES = [
    "PushEvent",
    "CreateEvent",
    "DeleteEvent",
    "WatchEvent",
    "IssuesEvent",
    "IssueCommentEvent",
    "PullRequestEvent",
    "PullRequestReviewEvent",
    "PullRequestReviewCommentEvent",
    "ForkEvent",
    "ReleaseEvent",
    "MemberEvent",
    "GollumEvent",
    "CommitCommentEvent",
    "TeamAddEvent",
    "ProtectBranchEvent",
    "PublicEvent",
    "DiscussionEvent",
]

# Lineage stamp written by the processor.
PROCESSOR_ID = "GITHUB_PROCESSOR"
