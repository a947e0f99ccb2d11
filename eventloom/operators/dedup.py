"""Latest row per key: the deduplicated staging view and keyed merges.

Deduplication shuffles once on the key.  Spark inserts a per-partition group
limit before that shuffle (``WindowGroupLimit``), so repeated copies inside a
map task are dropped before they are sent.  Keys are event ids, which have at
most a few copies, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.schemas import STAGING_COLUMNS


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (put descending columns with nulls last)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def newest_version_order() -> list[Column]:
    """Latest load stamp first, a missing stamp counting as oldest; then the later event time."""
    return [F.col("etl_create_ts").desc_nulls_last(), F.col("created_at").desc_nulls_last()]


def dedup_events(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per non-NULL ``event_id``, the most recently loaded copy winning, narrowed to the view's columns."""
    cols = columns if columns is not None else STAGING_COLUMNS
    keyed = events.where(F.col("event_id").isNotNull())
    return latest_per_key(keyed, ["event_id"], newest_version_order()).select(*cols)


def dedup_within_days(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Deduplicate per UTC day of ``created_at``.

    Correct only when every copy of an event shares its ``created_at``, as
    redeliveries do; it lets a partitioned table be deduplicated one day at a
    time, with the shuffle co-partitioned by day.
    """
    cols = columns if columns is not None else STAGING_COLUMNS
    keyed = events.where(F.col("event_id").isNotNull()).withColumn("event_date", F.to_date("created_at"))
    return latest_per_key(keyed, ["event_date", "event_id"], newest_version_order()).select("event_date", *cols)
