"""Reading the discussion poller's files, one JSON document for each fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.schemas import DISCUSSION_DOCUMENT, DISCUSSION_ITEM

SECTIONS = ["stories", "comments"]


def read_discussion_documents(spark: SparkSession, paths: str | list[str], mode: str = "FAILFAST") -> DataFrame:
    """One row for each item in the documents' two lists, with the list's name and the document's fetch time.

    A document may span many lines; each file is read by one task.  ``fetched_at`` carries
    no zone and means UTC.  A file that is no JSON document stops the job, unless ``mode``
    is ``PERMISSIVE``, which leaves it out.
    """
    documents = spark.read.schema(DISCUSSION_DOCUMENT).option("multiLine", "true").option("mode", mode).json(paths)
    lists = F.array(*[F.struct(F.lit(name).alias("section"), F.col(name).alias("items")) for name in SECTIONS])
    return (
        documents.select(F.to_timestamp("fetched_at").alias("fetched_at"), F.inline(lists))
        .select("fetched_at", "section", F.explode("items").alias("item"))
        .select("section", *[F.col(f"item.{name}").alias(name) for name in DISCUSSION_ITEM.names], "fetched_at")
    )
