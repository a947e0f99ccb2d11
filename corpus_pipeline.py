"""Pipeline from raw documents to packed training sequences.

Each stage reads what the stage before it kept, from Parquet in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventloom.llm.decontamination import drop_contaminated
from eventloom.llm.line_templates import drop_recurring_lines
from eventloom.llm.packing import pack_documents
from eventloom.llm.quality import drop_poor_documents
from eventloom.llm.simhash import keep_one_of_each_group
from eventloom.session import materialize

STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", drop_recurring_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
