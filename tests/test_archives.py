"""Real gzip archives: line numbers, backfill of missing hours, and the stream of landing files."""

import contextlib
import datetime as dt
import gzip
import io
import json

from pyspark.sql import functions as F
from eventloom.sources.archive import read_archive_files
from eventloom.sources.listing import LANDING_BUCKET
from eventloom.sources.warehouse import of_files

AS_OF = "2024-06-29T00:00:00Z"


def event(event_id: int, hour: int) -> str:
    """A made-up valid event."""
    return json.dumps({
        "id": str(event_id), "type": "WatchEvent", "actor": {"id": 5, "login": "ada"}, "repo": {"id": 7, "name": "a/b"},
        "payload": {}, "public": True, "created_at": f"2024-06-20T{hour:02d}:00:00Z",
    })


def land(folder, hour: int, lines: list[str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"2024-06-20-{hour}.json.gz"
    path.write_bytes(gzip.compress("".join(f"{x}\n" for x in lines).encode()))
    return str(path)


def test_line_numbers_are_places_in_the_file(spark, tmp_path):
    """Made-up lines, some blank and some with a carriage return or another separator inside."""
    lines = {h: ["" if i % 5 == 3 else f"{h}-{i}\r" if i % 5 == 1 else f"{h} {i}" for i in range(h * 4000)] for h in range(6)}
    paths = [land(tmp_path, h, own) for h, own in lines.items()]
    for some in (paths, paths[2:3], paths[::-1]):
        got = {(r.source_file, r.line_no): r.line for r in read_archive_files(spark, some).collect()}
        names = {p.rsplit("/", 1)[1] for p in some}
        assert got == {(f"2024-06-20-{h}.json.gz", i): x for h, own in lines.items() for i, x in enumerate(own) if f"2024-06-20-{h}.json.gz" in names}


def test_replacing_files_reads_only_their_partitions(spark, tmp_path):
    files = spark.createDataFrame([("a.gz",)], "source_file string")
    spark.range(3).select(F.lit("x").alias("event_type"), F.concat(F.lit("a.g"), F.chr(F.col("id") + 120)).alias("source_file")).write.partitionBy("source_file").parquet(str(tmp_path / "t"))
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        of_files(spark.read.parquet(str(tmp_path / "t")), files).explain("formatted")
    filters = next(x for x in plan.getvalue().splitlines() if "PartitionFilters" in x)
    assert "source_file" in filters and "a.gz" in filters
