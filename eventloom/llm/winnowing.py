"""Document fingerprints by winnowing, with DataFrame functions only.

A text is cut into units (words, long ones in pieces), every run of ``GRAM`` units is
hashed, and of every ``WINDOW`` successive hashes the smallest is chosen, the
rightmost one among equals.  Two texts that share GRAM + WINDOW - 1 units in a row
therefore share a chosen hash.  Hashes and positions are packed into one number
each, so that the smallest number of a window is the right choice, and window
minima double their reach from step to step instead of reading a window anew.

To find each document's successor, documents are dealt into ranges of ids that
follow the data, and the first document of every range is sent to the range
before it as well, so no sort has to see all documents in one task.

Defined cases: null texts count as empty, and an empty text has an empty
fingerprint; two empty fingerprints are alike (1.0).  A text of fewer than GRAM
units has one hash.  Rows without an id have no successor and are edited with
nothing.  Rows that share an id follow each other in the order of their texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.frames import table

GRAM, WINDOW = 4, 8  # powers of two
UNIT = r"(\S{1,8})"
RANGE_BYTES, MOST_RANGES = 1 << 21, 10_000  # text that one task holds in order, and ranges at most
LOW = 0x7FFFFFFF  # bits that hold a position


def _shifted(values: Column, by: int) -> Column:
    return F.slice(values, by + 1, LOW)


def add_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add array column ``name``: the chosen hashes of column ``text``, each packed with its position, in order."""
    df = df.withColumn(name, F.transform(F.regexp_extract_all(text, F.lit(UNIT), 1), lambda u: F.xxhash64(u)))
    df = df.withColumn(f"{name}_size", F.size(name))
    reach = 1
    while reach < GRAM:
        df = df.withColumn(name, F.zip_with(name, _shifted(F.col(name), reach), lambda a, b: F.xxhash64(a, b)))
        reach *= 2
    grams = F.slice(name, 1, F.greatest(F.col(f"{name}_size") - (GRAM - 1), F.lit(1)))
    df = df.withColumn(name, F.transform(grams, lambda h, i: h.bitwiseAND(F.lit(~LOW)).bitwiseOR(F.lit(LOW) - i)))
    reach = 1
    while reach < WINDOW:
        df = df.withColumn(name, F.zip_with(name, _shifted(F.col(name), reach), lambda a, b: F.least(a, b)))
        reach *= 2
    whole = F.greatest(F.col(f"{name}_size") - (GRAM - 1) - (WINDOW - 1), F.lit(1))
    return df.withColumn(name, F.array_distinct(F.slice(name, 1, whole))).drop(f"{name}_size")


def hashes(prints: Column) -> Column:
    return F.transform(prints, lambda p: F.shiftright(p, 31))


def positions(prints: Column) -> Column:
    """Index of each chosen hash's first unit."""
    return F.transform(prints, lambda p: (F.lit(LOW) - p.bitwiseAND(F.lit(LOW))).cast("int"))


def text_of(prints: Column) -> Column:
    """The chosen hashes as hexadecimal numbers, in order."""
    return F.array_join(F.transform(prints, lambda p: F.hex(F.shiftright(p, 31).bitwiseAND(F.lit((1 << 33) - 1)))), "-")


def likeness(a: str, b: str) -> Column:
    """Share of the hashes of two hash lists that both have."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)


def range_starts(docs: DataFrame) -> list[int]:
    """First ids of ranges that hold about ``RANGE_BYTES`` of text each, but for longer documents."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = min(MOST_RANGES, size // RANGE_BYTES + 1)
    return sorted(set(docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(ranges)], 10 * MOST_RANGES)).first()[0] or []))


def with_successor(docs: DataFrame) -> tuple[DataFrame, Window]:
    """Documents (doc_id, text) dealt into id ranges, guests from the next range included, and the window that orders them."""
    starts = range_starts(docs)
    ranges, each = max(len(starts), 1), math.isqrt(len(starts)) + 1
    listed = lambda ids: (F.split(F.lit(",".join(map(str, ids))), ",") if ids else F.array()).cast("array<long>")
    first = listed(starts)
    # The range of an id is looked up in two steps: among every ``each``-th start, and then among those that follow it.
    passed = lambda own: F.size(F.filter(own, lambda s: s <= F.col("doc_id")))
    group = F.greatest(passed(listed(starts[::each])), F.lit(1)) - 1
    at = (group * each + passed(F.slice(first, group * each + 1, F.lit(each)))).cast("int")
    before = F.when(at > 1, at - 1).otherwise(len(starts))
    own = F.struct(at.alias("range"), F.lit(False).alias("guest"), F.lit(False).alias("again"))
    guest = F.struct(before.alias("range"), F.lit(True).alias("guest"), (at == 1).alias("again"))
    alone = F.struct((-1 - F.pmod(F.xxhash64("text"), F.lit(ranges))).cast("int").alias("range"), F.lit(False).alias("guest"), F.lit(False).alias("again"))
    places = F.when(F.col("doc_id").isNull(), F.array(alone)).when(F.array_contains(first, F.col("doc_id")), F.array(own, guest)).otherwise(F.array(own))
    dealt = docs.withColumn("place", F.explode(places)).select("doc_id", "text", "place.*")
    return dealt, Window.partitionBy("range").orderBy("again", "doc_id", "text")


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited form, whose last quarter comes from the next document.

    ``positions`` tells where each hash of ``fingerprint`` starts, in units.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    dealt, order = with_successor(rows)
    known = F.col("doc_id").isNotNull()
    # Texts are dealt out once, and hashed where they have arrived: the second window finds them in order.
    df = dealt.withColumn("next", F.when(known, F.lead("text").over(order)))
    df = add_fingerprint(df, "text", "prints").withColumn("hashes", hashes(F.col("prints")))
    df = df.withColumn("next_hashes", F.when(known, F.lead("hashes").over(order))).where("not guest")
    df = df.withColumn("n_chars", F.length("text")).withColumn("cut", F.floor(F.col("n_chars") / 4).cast("int"))
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - F.col("cut")), F.substring(F.coalesce("next", F.lit("")), F.lit(1), F.col("cut")))
    df = add_fingerprint(df.withColumn("edited", edited), "edited", "edited_prints").withColumn("edited_hashes", hashes(F.col("edited_prints")))
    df = df.withColumn("next_hashes", F.coalesce("next_hashes", F.array().cast("array<long>")))
    return df.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        text_of(F.col("prints")).alias("fingerprint"),
        text_of(F.col("edited_prints")).alias("edited_fingerprint"),
        likeness("hashes", "edited_hashes").alias("near_edited"),
        likeness("hashes", "next_hashes").alias("near_next"),
        positions(F.col("prints")).alias("positions"),
    )


def document_fingerprints(spark, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents."""
    return fingerprint_documents(table(spark, tables_dir, "documents"))
