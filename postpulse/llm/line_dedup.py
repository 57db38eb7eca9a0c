"""Removal of repeated lines, exact or within a few edits, across all documents.

A segment-partition edit join finds the near repeats.  Cut into ``max_edits + 1``
segments, a line shares at least one segment with any line within ``max_edits``
edits, shifted by no more than the edits before it.  So each line is indexed
under its length and segments and probes the same index with the matching
substrings for its own and slightly shorter lengths.  Only lines that meet
another one there are compared, by banded edit distance.

All steps are DataFrame operations.  Equal lines are one row from the start, and
near repeats are found by semi joins, so no group's pairs are written out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.scratch import Scratch

#: Slots of the bit table that tells most lines that met no other one.
SLOTS = 1 << 26


def segment_keys(line: Column, max_edits: int) -> Column:
    """Index keys of a line's own segments, then its further probes, as one array of longs."""
    parts, length = max_edits + 1, F.char_length(line)
    own, probes = [], []
    for shorter in range(parts):
        indexed = length - shorter
        for k in range(parts):
            low = F.floor(indexed * k / parts).cast("int")
            size = F.floor(indexed * (k + 1) / parts).cast("int") - low
            for shift in range(max(-k, shorter - (max_edits - k)), min(k, shorter + max_edits - k) + 1):
                key = F.xxhash64(indexed, F.lit(k), F.substring(line, low + 1 + shift, size))
                (probes if shorter or shift else own).append(key)
    return F.array(*own, *probes)


def probably_among(lines: DataFrame, hashes: DataFrame) -> DataFrame:
    """Rows of ``lines`` whose ``line_hash`` is in ``hashes``, and few others, found without a shuffle of ``lines``."""
    slot = F.pmod("line_hash", F.lit(SLOTS)) + 1
    number, place = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    # At most SLOTS bits, whatever the number of lines.
    table = hashes.groupBy(number.alias("number")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return lines.join(F.broadcast(table), (number == F.col("number")) & (F.getbit(byte, (place % 8).cast("int")) == 1), "left_semi")


def _near_repeats(distinct: DataFrame, lines: DataFrame, max_edits: int, scratch: Scratch) -> DataFrame:
    """``line_hash`` of the lines that are within ``max_edits`` of another line that comes first."""
    keyed = distinct.select("line_hash", F.posexplode("keys").alias("place", "key")).select(
        "line_hash", "key", (F.col("place") <= max_edits).alias("indexed")
    )
    shared = (
        keyed.groupBy("key").agg(F.min("line_hash").alias("low"), F.max("line_hash").alias("high"), F.max("indexed").alias("indexed"))
        .where("low < high and indexed").select("key")
    )
    met = scratch.save(keyed.join(shared, "key"))
    suspects = met.select("line_hash").distinct()
    texts = probably_among(lines.select("line_hash", "line"), met).join(suspects, "line_hash", "left_semi").dropDuplicates(["line_hash"])
    suspects = scratch.save(texts.join(distinct.select("line_hash", "first"), "line_hash"))
    rows = met.join(suspects, "line_hash")
    other = rows.select("key", *[F.col(c).alias(f"other_{c}") for c in ("indexed", "line", "first")])
    close = (F.col("other_first") < F.col("first")) & (F.levenshtein("line", "other_line", max_edits) >= 0)
    return (
        rows.join(other.where("other_indexed"), (rows.key == other.key) & close, "left_semi")
        .union(rows.where("indexed").join(other.where("not other_indexed"), (rows.key == other.key) & close, "left_semi"))
        .select("line_hash").distinct()
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = 1,
                        min_chars: int = 20, count_col: str = "lines_removed") -> DataFrame:
    """All rows and columns, the text without lines that repeat an earlier one, and how many went.

    A line goes if an equal line, or one within ``max_edits`` edits, comes before
    it in the order of id, text hash and line number, whether that one stays or
    not.  Lines of fewer than ``min_chars`` characters always stay.  Null and empty
    texts stay as they are; a text that loses all its lines becomes empty.
    Repeated rows (same id and text) count as one document and keep the same lines.
    An existing column named ``count_col`` is replaced.
    """
    scratch = Scratch(docs.sparkSession)
    text = F.col(text_col).cast("string")
    documents = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    lines = (
        documents.select("id", "text_hash", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where(F.char_length("line") >= min_chars).withColumn("line_hash", F.xxhash64("line"))
    )
    place = F.struct("id", "text_hash", "line_no")
    distinct = scratch.save(
        lines.select("line_hash", place.alias("place"), segment_keys(F.col("line"), max_edits).alias("keys"))
        .groupBy("line_hash").agg(F.min("place").alias("first"), F.first("keys").alias("keys"))
    )
    near = _near_repeats(distinct, lines, max_edits, scratch).withColumn("near", F.lit(True))
    repeats = (
        lines.select("line_hash", place.alias("place"))
        .join(distinct.select("line_hash", "first").join(near, "line_hash", "left"), "line_hash")
        .where("near or place != first")
        .groupBy(F.xxhash64("place.id").alias("id hash"), F.col("place.text_hash").alias("text hash"))
        .agg(F.collect_set("place.line_no").alias("repeated lines"))
    )
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, count_col)]
    all_lines = F.split(text, "\n")
    numbers = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "repeated lines")
    cleaned = F.when(F.col("repeated lines").isNull(), text).otherwise(
        F.array_join(F.transform(numbers, lambda n: F.get(all_lines, n)), "\n")
    )
    found = docs.withColumns({"id hash": F.xxhash64(F.col(id_col)), "text hash": F.xxhash64(text)}).join(
        repeats, ["id hash", "text hash"], "left"
    )
    removed = F.coalesce(F.size("repeated lines"), F.lit(0)).cast("long")
    result = found.select(*kept, cleaned.alias(text_col), removed.alias(count_col))
    return result.select(*[F.col(f"`{c}`") for c in docs.columns if c != count_col], count_col)
