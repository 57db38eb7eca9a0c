"""Reading raw CSV export files into typed posts, and finding damaged records.

The export files have a header line, comma-separated fields, quoted fields
that may hold commas, quotes and line feeds, and a quote escaped by doubling
it.  Fields bind to the eighteen raw columns by position.

Spark's CSV reader splits the records (in multi-line mode, so quoted line
feeds survive) and every field is read as a string.  Typing is then done
with explicit, strict rules rather than the reader's lenient casts:

* an empty field, quoted or not, is null; other strings are kept verbatim;
* an integer is an optional minus sign and digits within the column's range;
* a time is ``YYYY-MM-DD HH:MM:SS`` with an optional 1-6 digit fraction,
  naming a real instant, read as UTC.

Anything else becomes null, and the rest of the row survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postpulse.schema import INTEGER_COLUMNS, LONG_COLUMNS, RAW_COLUMNS, RAW_POSTS, TIME_COLUMNS

TIME_FORMAT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
INTEGER_FORMAT = r"^-?\d+\z"
FIELD_COUNT = len(RAW_COLUMNS)

STRING_FIELDS = StructType([StructField(c, StringType()) for c in RAW_COLUMNS])

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
}

# Part of a quoted field; a doubled quote inside ends one part and starts the next.
QUOTED_FIELD = r'"[^"]*"'


def _present(field: Column) -> Column:
    return F.when(field != "", field)


def parse_time(field: Column) -> Column:
    """A strict UTC timestamp, or null."""
    candidate = F.when(field.rlike(TIME_FORMAT), F.concat(field, F.lit("Z")))
    return candidate.try_cast("timestamp")


def parse_integer(field: Column, spark_type: str) -> Column:
    """A strict integer of ``spark_type`` (``int`` or ``bigint``), or null when invalid or out of range."""
    return F.when(field.rlike(INTEGER_FORMAT), field.try_cast(spark_type))


def type_fields(strings: DataFrame, *keep: str) -> DataFrame:
    """Turn eighteen string fields into the typed raw schema, with further columns to ``keep``."""
    cols = []
    for f in RAW_POSTS.fields:
        raw = _present(F.col(f.name))
        if f.name in TIME_COLUMNS:
            cols.append(parse_time(raw).alias(f.name))
        elif f.name in INTEGER_COLUMNS:
            cols.append(parse_integer(raw, "int").alias(f.name))
        elif f.name in LONG_COLUMNS:
            cols.append(parse_integer(raw, "bigint").alias(f.name))
        else:
            cols.append(raw.alias(f.name))
    return strings.select(*cols, *keep)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder (or glob) of export CSV files into typed raw posts.

    The first record of each file is a header and is skipped whatever it says.
    """
    strings = spark.read.options(**CSV_OPTIONS).schema(STRING_FIELDS).csv(path)
    return type_fields(strings)


def field_count(record: Column) -> Column:
    """Number of comma-separated fields of one CSV record (quoted commas excluded)."""
    unquoted = F.regexp_replace(record, QUOTED_FIELD, "")
    return F.size(F.split(unquoted, ",", -1))


def quarantine_reasons(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Add ``reason``: the first defect that the permissive reader would hide, or null.

    ``field_count``: not exactly eighteen fields; ``bad_time``: a non-empty
    time field that is not a valid time; ``bad_integer``: a non-empty integer
    field that is not a valid integer for its column.
    """
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "multiLine", "enforceSchema")}
    parsed = F.from_csv(F.col(record_col), STRING_FIELDS.simpleString(), options)
    fields = {c: _present(parsed[c]) for c in RAW_COLUMNS}
    bad_time = F.lit(False)
    for c in TIME_COLUMNS:
        bad_time = bad_time | (fields[c].isNotNull() & parse_time(fields[c]).isNull())
    bad_integer = F.lit(False)
    for c in INTEGER_COLUMNS:
        bad_integer = bad_integer | (fields[c].isNotNull() & parse_integer(fields[c], "int").isNull())
    for c in LONG_COLUMNS:
        bad_integer = bad_integer | (fields[c].isNotNull() & parse_integer(fields[c], "bigint").isNull())
    reason = (
        F.when(field_count(F.col(record_col)) != FIELD_COUNT, F.lit("field_count"))
        .when(bad_time, F.lit("bad_time"))
        .when(bad_integer, F.lit("bad_integer"))
    )
    return records.withColumn("reason", reason)


def quarantine_export_records(records: DataFrame) -> DataFrame:
    """Data records (``record_no >= 1``) with a defect, as ``file_name, record_no, reason``."""
    data = records.where(F.col("record_no") >= 1)
    return (
        quarantine_reasons(data)
        .where(F.col("reason").isNotNull())
        .select("file_name", "record_no", "reason")
    )
