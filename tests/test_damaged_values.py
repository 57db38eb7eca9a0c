from pyspark.sql import functions as F

from postpulse.functions.hashtags import parse_tag_texts
from postpulse.operators.annotations import valid_votes
from postpulse.sources.export_csv import INTEGER_FORMAT, QUOTED_FIELD


def test_surrogate_escapes_join_or_count_as_damage():
    # Made-up damaged tag lists.
    assert parse_tag_texts(r"[{'text': '\ud83d\ude00'}]") == ["\U0001f600"]
    assert parse_tag_texts(r"[{'text': '\ud83d'}]") is None


def test_labels_are_trimmed_of_all_white_space(spark):
    rows = spark.sql("select 1L tweetid, 7 annotator_id, timestamp'2025-03-01' annotated_at, concat(' positive', char(9)) label")
    assert [r.label for r in valid_votes(rows).collect()] == ["POSITIVE"]


def test_integers_end_with_their_digits_and_long_quoted_fields_are_counted(spark):
    row = spark.range(1).select(
        F.concat(F.lit("12"), F.lit("\n")).rlike(INTEGER_FORMAT).alias("line_feed"), F.lit("-12").rlike(INTEGER_FORMAT).alias("plain"),
        F.regexp_replace(F.concat(F.lit('a,"'), F.repeat(F.lit('""'), 20000), F.lit('",b')), QUOTED_FIELD, "").alias("left"),
    ).first()
    assert (row.line_feed, row.plain, row.left) == (False, True, "a,,b")
