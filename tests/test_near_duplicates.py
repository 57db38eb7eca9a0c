import datetime
from postpulse.operators.reports import rolling_sentiment_7d


def test_rolling_counts_cover_seven_days_and_absent_labels(spark):
    day = datetime.date
    rows = [(day(2025, 3, 1), "POSITIVE"), (day(2025, 3, 1), "POSITIVE"), (day(2025, 3, 7), "NEUTRAL"), (day(2025, 3, 8), "POSITIVE")]
    found = rolling_sentiment_7d(spark.createDataFrame(rows, "date date, sentiment string")).collect()
    assert {(r.date.day, r.sentiment): r["count"] for r in found} == {
        (1, "POSITIVE"): 2, (1, "NEUTRAL"): 0, (1, "NEGATIVE"): 0, (7, "POSITIVE"): 2, (7, "NEUTRAL"): 1, (7, "NEGATIVE"): 0,
        (8, "POSITIVE"): 1, (8, "NEUTRAL"): 1, (8, "NEGATIVE"): 0,
    }
