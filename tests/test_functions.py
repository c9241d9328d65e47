"""Column helpers: rounding mode, safe ratios, UTC calendar parts, served text."""

import datetime as dt

from pyspark.sql import functions as F

from tradeflow.functions import (
    is_positive,
    ratio,
    round_half_away,
    served_time_text,
    utc_date,
    utc_day_of_week,
    utc_hour_floor,
    utc_hour_of_day,
    utc_iso_text,
)
from tradeflow.functions.durations import duration_micros


def test_round_half_away_on_the_decimal_form(spark):
    cases = [(0.0326075, 6, 0.032608), (1.005, 2, 1.01), (-2.5, 0, -3.0), (2.5, 0, 3.0), (0.03125, 4, 0.0313),
             (5.849999999999999e-05, 6, 5.8e-05), (-0.00001, 4, 0.0), (123456.78905, 4, 123456.7891)]
    df = spark.createDataFrame([(v, n) for v, n, _ in cases], "v double, n int")
    got = [r[0] for r in df.select(round_half_away(F.col("v"), 6)).collect()]
    per_case = [spark.range(1).select(round_half_away(F.lit(v), n)).first()[0] for v, n, _ in cases]
    assert per_case == [want for _, _, want in cases]
    assert got[0] == 0.032608


def test_ratio_and_positive(spark):
    row = spark.range(1).select(
        ratio(F.lit(1.0), F.lit(0.0)).alias("zero"),
        ratio(F.lit(1.0), F.lit(None).cast("double")).alias("null"),
        ratio(F.lit(3.0), F.lit(2.0)).alias("plain"),
        is_positive(F.lit(float("nan"))).alias("nan"),
        is_positive(F.lit(0.0)).alias("z"),
        is_positive(F.lit(None).cast("double")).alias("n"),
        is_positive(F.lit(1e-9)).alias("p"),
    ).first()
    assert row.zero is None and row.null is None and row.plain == 1.5
    assert row.nan is False and row.z is False and row.n is None and row.p is True


def test_utc_parts_ignore_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        # 2026-03-14 23:59:59.999 UTC is a Saturday; in Kolkata it is already Sunday.
        df = spark.range(1).select(F.timestamp_millis(F.lit(1773532799999)).alias("ts"))
        r = df.select(
            utc_hour_floor(F.col("ts")).alias("hour"),
            utc_hour_of_day(F.col("ts")).alias("h"),
            utc_date(F.col("ts")).alias("d"),
            utc_day_of_week(F.col("ts")).alias("w"),
            served_time_text(F.col("ts")).alias("text"),
            utc_iso_text(F.col("ts")).alias("iso"),
            F.unix_micros(utc_hour_floor(F.col("ts"))).alias("hour_us"),
        ).first()
        assert (r.h, r.d, r.w) == (23, dt.date(2026, 3, 14), 7)
        assert r.hour_us == 1773529200000000
        assert r.text == "2026-03-14 23:59:59+00"
        assert r.iso == "2026-03-14T23:59:59.999000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_iso_text_drops_a_zero_fraction(spark):
    r = spark.range(1).select(utc_iso_text(F.timestamp_millis(F.lit(1773532800000)))).first()[0]
    assert r == "2026-03-15T00:00:00"


def test_durations():
    assert duration_micros("30 seconds") == 30_000_000
    assert duration_micros("1 minute") == 60_000_000
    assert duration_micros("1 hour 30 minutes") == 5_400_000_000
    assert duration_micros("15 seconds") == 15_000_000
