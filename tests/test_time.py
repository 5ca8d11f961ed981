"""UTC calendar buckets do not follow the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from changefeed.functions.time import utc_date, utc_hour, utc_week


def test_buckets_are_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        # 2026-03-02 01:30 UTC is still 2026-03-01 in Sao Paulo.
        df = spark.createDataFrame([(1772415000000,)], "ms long").select(
            F.timestamp_millis("ms").alias("ts"))
        r = df.select(utc_date(F.col("ts")).alias("d"), utc_week(F.col("ts")).alias("w"),
                      F.unix_micros(utc_hour(F.col("ts"))).alias("h")).first()
        assert r.d == dt.date(2026, 3, 2)
        assert r.w == dt.date(2026, 3, 2)
        assert r.h == 1772413200000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_week_starts_on_monday(spark):
    days = [dt.datetime(2026, 3, d, 12, tzinfo=dt.timezone.utc) for d in range(1, 15)]
    df = spark.createDataFrame([(int(x.timestamp() * 1000),) for x in days], "ms long")
    got = [r.w for r in df.select(utc_week(F.timestamp_millis("ms")).alias("w")).collect()]
    assert all(w.weekday() == 0 for w in got)
    assert [(x.date() - w).days for x, w in zip(days, got)] == [x.weekday() for x in days]
