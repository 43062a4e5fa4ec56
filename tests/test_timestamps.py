"""Wall-clock timestamps stay as written, whatever the session's time zone."""

from screenline.functions.dates import parse_timestamp


def test_hour_skipped_by_summer_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        row = spark.createDataFrame([("2026-03-29T02:30:00Z",)], "t string").select(parse_timestamp("t").alias("t"))
        assert row.dtypes == [("t", "timestamp_ntz")] and str(row.first().t) == "2026-03-29 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
