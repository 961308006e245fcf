"""Column helpers on hand-built edge cases."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from timecost.functions.parsing import elapsed_days, iso_duration_hours, service_date, service_time
from timecost.functions.text import csv_field, day_label, sheet_id, split_title_code, split_title_name


def test_iso_durations(spark):
    texts = ["PT1H30M", "PT45M", "PT40H", "PT45S", "PT1H30M15S", "PT20M", "PT", "P1D", "PT-1H", "junk", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.h for r in df.select(iso_duration_hours("t").alias("h")).collect()]
    assert got == [Decimal("1.5"), Decimal("0.75"), Decimal("40"), Decimal("0"), Decimal("1.5"),
                   Decimal("0.333333"), None, None, None, None, None, None]


def test_service_times(spark):
    texts = ["2025-01-06T07:00:00Z", "2025-01-13T06:59:59.999Z", "2025-01-13T06:59:59.123456Z",
             "2025-02-30T07:00:00Z", "2025-01-06 07:00:00Z", "2025-01-06T07:00:00", "2025-01-06T07:00:00.1234567Z", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(service_time("t").alias("ts")).collect()]
    assert got == [datetime(2025, 1, 6, 7), datetime(2025, 1, 13, 6, 59, 59, 999000),
                   datetime(2025, 1, 13, 6, 59, 59, 123456), None, None, None, None, None]


def test_service_times_ignore_session_zone(spark):
    df = spark.createDataFrame([("2025-01-06T07:00:00Z",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        got = df.select(service_time("t").alias("ts")).first().ts
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == datetime(2025, 1, 6, 7)


def test_elapsed_days_floor(spark):
    df = spark.createDataFrame([("2024-02-05T07:00:00Z", "2024-02-06T06:59:59.999Z"),
                                ("2024-02-06T06:59:59.999Z", "2024-02-05T07:00:00Z"),
                                ("2024-02-05T07:00:00Z", "2024-02-08T07:00:00Z"), (None, "2024-02-08T07:00:00Z")],
                               "s string, e string")
    got = [r.d for r in df.select(elapsed_days(service_time("s"), service_time("e")).alias("d")).collect()]
    assert got == [0, -1, 3, None]


def test_service_date(spark):
    df = spark.createDataFrame([("2025-08-28",), ("2025-08-28T00:00:00Z",), ("2025-02-30",), ("x",), (None,)], "t string")
    got = [r.d for r in df.select(service_date("t").alias("d")).collect()]
    assert got == [date(2025, 8, 28), date(2025, 8, 28), None, None, None]


def test_split_titles(spark):
    df = spark.createDataFrame([("A1 - Road - East",), ("Admin",), ("A -  B ",), ("X-Y",), (None,)], "t string")
    got = [(r.c, r.n) for r in df.select(split_title_code("t").alias("c"), split_title_name("t").alias("n")).collect()]
    assert got == [("A1", "Road - East"), ("Admin", ""), ("A", " B "), ("X-Y", ""), (None, None)]


def test_sheet_ids_and_labels(spark):
    df = spark.createDataFrame([("P", 7, date(2026, 1, 5)), ("P", 1000, date(2026, 12, 31)), ("P", None, None)],
                               "p string, n int, d date")
    got = [(r.i, r.l) for r in df.select(sheet_id("p", "n").alias("i"), day_label("d").alias("l")).collect()]
    assert got == [("P-007", "01-05-26"), ("P-1000", "12-31-26"), ("P-", None)]


def test_csv_fields(spark):
    # Made-up values for the test.
    df = spark.createDataFrame([("plain",), ("a,b",), ('say "hi"',), ("two\nlines",), (None,)], "t string")
    got = [r.f for r in df.select(csv_field(F.col("t")).alias("f")).collect()]
    assert got == ["plain", '"a,b"', '"say ""hi"""', '"two\nlines"', ""]


def test_local_window_bounds(spark):
    from timecost.functions.parsing import local_window_bounds

    lo, hi = local_window_bounds(datetime(2024, 2, 15, 7, 0), "America/Denver", 14)
    row = spark.range(1).select(lo.alias("lo"), hi.alias("hi")).first()
    assert (row.lo, row.hi) == ("2024-02-01T00:00:00.000000", "2024-02-15T00:00:00.000000")
