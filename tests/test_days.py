"""Tests for the day helpers, including years outside the range of datetime.date."""

from datetime import date

from pyspark.sql.functions import col, date_from_unix_date

from cellmeter.functions.days import (
    OutOfRangeDay,
    Month,
    day_number,
    merge_day_ranges,
    from_number,
    parse_iso_day,
)
from tests.builders import DAY, NEXT_DAY
from tests.compare import rows


def test_iso_format_and_epoch_day_match_spark(spark):
    epoch_days_df = spark.range(-1_000_000, 4_000_000, 211).select(
        col("id").cast("int")
    )
    for epoch_day, iso_date in rows(
        epoch_days_df.withColumn("day", date_from_unix_date("id").cast("string"))
    ):
        assert (str(from_number(epoch_day)), day_number(parse_iso_day(iso_date))) == (
            iso_date,
            epoch_day,
        )


def test_merges_consecutive_days_into_ranges():
    later_day = date(2026, 1, 1)
    out_of_range_day = OutOfRangeDay(10000, 1, 1)
    actual = merge_day_ranges(
        [out_of_range_day, later_day, None, NEXT_DAY, DAY, DAY, date.max]
    )
    assert actual == [
        (DAY, NEXT_DAY),
        (later_day, later_day),
        (date.max, out_of_range_day),
    ]
    assert Month.of(date.max).end == out_of_range_day
