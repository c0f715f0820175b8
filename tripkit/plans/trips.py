"""Ride-log reports: each function reads ``trip_records`` from a folder.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame;
nothing is collected.  The session zone is pinned to UTC so parsed trip
times (which carry no zone) are never shifted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.operators import cleaning, profiling, summaries
from tripkit.operators import trip_schema as ts
from tripkit.session import table, use_utc

TRIP_TABLE = "trip_records"
ROW_ID = ["file_name", "line_no", "loaded_at"]


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ride log table, with the session pinned to UTC."""
    use_utc(spark)
    return table(spark, data_dir, TRIP_TABLE)


def gold_from_source(df: DataFrame) -> DataFrame:
    """Gold computed straight from source rows: raw date, silver cleaning, daily summary."""
    return df.transform(cleaning.to_raw).transform(cleaning.to_silver).transform(summaries.daily_summary)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reference date: trip counts by category and purpose, distance max/min/mean."""
    return gold_from_source(trips(spark, data_dir))


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip row with its reference date (null when the start time does not parse)."""
    df = trips(spark, data_dir).transform(cleaning.add_reference_date)
    return df.select(*ROW_ID, ts.START, ts.REF_DATE)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end times parsed to timestamps by the trip pattern; others become null."""
    df = trips(spark, data_dir).transform(cleaning.cast_columns)
    return df.select(*ROW_ID, ts.START, ts.END)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purpose and both places with null and marker values replaced by the placeholder."""
    df = trips(spark, data_dir).transform(cleaning.fill_missing)
    return df.select(*ROW_ID, ts.PURPOSE, ts.PICKUP, ts.DROPOFF)


def null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip row and audited column that is null in it (one scan)."""
    return profiling.null_rows(trips(spark, data_dir))


def invalid_measure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose distance is zero, negative or null."""
    return profiling.invalid_measure_rows(trips(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column of the ride log with its position, type and the row count."""
    return profiling.table_profile(trips(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct value of category, both places and purpose, nulls included."""
    return profiling.value_counts(trips(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent values of each profiled column."""
    return profiling.top_values(trips(spark, data_dir))


def source_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source column: type, rows, nulls, distinct values and invalid distances."""
    return profiling.source_profile(trips(spark, data_dir))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: deliveries, rows, exact repeats and changed lines."""
    return profiling.duplicate_row_report(trips(spark, data_dir))


def latest_delivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file line, from the file's latest delivery."""
    return profiling.latest_delivery(trips(spark, data_dir))


def late_row_report(spark: SparkSession, data_dir: str, lag_days: int = 2) -> DataFrame:
    """Per load date: rows, dated rows, rows older than the lag and the largest delay."""
    return profiling.late_rows(trips(spark, data_dir), lag_days)


def unparsable_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: missing and unparsable times and trips ending before they start."""
    return profiling.unparsable_times(trips(spark, data_dir))


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip length in whole minutes and whether the trip ends before it starts."""
    return profiling.trip_duration(trips(spark, data_dir))


def hour_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and business trips per ISO weekday and hour of the start."""
    return profiling.hour_weekday_counts(trips(spark, data_dir))


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent pick-up and drop-off pairs with their total distance."""
    return profiling.route_counts(trips(spark, data_dir))


def place_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and kilometres per reference date and pick-up place."""
    return profiling.place_daily_counts(trips(spark, data_dir))


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct pick-up places per month (HyperLogLog++)."""
    return profiling.approx_distinct_places(trips(spark, data_dir))


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 50th, 90th and 99th distance percentiles per month."""
    return profiling.approx_distance_quantiles(trips(spark, data_dir))


def approx_top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick-up places holding at least one percent of all trips."""
    return profiling.approx_top_places(trips(spark, data_dir))


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gold date with the first day of its month."""
    gold = daily_summary(spark, data_dir)
    return summaries.add_month_key(gold).select(ts.REF_DATE, "mes")


def monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per calendar month from gold."""
    return summaries.monthly_trips(daily_summary(spark, data_dir))


def monthly_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meeting and other trips per calendar month from gold."""
    return summaries.monthly_purpose(daily_summary(spark, data_dir))


def monthly_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business and personal trips per calendar month from gold."""
    return summaries.monthly_category(daily_summary(spark, data_dir))


def monthly_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean of daily mean distances, largest maximum and smallest minimum."""
    return summaries.monthly_distance(daily_summary(spark, data_dir))


def mileage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance statement for expense claims over each line's latest delivery, with subtotals and a grand total."""
    columns = [*ts.LINE_KEY, "loaded_at", ts.START, ts.CATEGORY, ts.PURPOSE, ts.DISTANCE]
    return summaries.mileage_statement(profiling.latest_delivery(trips(spark, data_dir).select(*columns)))
