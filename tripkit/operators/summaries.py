"""Gold daily summary and the monthly roll-ups built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.decimals import as_decimal, exact_mean
from tripkit.functions.text import fill_missing_value
from tripkit.functions.times import month_start, reference_date
from tripkit.operators import trip_schema as ts


def day_totals(
    df: DataFrame,
    date_col: str = ts.REF_DATE,
    category: str = ts.CATEGORY,
    purpose: str = ts.PURPOSE,
    distance: str = ts.DISTANCE,
) -> DataFrame:
    """Trip counts, distance extremes and exact distance sums of each reference date.

    These can be kept up to date row by row, so batch jobs and streams share
    them; ``day_figures`` turns them into a gold row.
    """
    cat = F.lower(F.col(category))
    purp = F.lower(F.col(purpose))
    dist = as_decimal(distance)
    return df.groupBy(date_col).agg(
        F.count(F.lit(1)).alias("QT_CORR"),
        F.count_if(cat == ts.BUSINESS).alias("QT_CORR_NEG"),
        F.count_if(cat == ts.PERSONAL).alias("QT_CORR_PESS"),
        F.max(dist).alias("_max"),
        F.min(dist).alias("_min"),
        F.sum(dist).alias("_sum"),
        F.count(dist).alias("_n"),
        F.count_if(purp == ts.MEETING).alias("QT_CORR_REUNI"),
        F.count_if(purp != ts.MEETING).alias("QT_CORR_NAO_REUNI"),
    )


def day_figures(totals: DataFrame, date_col: str = ts.REF_DATE) -> DataFrame:
    """Gold columns from ``day_totals``: rounded extremes and exact means."""
    return totals.select(
        F.col(date_col).cast("date").alias(date_col),
        "QT_CORR",
        "QT_CORR_NEG",
        "QT_CORR_PESS",
        F.round("_max", 1).cast("double").alias("VL_MAX_DIST"),
        F.round("_min", 1).cast("double").alias("VL_MIN_DIST"),
        exact_mean("_sum", "_n").alias("VL_AVG_DIST"),
        "QT_CORR_REUNI",
        "QT_CORR_NAO_REUNI",
    )


def daily_summary(
    df: DataFrame,
    date_col: str = ts.REF_DATE,
    category: str = ts.CATEGORY,
    purpose: str = ts.PURPOSE,
    distance: str = ts.DISTANCE,
) -> DataFrame:
    """One row per reference date with trip counts and distance figures.

    Expects silver rows (purpose already filled).  Counts compare the
    lower-cased text exactly; a null purpose is in neither purpose count.
    Distances skip nulls; max, min and mean are exact decimals rounded half
    up to one decimal, null when the day has no distance.  One hash
    aggregate: partial per task, final after a single exchange on the date.
    """
    return day_figures(day_totals(df, date_col, category, purpose, distance), date_col)


def add_month_key(gold: DataFrame, date_col: str = ts.REF_DATE, out: str = "mes") -> DataFrame:
    """Add ``out``, the first day of the reference date's month."""
    return gold.withColumn(out, month_start(date_col))


def monthly_rollup(gold: DataFrame, date_col: str = ts.REF_DATE) -> DataFrame:
    """All monthly figures from gold in one aggregate, ordered by month.

    Null dates are dropped.  Counts are sums of the daily counts.  The
    monthly mean distance is the unweighted mean of the days' rounded means
    (nulls skipped, not rounded again); max and min are taken over the
    daily extremes.  The mean is accumulated as a decimal so it does not
    depend on the order of days.
    """
    daily = gold.where(F.col(date_col).isNotNull()).withColumn("mes", month_start(date_col))
    return (
        daily.groupBy("mes")
        .agg(
            F.sum("QT_CORR").alias("QT_CORR"),
            F.sum("QT_CORR_REUNI").alias("QT_CORR_REUNI"),
            F.sum("QT_CORR_NAO_REUNI").alias("QT_CORR_NAO_REUNI"),
            F.sum("QT_CORR_NEG").alias("QT_CORR_NEG"),
            F.sum("QT_CORR_PESS").alias("QT_CORR_PESS"),
            (
                F.sum(F.col("VL_AVG_DIST").cast("decimal(20,1)")).cast("double")
                / F.count("VL_AVG_DIST")
            ).alias("VL_AVG_DIST"),
            F.max("VL_MAX_DIST").alias("VL_MAX_DIST"),
            F.min("VL_MIN_DIST").alias("VL_MIN_DIST"),
        )
        .orderBy("mes")
    )


def monthly_trips(gold: DataFrame) -> DataFrame:
    """Trips per month."""
    return monthly_rollup(gold).select("mes", "QT_CORR")


def monthly_purpose(gold: DataFrame) -> DataFrame:
    """Meeting and other trips per month."""
    return monthly_rollup(gold).select("mes", "QT_CORR_REUNI", "QT_CORR_NAO_REUNI")


def monthly_category(gold: DataFrame) -> DataFrame:
    """Business and personal trips per month."""
    return monthly_rollup(gold).select("mes", "QT_CORR_NEG", "QT_CORR_PESS")


def monthly_distance(gold: DataFrame) -> DataFrame:
    """Monthly mean of daily means, largest maximum, smallest minimum."""
    return monthly_rollup(gold).select("mes", "VL_AVG_DIST", "VL_MAX_DIST", "VL_MIN_DIST")


def mileage_statement(lines: DataFrame) -> DataFrame:
    """Trips and kilometres by month, category and purpose (level 3), with subtotals (2, 1) and a grand total (0).

    Columns that are summed over are null.  Distances that are null, zero,
    negative or not a number are counted as invalid and add no kilometres;
    trips without a readable start time are left out.  Subtotals are made
    from the level below, not from the trips.
    """
    category, distance = F.lower(ts.CATEGORY), F.col(ts.DISTANCE)
    valid = F.coalesce((distance > 0) & ~F.isnan(distance), F.lit(False))
    finest = (
        lines.select(
            month_start(reference_date(ts.START)).alias("month"),
            F.when(category.isin(ts.BUSINESS, ts.PERSONAL), category).otherwise("outra").alias("category"),
            F.lower(fill_missing_value(ts.PURPOSE)).alias("purpose"),
            F.when(valid, as_decimal(distance)).alias("km"), (~valid).cast("long").alias("invalid"),
        )
        .where("month is not null").groupBy("month", "category", "purpose")
        .agg(F.count("*").alias("trips"), F.sum("invalid").alias("invalid"), F.coalesce(F.sum("km"), F.lit(0)).alias("km"))
    )
    totals = finest.rollup("month", "category", "purpose").agg(
        (3 - F.bit_count(F.grouping_id())).cast("int").alias("level"), F.sum("trips").alias("trips"),
        F.sum("invalid").alias("invalid_trips"), F.sum("km").cast("double").alias("total_km"),
    )
    return totals.select("level", "month", "category", "purpose", "trips", "invalid_trips", "total_km")
