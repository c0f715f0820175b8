"""Audits and frequency tables over the ride log.

Every multi-column report reads the source once: columns are turned into
rows with ``unpivot`` (or an exploded array of names) inside one scan and
then aggregated together, instead of one scan per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.decimals import as_decimal
from tripkit.functions.text import fill_missing_value
from tripkit.functions.times import month_start, parse_trip_time, reference_date
from tripkit.operators import trip_schema as ts

AUDITED_NULL_COLUMNS = (ts.START, ts.END, ts.PICKUP, ts.DROPOFF, ts.PURPOSE)
PROFILED_COLUMNS = (ts.CATEGORY, ts.PICKUP, ts.DROPOFF, ts.PURPOSE)
ROW_ID = ("file_name", "line_no", "loaded_at")


def null_rows(
    df: DataFrame, columns: Sequence[str] = AUDITED_NULL_COLUMNS, keep: Sequence[str] = ROW_ID
) -> DataFrame:
    """One row per (input row, audited column that is null in it), in one scan."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (
        df.select(*keep, F.explode(F.array_compact(names)).alias("column_name"))
        .select("column_name", *keep)
    )


def invalid_measure_rows(
    df: DataFrame, measure: str = ts.DISTANCE, keep: Sequence[str] = ROW_ID
) -> DataFrame:
    """Rows whose measure is zero, negative or null."""
    m = F.col(measure)
    return df.where(m.isNull() | (m <= 0)).select(*keep, measure)


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark SQL type name and the table's row count.

    The column list comes from the schema (no data read).  The row count is
    one aggregate; its single row is expanded into the column rows with
    ``inline`` over a literal array, so no join is needed.
    """
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("row_count").alias("row_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ])
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(rows)).orderBy("position")


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stack the columns into (column_name, value) rows, values cast to string."""
    cast = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    return cast.unpivot([], list(columns), "column_name", "value")


def value_counts(df: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS) -> DataFrame:
    """Rows per (column, distinct value), null counted as a value; one scan, one shuffle."""
    return (
        _long_values(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def top_values(
    df: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS, k: int = 20
) -> DataFrame:
    """The ``k`` most frequent values per column, ties by value with null last.

    The ranking window is partitioned by column name over the already
    aggregated counts, so its size is the number of distinct values, and
    Spark plans a per-partition group limit before the window.
    """
    counts = value_counts(df, columns)
    w = Window.partitionBy("column_name").orderBy(
        F.desc("trips"), F.asc_nulls_last("value")
    )
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("column_name", F.col("rank").cast("int"), "value", "trips")
    )


def source_profile(
    df: DataFrame,
    columns: Sequence[str] = ts.SOURCE_COLUMNS,
    measure: str = ts.DISTANCE,
) -> DataFrame:
    """Per source column: type, rows, nulls, exact distinct non-null values, invalid measures.

    One scan: the columns are unpivoted to (column_name, value) pairs and
    grouped once.  Distinct values are counted after a (column, value)
    dedup, which Spark plans as a two-level aggregate that scales with the
    number of distinct pairs rather than collecting them per column.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    longv = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in columns
                ]
            )
        ).alias("p"),
        (F.col(measure).isNull() | (F.col(measure) <= 0)).alias("bad"),
    ).select("p.column_name", "p.value", "bad")
    per_value = longv.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("bad")
    )
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_values"),
        F.sum("bad").alias("_bad"),
    )
    type_map = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(types[c]))])
    return prof.select(
        "column_name",
        type_map[F.col("column_name")].alias("data_type"),
        F.col("row_count").cast("long"),
        F.col("null_count").cast("long"),
        F.col("distinct_values").cast("long"),
        F.when(F.col("column_name") == measure, F.col("_bad").cast("long")).alias("invalid_measure"),
    )


def duplicate_row_report(
    df: DataFrame, content: Sequence[str] = ts.SOURCE_COLUMNS
) -> DataFrame:
    """Per file: deliveries, rows, distinct rows, repeats and lines whose content changed.

    Rows are first grouped by their full content (so repeats collapse before
    the shuffle); deliveries and lines are both counted from these groups, and
    the source is read once.  ``changed_lines`` counts lines seen with more
    than one content, ignoring ``loaded_at``; nulls compare equal to nulls.
    """
    per_row = df.groupBy("file_name", "line_no", "loaded_at", *content).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_line = per_row.groupBy("file_name", "line_no").agg(
        F.sum(F.col("n") - 1).alias("repeat_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in content])).alias("contents"),
    )
    # Both branches use n, so that they need the same columns and share one shuffle.
    deliveries = per_row.groupBy("file_name").agg(F.count_distinct("loaded_at").alias("deliveries"), F.sum("n").alias("rows"))
    per_file = per_line.groupBy("file_name").agg(
        F.sum("repeat_rows").alias("repeat_rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count_if(F.col("contents") > 1).alias("changed_lines"),
    )
    return deliveries.join(per_file, "file_name").select(
        "file_name",
        "deliveries",
        F.col("rows").cast("long"),
        F.col("distinct_rows").cast("long"),
        F.col("repeat_rows").cast("long"),
        F.col("changed_lines").cast("long"),
    )


def latest_delivery(df: DataFrame, key: Sequence[str] = ts.LINE_KEY, order: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Uses a max-by aggregate over a struct instead of a window, so partial
    aggregation collapses repeats before the shuffle and a hot key never
    has to be sorted in one task.  A null ``order`` is the smallest.
    """
    others = [c for c in df.columns if c not in key]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(order)).alias("_r")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_r.{c}").alias(c) for c in others])


def late_rows(df: DataFrame, lag_days: int = 2) -> DataFrame:
    """Per load date: rows, dated rows, rows older than the lag, largest delay in days."""
    load_date = F.to_date("loaded_at")
    ref = reference_date(ts.START)
    days = F.date_diff(load_date, ref)
    return (
        df.select(load_date.alias("load_date"), ref.alias("ref"), days.alias("days"))
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("ref").alias("dated_rows"),
            F.count_if(F.col("ref") < F.date_sub("load_date", lag_days)).alias("late_rows"),
            F.max("days").cast("int").alias("max_days_late"),
        )
    )


def unparsable_times(df: DataFrame) -> DataFrame:
    """Per file: missing and unparsable start/end times and trips ending before they start."""
    s, e = F.col(ts.START), F.col(ts.END)
    ps, pe = parse_trip_time(ts.START), parse_trip_time(ts.END)
    return (
        df.select("file_name", s.alias("s"), e.alias("e"), ps.alias("ps"), pe.alias("pe"))
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("s").isNull()).alias("start_missing"),
            F.count_if(F.col("s").isNotNull() & F.col("ps").isNull()).alias("start_unparsable"),
            F.count_if(F.col("e").isNull()).alias("end_missing"),
            F.count_if(F.col("e").isNotNull() & F.col("pe").isNull()).alias("end_unparsable"),
            F.count_if(F.col("pe") < F.col("ps")).alias("end_before_start"),
        )
    )


def trip_duration(df: DataFrame, keep: Sequence[str] = ROW_ID) -> DataFrame:
    """Minutes from parsed start to parsed end; negative when the end comes first."""
    secs = F.unix_timestamp(parse_trip_time(ts.END)) - F.unix_timestamp(parse_trip_time(ts.START))
    minutes = F.floor(secs / 60).cast("long")
    return df.select(*keep, minutes.alias("duration_minutes")).withColumn(
        "end_before_start", F.col("duration_minutes") < 0
    )


def hour_weekday_counts(df: DataFrame) -> DataFrame:
    """Trips and business trips per (ISO weekday, hour) of the parsed start."""
    start = parse_trip_time(ts.START)
    iso_weekday = (F.dayofweek(start) + 5) % 7 + 1
    return (
        df.select(
            iso_weekday.alias("weekday"),
            F.hour(start).alias("hour"),
            (F.lower(ts.CATEGORY) == ts.BUSINESS).alias("biz"),
        )
        .where(F.col("weekday").isNotNull())
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if("biz").alias("business_trips"))
        .select(F.col("weekday").cast("int"), F.col("hour").cast("int"), "trips", "business_trips")
    )


def route_counts(df: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent (pick-up, drop-off) pairs after filling places, with total km.

    Aggregation runs per pair with map-side combine; only the ``k`` best
    rows are kept by a top-k sort, never a global sort of all pairs.
    """
    pairs = df.select(
        fill_missing_value(ts.PICKUP).alias(ts.PICKUP),
        fill_missing_value(ts.DROPOFF).alias(ts.DROPOFF),
        as_decimal(ts.DISTANCE).alias("d"),
    )
    agg = pairs.groupBy(ts.PICKUP, ts.DROPOFF).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("d").alias("km")
    )
    top = agg.orderBy(F.desc("trips"), F.asc(ts.PICKUP), F.asc(ts.DROPOFF)).limit(k)
    w = Window.orderBy(F.desc("trips"), F.asc(ts.PICKUP), F.asc(ts.DROPOFF))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        ts.PICKUP,
        ts.DROPOFF,
        "trips",
        F.col("km").cast("double").alias("total_km"),
    )


def place_daily_counts(df: DataFrame) -> DataFrame:
    """Trips and km per (reference date, filled pick-up place).

    Partial aggregation before the exchange keeps a very frequent place
    (a terminal with a tenth of all rows) from landing on one reducer as
    raw rows: each task sends one partial row per (date, place).
    """
    return (
        df.select(
            reference_date(ts.START).alias(ts.REF_DATE),
            fill_missing_value(ts.PICKUP).alias(ts.PICKUP),
            as_decimal(ts.DISTANCE).alias("d"),
        )
        .groupBy(ts.REF_DATE, ts.PICKUP)
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("d").cast("double").alias("total_km"))
    )


def approx_distinct_places(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct filled pick-up places per month."""
    return (
        df.select(
            month_start(reference_date(ts.START)).alias("mes"),
            fill_missing_value(ts.PICKUP).alias("place"),
        )
        .where(F.col("mes").isNotNull())
        .groupBy("mes")
        .agg(F.approx_count_distinct("place", rsd).cast("double").alias("places_estimate"))
    )


def approx_distance_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna estimates of the 50th, 90th and 99th distance percentiles per month.

    ``accuracy`` 10,000 bounds the rank error by 1/10,000 of the month's
    rows, well inside one percent; each estimate is an input value.
    """
    q = F.percentile_approx(ts.DISTANCE, [0.5, 0.9, 0.99], accuracy)
    return (
        df.select(month_start(reference_date(ts.START)).alias("mes"), ts.DISTANCE)
        .where(F.col("mes").isNotNull() & F.col(ts.DISTANCE).isNotNull())
        .groupBy("mes")
        .agg(q.alias("q"))
        .select("mes", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_top_places(df: DataFrame, support: float = 0.01, slack: float = 0.005) -> DataFrame:
    """Pick-up places holding at least ``support`` of all trips, with trip counts.

    Counts are exact per place (partial aggregation makes a hot place cost
    one row per task), so the estimate error is zero.  Places are kept
    above a cut between ``slack`` and ``support`` of the total row count,
    which is computed first as one scalar.
    """
    places = df.select(fill_missing_value(ts.PICKUP).alias(ts.PICKUP))
    counts = places.groupBy(ts.PICKUP).agg(F.count(F.lit(1)).alias("n"))
    total = df.count()
    cut = total * (support + slack) / 2
    return counts.where(F.col("n") >= F.lit(cut)).select(ts.PICKUP, F.col("n").cast("double").alias("est_trips"))
