"""Layered ride-log jobs: raw, silver and gold stored as date-partitioned Parquet.

``build_layers`` is the whole batch job: source rows get a reference date
(raw), are stored, read back, cleaned (silver), stored, read back and
summarised per day (gold), which is stored too.  No row is dropped or
deduplicated; a rerun on the same input replaces every layer with the
same content.  The other functions read the stored layers, refresh them
incrementally, or merge deliveries by key.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tripkit.operators import cleaning, summaries
from tripkit.operators import trip_schema as ts
from tripkit.operators.profiling import latest_delivery
from tripkit.operators.upsert import (
    clear_partitions,
    dates_filter,
    distinct_dates,
    merge_by_key,
)
from tripkit.plans.trips import trips
from tripkit.session import is_missing_path, run_folder
from tripkit.sources import delivered_csv
from tripkit.sources.layers import read_layer, write_layer


def _schema(base: T.StructType, partition_column: str) -> T.StructType:
    return T.StructType(
        [T.StructField(partition_column, f.dataType) if f.name == ts.REF_DATE else f for f in base.fields]
    )


def build_layers(
    spark: SparkSession,
    source: DataFrame,
    target_root: str,
    column_dat_ref: str = ts.START,
    partition_column: str = ts.REF_DATE,
) -> DataFrame:
    """Run source -> raw -> silver -> gold, storing each layer and reading it back.

    Returns the stored gold layer.  ``partition_column`` names the
    reference date everywhere: where it is created, partitioned and grouped.
    """
    raw = cleaning.to_raw(source, column_dat_ref, partition_column)
    write_layer(raw, target_root, "raw", partition_column)
    raw_back = read_layer(spark, target_root, "raw", _schema(ts.RAW_SCHEMA, partition_column))
    silver = cleaning.to_silver(raw_back)
    write_layer(silver, target_root, "silver", partition_column)
    silver_back = read_layer(spark, target_root, "silver", _schema(ts.SILVER_SCHEMA, partition_column))
    gold = summaries.daily_summary(silver_back, date_col=partition_column)
    write_layer(gold, target_root, "gold", partition_column, tasks=spark.sparkContext.defaultParallelism)
    return read_layer(spark, target_root, "gold", _schema(ts.GOLD_SCHEMA, partition_column)).select(
        partition_column, *ts.GOLD_COLUMNS[1:]
    )


def build_gold(spark: SparkSession, source: DataFrame, target_root: str) -> DataFrame:
    """Store only the gold layer computed from source rows; return it read back."""
    gold = source.transform(cleaning.to_raw).transform(cleaning.to_silver).transform(summaries.daily_summary)
    write_layer(gold, target_root, "gold", ts.REF_DATE, tasks=spark.sparkContext.defaultParallelism)
    return read_gold(spark, target_root)


def read_gold(spark: SparkSession, root: str) -> DataFrame:
    """The stored gold layer with its columns in order."""
    return read_layer(spark, root, "gold", ts.GOLD_SCHEMA).select(*ts.GOLD_COLUMNS)


def trip_layers_job(
    spark: SparkSession,
    data_dir: str,
    csv_sep: str = ";",
    column_dat_ref: str = ts.START,
    partition_column: str = ts.REF_DATE,
    csv_folder: str | None = None,
) -> DataFrame:
    """The whole layered job over ``trip_records``; returns gold.

    With ``csv_folder``, the rows come from the CSV files delivered there
    instead, whose fields ``csv_sep`` separates.
    """
    root = run_folder(spark, "trip-layers")
    if csv_folder:
        return run_from_csv(spark, csv_folder, root, csv_sep, column_dat_ref, partition_column)
    return build_layers(spark, trips(spark, data_dir), root, column_dat_ref, partition_column)


def layer_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw layer (whole-layer overwrite) and return what reads back."""
    root = run_folder(spark, "raw-layer")
    write_layer(cleaning.to_raw(trips(spark, data_dir)), root, "raw", ts.REF_DATE)
    return read_layer(spark, root, "raw", ts.RAW_SCHEMA).select(*ts.RAW_SCHEMA.fieldNames())


def layer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a stored raw layer back with its known schema."""
    root = run_folder(spark, "raw-layer")
    write_layer(cleaning.to_raw(trips(spark, data_dir)), root, "raw", ts.REF_DATE)
    return read_layer(spark, root, "raw", ts.RAW_SCHEMA).select(*ts.RAW_SCHEMA.fieldNames())


def preview(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` stored gold rows by date (null first): a repeatable preview."""
    gold = build_gold(spark, trips(spark, data_dir), run_folder(spark, "gold"))
    return gold.orderBy(F.asc_nulls_first(ts.REF_DATE)).limit(n)


def day_lookup(spark: SparkSession, data_dir: str, day: str = "2024-03-15") -> DataFrame:
    """The stored gold row of one date; the filter prunes to that date's partition."""
    gold = build_gold(spark, trips(spark, data_dir), run_folder(spark, "gold"))
    return gold.where(F.col(ts.REF_DATE) == F.lit(day).cast("date"))


def gold_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals and distance figures over the stored gold layer."""
    gold = build_gold(spark, trips(spark, data_dir), run_folder(spark, "gold"))
    return summaries.monthly_rollup(gold)


def reconcile_layers(spark: SparkSession, root: str, fail: bool = True) -> DataFrame:
    """Per reference date: raw rows, silver rows and gold trips, and whether they agree.

    Reads the three stored layers.  Raising on any unmatched date makes a
    broken build fail the run instead of passing silently.
    """
    d = ts.REF_DATE
    raw = read_layer(spark, root, "raw", ts.RAW_SCHEMA).groupBy(d).agg(F.count(F.lit(1)).alias("raw_rows"))
    silver = (
        read_layer(spark, root, "silver", ts.SILVER_SCHEMA)
        .groupBy(d)
        .agg(F.count(F.lit(1)).alias("silver_rows"))
    )
    gold = read_gold(spark, root).select(d, F.col("QT_CORR").alias("gold_trips"))
    joined = (
        raw.alias("r")
        .join(silver.alias("s"), F.col(f"r.{d}").eqNullSafe(F.col(f"s.{d}")), "left")
        .join(gold.alias("g"), F.col(f"r.{d}").eqNullSafe(F.col(f"g.{d}")), "left")
        .select(
            F.col(f"r.{d}").alias(d),
            "raw_rows",
            F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
            F.coalesce("gold_trips", F.lit(0)).alias("gold_trips"),
        )
        .withColumn(
            "matched",
            (F.col("raw_rows") == F.col("silver_rows")) & (F.col("silver_rows") == F.col("gold_trips")),
        )
    )
    if fail:
        bad = joined.where(~F.col("matched")).limit(5).collect()
        if bad:
            raise RuntimeError(f"layers disagree on {len(bad)}+ dates, e.g. {bad[0]}")
    return joined


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers, then compare their row counts per reference date."""
    root = run_folder(spark, "trip-layers")
    build_layers(spark, trips(spark, data_dir), root)
    return reconcile_layers(spark, root)


def refresh_gold(spark: SparkSession, root: str, new_rows: DataFrame) -> list[date | None]:
    """Append new source rows to raw and rewrite only the gold dates they touch.

    Every row counts, repeats included.  Touched dates are recomputed from
    their (pruned) raw partitions, so the result equals a full rebuild;
    other gold partitions keep their files.
    """
    raw_new = cleaning.to_raw(new_rows).select(*ts.RAW_SCHEMA.fieldNames())
    touched = distinct_dates(raw_new, ts.REF_DATE)
    (
        raw_new.hint("rebalance", ts.REF_DATE)
        .write.mode("append")
        .partitionBy(ts.REF_DATE)
        .parquet(f"{root}/raw")
    )
    if not touched:
        return touched
    raw = read_layer(spark, root, "raw", ts.RAW_SCHEMA).where(dates_filter(ts.REF_DATE, touched))
    gold = summaries.daily_summary(cleaning.to_silver(raw))
    write_layer(gold, root, "gold", ts.REF_DATE, mode="dynamic")
    return touched


def gold_partition_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01 00:00:00"
) -> DataFrame:
    """Build gold from rows loaded before ``cutoff``, then refresh it with the later rows."""
    root = run_folder(spark, "gold-refresh")
    records = trips(spark, data_dir)
    before = F.col("loaded_at") < F.lit(cutoff).cast("timestamp")
    raw = cleaning.to_raw(records.where(before))
    write_layer(raw, root, "raw", ts.REF_DATE)
    first_raw = read_layer(spark, root, "raw", ts.RAW_SCHEMA)
    write_layer(summaries.daily_summary(cleaning.to_silver(first_raw)), root, "gold", ts.REF_DATE)
    refresh_gold(spark, root, records.where(~before))
    return read_gold(spark, root)


# ---------------------------------------------------------------- incremental


DELIVERY_LOG = "_finished_deliveries"


TOUCHED_DATES = "_touched_dates"
GOLD_CHANGES = "_gold_changes"
CHANGES = f"{ts.REF_DATE} date, previous_trips bigint, new_trips bigint"


def _stored_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The rows stored at ``path``, or None if nothing was stored there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None


def _finished(spark: SparkSession, root: str) -> DataFrame | None:
    return _stored_or_none(spark, f"{root}/{DELIVERY_LOG}", "file_name string, loaded_at timestamp")


def to_silver_rows(rows: DataFrame) -> DataFrame:
    """Latest row per file line (repeats collapse), with raw date and silver cleaning."""
    latest = latest_delivery(rows, ts.LINE_KEY)
    return cleaning.to_silver(cleaning.to_raw(latest)).select(*ts.SILVER_SCHEMA.fieldNames())


def ingest_deliveries(
    spark: SparkSession,
    records: DataFrame,
    root: str,
    batch_days: int = 183,
    max_batches: int | None = None,
    maintain_gold: bool = True,
) -> int:
    """Merge pending deliveries into silver (and gold) in load order, batch by batch.

    A delivery is one (file_name, loaded_at); ``loaded_at`` must be set.  A
    run stopped at any point restarts with the first unfinished batch and
    ends with the layers of an uninterrupted run: the merge keeps the latest
    row per line however often it is redone, and the dates that a batch
    touches are stored before silver changes, so gold is refreshed for all
    of them.  Deliveries are logged as finished last.  Returns the batches
    processed.
    """
    seconds = batch_days * 86400
    number = F.floor(F.unix_timestamp("loaded_at") / F.lit(seconds)).cast("long")
    deliveries = records.select("file_name", "loaded_at").distinct()
    finished = _finished(spark, root)
    pending = deliveries if finished is None else deliveries.join(finished, ["file_name", "loaded_at"], "left_anti")
    batches = sorted(r[0] for r in pending.select(number.alias("b")).distinct().collect())
    for b in batches[:max_batches]:
        # A range of plain values, which reaches the scan.
        rows = records.where(
            (F.col("loaded_at") >= F.timestamp_seconds(F.lit(b * seconds)))
            & (F.col("loaded_at") < F.timestamp_seconds(F.lit((b + 1) * seconds)))
        )
        finished = _finished(spark, root)
        if finished is not None:
            rows = rows.join(finished, ["file_name", "loaded_at"], "left_anti")
        # Stays the same until the batch is finished, so a repeated attempt finds what the first one stored.
        attempt = f"batch={b}/after={0 if finished is None else finished.count()}"

        def remember(dates, path=f"{root}/{TOUCHED_DATES}/{attempt}"):
            spark.createDataFrame([(d,) for d in dates], "touched date").write.mode("append").parquet(path)
            return distinct_dates(spark.read.parquet(path), "touched")

        incoming = to_silver_rows(rows).checkpoint()
        touched = merge_by_key(spark, root, "silver", incoming, ts.SILVER_SCHEMA, remember=remember)
        if maintain_gold and touched:
            silver = read_layer(spark, root, "silver", ts.SILVER_SCHEMA).where(dates_filter(ts.REF_DATE, touched))
            gold = summaries.daily_summary(silver).checkpoint()
            record_gold_changes(spark, root, attempt, touched, gold)
            write_layer(gold, root, "gold", ts.REF_DATE, mode="dynamic")
            kept = set(distinct_dates(gold, ts.REF_DATE))
            gone = [d for d in touched if d not in kept]
            if gone:
                clear_partitions(spark, root, "gold", ts.REF_DATE, gone, ts.GOLD_SCHEMA)
        done = rows.select("file_name", "loaded_at").distinct()
        done.withColumn("finished_at", F.lit(datetime.now())).write.mode("append").parquet(f"{root}/{DELIVERY_LOG}")
    return len(batches[:max_batches])


def record_gold_changes(spark: SparkSession, root: str, attempt: str, touched, new_gold: DataFrame) -> None:
    """Store, per touched date, the gold trip count before and after this batch.

    A batch redone after a stop keeps the counts from before its first
    attempt, as gold may have changed since.  There is a row for each date.
    """
    d, path = ts.REF_DATE, f"{root}/{GOLD_CHANGES}/{attempt}"
    try:
        before = {r[0]: r[1] for r in read_gold(spark, root).where(dates_filter(d, touched)).select(d, "QT_CORR").collect()}
    except FileNotFoundError:
        before = {}
    first = _stored_or_none(spark, path, CHANGES)
    if first is not None:
        before |= {r[0]: r[1] for r in first.collect()}
    after = {r[0]: r[1] for r in new_gold.select(d, "QT_CORR").collect()}
    changes = [(day, before.get(day), after.get(day)) for day in touched if day in before or day in after]
    spark.createDataFrame(changes, CHANGES).write.mode("overwrite").parquet(path)


def gold_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every delivery incrementally and return, per batch and rewritten date, old and new trips."""
    root = run_folder(spark, "incremental")
    ingest_deliveries(spark, trips(spark, data_dir), root)
    log = spark.read.option("basePath", f"{root}/{GOLD_CHANGES}").parquet(f"{root}/{GOLD_CHANGES}")
    return log.select(F.col("batch").cast("long"), ts.REF_DATE, "previous_trips", "new_trips")


def trip_incremental_ingest(spark: SparkSession, data_dir: str, stop_after: int = 2) -> DataFrame:
    """Ingest every delivery incrementally, stopping once part-way and restarting; return gold."""
    root = run_folder(spark, "incremental")
    records = trips(spark, data_dir)
    ingest_deliveries(spark, records, root, max_batches=stop_after)
    ingest_deliveries(spark, records, root)
    return read_gold(spark, root)


def silver_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivery into silver by (file_name, line_no); return the silver table."""
    root = run_folder(spark, "silver-merge")
    ingest_deliveries(spark, trips(spark, data_dir), root, maintain_gold=False)
    return read_layer(spark, root, "silver", ts.SILVER_SCHEMA).select(*ts.SILVER_SCHEMA.fieldNames())


def run_from_csv(
    spark: SparkSession,
    source_folder: str,
    target_folder: str,
    csv_sep: str = ";",
    column_dat_ref: str = ts.START,
    partition_column: str = ts.REF_DATE,
) -> DataFrame:
    """The layered job from every ``*.csv`` in ``source_folder``; returns the stored gold layer.

    Lines with too few or too many fields, or without a plain number as
    distance, go to ``quarantine`` in the target folder with their reason.
    """
    lines = delivered_csv.read_lines(spark, source_folder, sep=csv_sep, required=ts.SOURCE_COLUMNS)
    classified = delivered_csv.classify_lines(lines, csv_sep).checkpoint()
    delivered_csv.write_quarantine(classified, target_folder)
    return build_layers(spark, delivered_csv.map_fields(classified), target_folder, column_dat_ref, partition_column)
