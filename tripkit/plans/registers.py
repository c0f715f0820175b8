"""Tables kept beside the layers: the history of every ride-log line, and the places that trips name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators.history import new_versions, with_periods
from tripkit.operators.places import merge_spellings, place_spellings
from tripkit.plans.trips import trips
from tripkit.session import is_missing_path, run_folder


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as error:
        if not is_missing_path(error):
            raise
        return None


def add_to_history(rows: DataFrame, path: str) -> DataFrame:
    """Add deliveries to the line history stored below ``path`` and return the whole history.

    The store grows by lines that changed and by a row for each delivery;
    periods follow from them when it is read.  A stopped run is repeated with
    the same rows.  A file's deliveries must arrive in load order: one that is
    older than the file's last and wasn't added before is refused, as what
    lines said around it is no longer known.
    """
    spark = rows.sparkSession
    known, added = _stored(spark, f"{path}/versions"), _stored(spark, f"{path}/deliveries")
    new = rows.where("loaded_at is not null").select("file_name", "loaded_at").distinct()
    if added is not None:
        new = new.join(added, ["file_name", "loaded_at"], "left_anti")
        last = added.groupBy("file_name").agg(F.max("loaded_at").alias("last"))
        late = new.join(last, "file_name").where("loaded_at < last").limit(5).collect()
        if late:
            raise ValueError(f"older than what is stored of the same file: {[(r.file_name, str(r.loaded_at)) for r in late]}")
    new_versions(rows, known).write.mode("append").parquet(f"{path}/versions")
    new.write.mode("append").parquet(f"{path}/deliveries")
    return with_periods(spark.read.parquet(f"{path}/versions"))


def trip_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each ride-log line with its period; the later half of the load period is added to the stored first."""
    source = trips(spark, data_dir)
    path = run_folder(spark, "trip-history")
    middle = source.agg(F.expr("(unix_micros(min(loaded_at)) + unix_micros(max(loaded_at))) div 2")).first()[0]
    if middle is not None:
        later = F.col("loaded_at") >= F.timestamp_micros(F.lit(middle))
        add_to_history(source.where(~later), path)
        source = source.where(later)
    return add_to_history(source, path)


def place_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store which place each spelling stands for, and the places themselves with their trips; returns the places."""
    root = run_folder(spark, "places")
    place_spellings(trips(spark, data_dir)).write.parquet(f"{root}/spellings")
    merge_spellings(spark.read.parquet(f"{root}/spellings")).write.parquet(f"{root}/places")
    return spark.read.parquet(f"{root}/places")
