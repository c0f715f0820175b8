"""An ingest that is stopped after any single write ends, once restarted, like one that never stopped."""

import datetime as dt
import shutil

from pyspark.sql.readwriter import DataFrameWriter

from tripkit.plans import layered


class Stopped(Exception):
    pass


def deliveries(spark):
    """Made-up trips of two half-years; the second delivers a line again with another date."""
    early, late = dt.datetime(2021, 2, 1), dt.datetime(2021, 11, 1)
    rows = [("a.csv", 2, early, "01-30-2021 8:00", 5.0), ("a.csv", 3, early, "01-30-2021 9:00", 7.0)]
    rows += [("a.csv", 2, late, "01-31-2021 8:00", 5.0), ("b.csv", 2, late, "10-30-2021 8:00", 9.0)]
    full = [(f, n, t, start, start, "Negocio", "Centro", "Porto", "Visita", km) for f, n, t, start, km in rows]
    columns = "file_name string, line_no long, loaded_at timestamp, DATA_INICIO string, DATA_FIM string, CATEGORIA string, LOCAL_INICIO string, LOCAL_FIM string, PROPOSITO string, DISTANCIA double"
    return spark.createDataFrame(full, columns)


def state(spark, root):
    """Gold and the log of its changes."""
    gold = layered.read_gold(spark, root).collect()
    log = spark.read.option("recursiveFileLookup", "true").schema(layered.CHANGES).parquet(f"{root}/{layered.GOLD_CHANGES}").collect()
    return sorted(map(tuple, gold), key=repr), sorted(map(tuple, log), key=repr)


def test_restart_after_every_write(spark, tmp_path, monkeypatch):
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    records = deliveries(spark)
    base = tmp_path / "base"
    layered.ingest_deliveries(spark, records, str(base), max_batches=1)
    whole = tmp_path / "whole"
    shutil.copytree(base, whole)
    layered.ingest_deliveries(spark, records, str(whole))
    expected = state(spark, str(whole))
    assert {r[0]: r[1] for r in expected[0]} == {dt.date(2021, 1, 30): 1, dt.date(2021, 1, 31): 1, dt.date(2021, 10, 30): 1}

    plain, writes = DataFrameWriter.parquet, 0
    while True:
        writes += 1
        root, done = tmp_path / f"stopped-{writes}", []
        shutil.copytree(base, root)

        def write(self, *args, limit=writes, done=done, **options):
            plain(self, *args, **options)
            done.append(1)
            if len(done) == limit:
                raise Stopped

        monkeypatch.setattr(DataFrameWriter, "parquet", write)
        try:
            layered.ingest_deliveries(spark, records, str(root))
            break
        except Stopped:
            monkeypatch.setattr(DataFrameWriter, "parquet", plain)
            layered.ingest_deliveries(spark, records, str(root))
            assert state(spark, str(root)) == expected, f"stopped after write {writes}"
    assert writes > 4
