"""Streaming daily summary: two waves of arrival files, a restart, and the batch result."""

import datetime as dt

from tripkit.operators import cleaning, summaries
from tripkit.operators import trip_schema as ts
from tripkit.streaming import daily


def made_up_rows(start, n):
    # Made-up trips spread over a few days, with a null time and a marker purpose.
    rows = []
    for i in range(start, start + n):
        when = None if i % 17 == 0 else f"01-{1 + i % 5:02d}-2024 {i % 24}:{i % 60:02d}"
        rows.append(("f.csv", i, dt.datetime(2024, 1, 6, 12), when, None,
                     "Negocio" if i % 2 else "Pessoal", "A", "B", "UNK" if i % 7 == 0 else "Reunião",
                     float(i % 13) / 10))
    return rows


def test_stream_with_restart_equals_batch(spark, tmp_path):
    landing, root, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = spark.createDataFrame(made_up_rows(0, 200), ts.RECORD_SCHEMA)
    late = spark.createDataFrame(made_up_rows(200, 150), ts.RECORD_SCHEMA)
    first.write.parquet(landing, mode="append")
    daily.run_daily_summary(spark, landing, root, ckpt)
    late.write.parquet(landing, mode="append")
    daily.run_daily_summary(spark, landing, root, ckpt)
    streamed = sorted(map(tuple, daily.read_gold(spark, root).collect()), key=repr)
    batch = first.unionByName(late).transform(cleaning.to_raw).transform(cleaning.to_silver)
    expected = sorted(map(tuple, summaries.daily_summary(batch).collect()), key=repr)
    assert streamed == expected
    daily.run_daily_summary(spark, landing, root, ckpt)
    assert sorted(map(tuple, daily.read_gold(spark, root).collect()), key=repr) == expected
