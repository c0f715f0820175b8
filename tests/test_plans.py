"""Physical-plan properties: pruned scans, one exchange, partition pruning, no Python in SQL paths."""

import datetime as dt
import io
import re
from contextlib import redirect_stdout

from pyspark.sql import functions as F
from tripkit.plans import trips


def plan_text(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_daily_summary_reads_four_columns_and_shuffles_once(spark, data_root):
    text = plan_text(trips.daily_summary(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<DATA_INICIO:string,CATEGORIA:string,PROPOSITO:string,DISTANCIA:double>" in text
    assert text.count("Exchange (") == 1
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_multi_column_reports_scan_the_source_once(spark, data_root):
    path = f"{data_root}/sf0.001"
    for fn in (trips.value_counts, trips.null_rows, trips.source_profile_report, trips.top_values):
        text = plan_text(fn(spark, path))
        assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1, fn.__name__


def test_top_values_limits_each_column_before_the_window(spark, data_root):
    text = plan_text(trips.top_values(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text
