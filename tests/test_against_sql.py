"""Reports compared with DuckDB SQL over the same tables (small and odd data)."""

import datetime
import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from tripkit.plans import corpus, corpus_sql, layered, message_sql, registers, scoring, scoring_sql, tagging, trip_sql, trips

TRIP_QUERIES = [
    "daily_summary", "reference_date", "cast_columns", "fill_missing", "null_rows", "invalid_measure_rows",
    "table_profile", "value_counts", "top_values", "source_profile_report", "duplicate_row_report",
    "latest_delivery_dedup", "late_row_report", "unparsable_time_report", "trip_duration",
    "hour_weekday_counts", "route_counts", "place_daily_counts", "month_key", "monthly_trips",
    "monthly_purpose", "monthly_category", "monthly_distance", "mileage_report",
]


def cell(v):
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if isinstance(v, (list, np.ndarray)):
        return tuple(cell(x) for x in v)
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        return str(pd.Timestamp(v))
    if isinstance(v, (float, np.floating)):
        return round(float(v), 9)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    return str(v)


def rows(pdf):
    return sorted((tuple(cell(v) for v in r) for r in pdf.astype(object).values.tolist()), key=repr)


def duck(folder):
    con = duckdb.connect()
    for t in ("trip_records", "message_texts", "tagged_sentences", "given_names", "surnames",
              "subword_vocab", "tagger_outputs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", TRIP_QUERIES)
def test_trip_report_matches_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    got = getattr(trips, name)(spark, path).toPandas()
    exp = duck(path).execute(getattr(trip_sql, name.upper() + "_SQL")).df()
    assert list(got.columns) == list(exp.columns)
    assert rows(got) == rows(exp)


@pytest.mark.parametrize("name,sql", [
    ("trip_layers_job", "DAILY_SUMMARY_SQL"), ("layer_write", "LAYER_ROWS_SQL"),
    ("gold_monthly_report", "GOLD_MONTHLY_REPORT_SQL"), ("trip_incremental_ingest", "TRIP_INCREMENTAL_INGEST_SQL"),
    ("silver_merge_upsert", "SILVER_MERGE_UPSERT_SQL"), ("gold_partition_refresh", "DAILY_SUMMARY_SQL"),
    ("layer_reconciliation", "LAYER_RECONCILIATION_SQL"), ("day_lookup", "DAY_LOOKUP_SQL"),
])
def test_layered_job_matches_sql(spark, data_root, name, sql):
    path = f"{data_root}/odd"
    got = getattr(layered, name)(spark, path).toPandas()
    exp = duck(path).execute(getattr(trip_sql, sql)).df()
    assert rows(got) == rows(exp)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["trip_history_job", "place_dimension_job"])
def test_register_matches_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    got = getattr(registers, name)(spark, path).toPandas()
    exp = duck(path).execute(getattr(trip_sql, name.upper() + "_SQL")).df()
    assert list(got.columns) == list(exp.columns)
    assert rows(got) == rows(exp)


@pytest.mark.parametrize("name", ["message_profile", "duplicate_message_report"])
def test_message_report_matches_sql(spark, data_root, name):
    path = f"{data_root}/odd"
    got = getattr(tagging, name)(spark, path).toPandas()
    exp = duck(path).execute(getattr(message_sql, name.upper() + "_SQL")).df()
    assert rows(got) == rows(exp)


CORPUS_QUERIES = [
    (corpus, "corpus_validation"), (corpus, "tag_distribution"), (corpus, "entity_span_stats"),
    (corpus, "corpus_dedup"), (corpus, "tokenize_words"), (corpus, "lexicon_scan"), (corpus, "lexicon_export"),
    (corpus, "lexicon_build_job"), (corpus, "json_write"), (tagging, "group_entities"),
    (corpus, "lexicon_normalize"),
]


@pytest.mark.parametrize("module,name", CORPUS_QUERIES)
def test_corpus_report_matches_sql(spark, data_root, module, name):
    path = f"{data_root}/odd"
    got = getattr(module, name)(spark, path).toPandas()
    exp = duck(path).execute(getattr(corpus_sql, name.upper() + "_SQL")).df()
    assert list(got.columns) == list(exp.columns)
    assert rows(got) == rows(exp)


def test_label_ids_match_sql(spark, data_root):
    path = f"{data_root}/odd"
    def key(r):
        return tuple(tuple(x) if isinstance(x, list) else x for x in r)

    got = sorted(map(key, corpus.encode_labels(spark, path).collect()), key=repr)
    exp = sorted(map(key, duck(path).execute(corpus_sql.ENCODE_LABELS_SQL).fetchall()), key=repr)
    assert got == exp


def _plain(rows):
    def c(x):
        if isinstance(x, list):
            return tuple(c(y) for y in x)
        if isinstance(x, float):
            return round(x, 9)
        if hasattr(x, "isoformat"):
            return str(x).replace("T", " ")
        return x
    return sorted((tuple(c(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("module,sqlmod,name", [
    (scoring, scoring_sql, "subword_encode"), (scoring, scoring_sql, "align_labels"),
    (scoring, scoring_sql, "subword_vocab_coverage"), (scoring, scoring_sql, "decode_predictions"),
    (scoring, scoring_sql, "entity_metrics"), (scoring, scoring_sql, "evaluate_predictions_job"),
    (scoring, scoring_sql, "model_comparison"), (tagging, corpus_sql, "lexicon_tag_texts"),
    (corpus, corpus_sql, "bio_tag"),
])
def test_encoding_and_scoring_match_sql(spark, data_root, module, sqlmod, name):
    path = f"{data_root}/odd"
    got = _plain(getattr(module, name)(spark, path).collect())
    exp = _plain(duck(path).execute(getattr(sqlmod, name.upper() + "_SQL")).fetchall())
    assert got == exp
