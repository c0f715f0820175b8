"""Trip cleaning and gold summary on small made-up rows, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from tripkit.operators import cleaning, profiling, summaries


def test_reference_date_parses_only_the_exact_pattern(spark):
    vals = [
        ("01-02-2016 1:25", dt.date(2016, 1, 2)),
        ("01-02-2016 01:25", dt.date(2016, 1, 2)),
        ("1-2-2016 1:25", None),
        ("02-30-2016 1:25", None),
        ("01-02-2016 24:00", None),
        ("01-02-2016 1:25:00", None),
        (" 01-02-2016 1:25", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(v,) for v, _ in vals], "DATA_INICIO string")
    got = [r.DT_REFE for r in df.transform(cleaning.add_reference_date).collect()]
    assert got == [e for _, e in vals]


def test_cast_needs_the_pattern(spark):
    df = spark.createDataFrame([("01-02-2016 1:25",)], "DATA_INICIO string")
    with_fmt = df.transform(lambda d: cleaning.cast_columns(d, ["DATA_INICIO"])).first()[0]
    plain = df.transform(lambda d: cleaning.cast_columns(d, ["DATA_INICIO"], fmt=None)).first()[0]
    assert with_fmt == dt.datetime(2016, 1, 2, 1, 25)
    assert plain is None


def test_fill_missing_matches_whole_values_ignoring_case_only(spark):
    vals = [None, "UNK", "N/A", "Unknown Location", " unk", "unknown", "", "Centro"]
    df = spark.createDataFrame([(v,) for v in vals], "PROPOSITO string")
    once = df.transform(lambda d: cleaning.fill_missing(d, ["PROPOSITO"]))
    got = [r[0] for r in once.collect()]
    assert got == ["não_registrado"] * 4 + [" unk", "unknown", "", "Centro"]
    twice = once.transform(lambda d: cleaning.fill_missing(d, ["PROPOSITO"]))
    assert [r[0] for r in twice.collect()] == got


def test_daily_summary_values(spark):
    rows = [("2021-03-05", "Pessoal" if k % 4 else "NEGOCIO", 1.5 * k, "REUNIÃO" if k < 3 else "Visita") for k in range(1, 9)]
    rows.append(("2021-03-06", "outra", 40.0, "reunião"))
    df = spark.createDataFrame(rows, "DT_REFE string, CATEGORIA string, DISTANCIA double, PROPOSITO string")
    got = {r.DT_REFE.day: r for r in summaries.daily_summary(df).collect()}
    counts = ("QT_CORR", "QT_CORR_NEG", "QT_CORR_PESS", "QT_CORR_REUNI", "QT_CORR_NAO_REUNI")
    assert [got[5][c] for c in counts] == [8, 2, 6, 2, 6]
    assert (got[5].VL_MAX_DIST, got[5].VL_MIN_DIST, got[5].VL_AVG_DIST) == (12.0, 1.5, 6.8)
    assert [got[6][c] for c in counts] == [1, 0, 0, 1, 0]


def test_accents_and_null_purpose_count_in_no_category(spark):
    df = spark.createDataFrame([("2016-08-01", "Negócio", None, None)],
                               "DT_REFE string, CATEGORIA string, DISTANCIA double, PROPOSITO string")
    r = summaries.daily_summary(df).first()
    assert (r.QT_CORR, r.QT_CORR_NEG, r.QT_CORR_PESS, r.QT_CORR_REUNI, r.QT_CORR_NAO_REUNI) == (1, 0, 0, 0, 0)
    assert r.VL_AVG_DIST is None and r.VL_MAX_DIST is None


def test_mean_is_exact_and_rounds_half_up(spark):
    df = spark.createDataFrame([("2024-01-01", 6.6), ("2024-01-01", 0.1), ("2024-01-02", -0.05), ("2024-01-02", -0.1)],
                               "DT_REFE string, DISTANCIA double").withColumn("CATEGORIA", F.lit(None).cast("string")).withColumn(
        "PROPOSITO", F.lit("x"))
    got = {r.DT_REFE: r.VL_AVG_DIST for r in summaries.daily_summary(df).collect()}
    assert got[dt.date(2024, 1, 1)] == 3.4
    assert got[dt.date(2024, 1, 2)] == -0.1


def test_monthly_mean_is_mean_of_daily_means(spark):
    rows = [("2024-01-01", 10.0), ("2024-01-02", 2.0), ("2024-01-02", 2.0), ("2024-01-02", 2.0), (None, 99.0)]
    df = spark.createDataFrame(rows, "d string, DISTANCIA double").select(
        F.col("d").cast("date").alias("DT_REFE"), "DISTANCIA",
        F.lit("Negocio").alias("CATEGORIA"), F.lit("Reunião").alias("PROPOSITO"))
    gold = summaries.daily_summary(df)
    m = summaries.monthly_distance(gold).collect()
    assert len(m) == 1 and m[0].VL_AVG_DIST == 6.0 and m[0].VL_MAX_DIST == 10.0


def test_invalid_measures_and_null_audit(spark):
    df = spark.createDataFrame(
        [("f", 1, None, -1.0, None), ("f", 2, None, 0.0, "x"), ("f", 3, None, None, ""), ("f", 4, None, 0.1, None)],
        "file_name string, line_no bigint, loaded_at timestamp, DISTANCIA double, PROPOSITO string")
    bad = sorted(r.line_no for r in profiling.invalid_measure_rows(df).collect())
    assert bad == [1, 2, 3]
    nulls = profiling.null_rows(df, columns=["PROPOSITO"]).collect()
    assert sorted(r.line_no for r in nulls) == [1, 4]


def test_latest_delivery_keeps_newest_line(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    df = spark.createDataFrame(
        [("f", 1, t1, "a"), ("f", 1, t2, "b"), ("f", 1, t2, "b"), ("f", 2, t1, "c")],
        "file_name string, line_no bigint, loaded_at timestamp, v string")
    got = sorted((r.line_no, r.v) for r in profiling.latest_delivery(df).collect())
    assert got == [(1, "b"), (2, "c")]
