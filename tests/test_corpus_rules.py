"""Tagging, splitting and text rules on small rows built here (names and texts are made up)."""

import math

from pyspark.sql import functions as F

from tripkit.functions import tags as T
from tripkit.functions.text import SENTENCE_PUNCTUATION, title_case, word_tokens
from tripkit.operators import corpus, encoding, evaluation, sampling


def test_title_case_restarts_after_hyphen_and_apostrophe(spark):
    df = spark.createDataFrame([("ana-maria d'avila JOÃO",), ("joão",)], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["Ana-Maria D'Avila João", "João"]


def test_word_tokens(spark):
    df = spark.createDataFrame([("Oi, Ana. a.b Rui?",), ("",), ("  \t",), (None,)], "s string")
    got = [r[0] for r in df.select(word_tokens("s")).collect()]
    assert got == [["Oi", ",", "Ana", ".", "a", ".b", "Rui?"], [], [], None]
    more = df.select(word_tokens("s", SENTENCE_PUNCTUATION)).first()[0]
    assert more[-2:] == ["Rui", "?"]


def test_bio_tag_rules(spark):
    df = spark.createDataFrame(
        [(["Viu", "Rui?"], ["Rui"]), (["Ana", "e", "Ana", "Reis"], ["Ana", "Ana Reis"])],
        "tokens array<string>, names array<string>")
    got = df.select(T.tag_first_word("tokens", "names"), T.tag_whole_names("tokens", "names")).collect()
    assert got[0][0] == ["O", "O"] and got[0][1] == ["O", "O"]
    assert got[1][0] == ["B-PER", "I-PER", "O", "O"]
    assert got[1][1] == ["B-PER", "O", "B-PER", "I-PER"]


def test_align_labels(spark):
    df = spark.createDataFrame([([None, 0, 0, 1, 2, 2, None], ["B-PER", "I-PER", "O"])],
                               "w array<int>, tags array<string>")
    got = df.select(T.align_word_labels("w", T.tags_to_ids("tags"))).first()[0]
    assert got == [-100, 1, 2, 2, 0, 0, -100]


def test_decode_and_metrics(spark):
    scored = spark.createDataFrame([(1, "m", None, [[9.0, 0.0, 0.0], [1.0, 3.0, 3.0]])],
                                   "example_id bigint, model_version string, scored_at timestamp, scores array<array<double>>")
    enc = spark.createDataFrame([(1, [-100, 2])], "sentence_id bigint, labels array<int>")
    r = evaluation.decode(scored, enc).first()
    assert r.true_tags == ["I-PER"] and r.pred_tags == ["B-PER"]
    pairs = spark.createDataFrame(
        [("m", ["B-PER", "I-PER", "O", "B-PER"], ["B-PER", "O", "O", "I-PER"]), ("z", ["O"], ["O"])],
        "model_version string, true_tags array<string>, pred_tags array<string>")
    m = {x.model_version: x for x in evaluation.entity_metrics(pairs).collect()}
    assert (m["m"].precision, m["m"].recall, m["m"].f1) == (0.5, 0.5, 0.5)
    assert (m["z"].precision, m["z"].recall, m["z"].f1) == (0.0, 0.0, 0.0)


def test_validation_reasons_in_order(spark):
    rows = [(1, None, None), (2, ["a"], None), (3, [], []), (4, ["a"], ["O", "O"]), (5, ["a b"], ["O"]),
            (6, ["a"], ["b-per"]), (7, ["a"], ["I-PER"])]
    df = spark.createDataFrame(rows, "sentence_id bigint, tokens array<string>, tags array<string>")
    got = dict((r.sentence_id, r.reason) for r in corpus.invalid_sentences(df).collect())
    assert got == {1: "null_tokens", 2: "null_tags", 3: "empty", 4: "length_mismatch", 5: "bad_token", 6: "bad_tag"}


def test_exact_split_sizes_do_not_depend_on_partitioning(spark):
    for n, sizes in ((5000, (4050, 450, 500)), (19, (16, 2, 1))):
        df = spark.range(n).withColumnRenamed("id", "sentence_id")
        a, got = sampling.three_way(df, "sentence_id")
        assert (got["train"], got["validation"], got["test"]) == sizes
        b, _ = sampling.three_way(df.repartition(7), "sentence_id")
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
        counts = dict(a.groupBy("split").count().collect())
        assert (counts.get("train", 0), counts.get("validation", 0), counts.get("test", 0)) == sizes
    h, s = sampling.holdout(spark.range(5000).withColumnRenamed("id", "sentence_id"), "sentence_id", 0.1, 3,
                            "validation", "train", math.floor)
    assert s == {"validation": 500, "train": 4500}


def test_dense_index_is_a_permutation(spark):
    df = spark.createDataFrame([(i * 7 + 3,) for i in range(1000)], "seq long")
    got = sorted((r.seq, r.idx) for r in sampling.dense_index(df, "seq").collect())
    assert [i for _, i in got] == list(range(1000))


def test_greedy_word_pieces_match_brute_force():
    vocab = {"[PAD]": 0, "[UNK]": 1, "[CLS]": 2, "[SEP]": 3, "ana": 4, "an": 5, "##a": 6, "##na": 7, "b": 8, "##ç": 9}
    cases = {"ana": [4], "anaa": [4, 6], "anna": [5, 7], "bç": [8, 9], "x": [1], "a": [1], "b" * 101: [1]}
    for word, expected in cases.items():
        assert encoding.split_word(word, vocab, 1) == expected


def test_one_far_out_id_leaves_indexes_spread(spark):
    ids = spark.range(20_000).select((F.col("id") * 3).alias("seq")).union(spark.sql("select 9000000000000000000L")).repartition(5)
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # which would merge ranges this small
    try:
        placed = sampling.dense_index(ids, "seq")
        sizes = [r[0] for r in placed.groupBy(F.spark_partition_id()).count().select("count").collect()]
        found = sorted(map(tuple, placed.collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    assert [i for _, i in found] == list(range(20_001)) and found[-1][0] == 9 * 10**18
    assert len(sizes) > 4 and max(sizes) < 8_000


def test_large_tables_are_not_moved_before_per_word_work(spark, tmp_path):
    rows = spark.range(2000).select("id", F.array(F.lit("ana"), F.lit(None).cast("string")).alias("tokens"), F.array(F.lit("B-PER"), F.lit("O")).alias("tags"))
    rows.repartition(12).write.parquet(str(tmp_path / "t"))
    stored = spark.read.parquet(str(tmp_path / "t"))
    pieces = {"[PAD]": 0, "[UNK]": 1, "[CLS]": 2, "[SEP]": 3, "ana": 4}
    vocab = encoding.Vocabulary(spark, spark.createDataFrame(list(pieces.items()), "piece string, piece_id int"))
    moved = lambda: "Exchange" in encoding.encode(stored, vocab)._jdf.queryExecution().executedPlan().toString()
    assert moved()  # a small table is dealt out
    assert encoding.encode(stored, vocab).first().input_ids[:5] == [2, 4, 1, 3, 0]  # a null word is unknown
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        assert not moved()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
