"""Laws of the jobs around the saved person tagger, and of the encoded corpus."""

import math
from collections import Counter, defaultdict

import pytest

from tripkit.plans import corpus, scoring, tagging


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.001"


def test_trained_tagger_is_good_on_held_out_splits(spark, data_root):
    scores = {r.split: r.f1 for r in tagging.tagger_training_job(spark, f"{data_root}/sf0.01").collect()}
    assert min(scores["test"], scores["validation"]) >= 0.8
    assert tagging.train_tagger(spark, f"{data_root}/sf0.01").first().f1 >= 0.8


def test_tagged_words_cover_the_texts(spark, data):
    bodies = {r.text_id: r.body for r in tagging.messages(spark, data).collect()}
    words = defaultdict(list)
    for r in sorted(tagging.tag_texts(spark, data).collect(), key=lambda r: (r.text_id, r.position)):
        assert r.position == len(words[r.text_id])
        assert r.tag in ("O", "B-PER", "I-PER") and 0 <= r.score <= 1
        words[r.text_id].append(r.token)
    for text_id, body in bodies.items():
        spaced = "".join(f" {c}" if c in ".,?!" else c for c in body or "")
        assert words[text_id] == spaced.split()


def test_top_mentions_agree_with_all_mentions(spark, data):
    times, texts = Counter(), defaultdict(set)
    for r in tagging.text_tagging_job(spark, data).collect():
        times[r.mention] += 1
        texts[r.mention].add(r.text_id)
    expected = sorted(times, key=lambda m: (-times[m], m))[:100]
    found = sorted(tagging.top_mentions(spark, data).collect(), key=lambda r: r.rank)
    assert [(r.rank, r.mention, r.occurrences, r.texts) for r in found] == [
        (k, m, times[m], len(texts[m])) for k, m in enumerate(expected, 1)
    ]


def test_estimated_bodies_are_within_a_tenth(spark, data_root):
    bodies = defaultdict(set)
    for r in tagging.messages(spark, f"{data_root}/sf0.01").where("body is not null").collect():
        bodies[r.channel].add(r.body)
    found = {r.channel: r.bodies_estimate for r in tagging.approx_distinct_bodies(spark, f"{data_root}/sf0.01").collect()}
    assert found.keys() == bodies.keys()
    assert all(abs(found[c] - len(b)) <= 0.1 * len(b) for c, b in bodies.items())


def test_encoded_corpus_has_exact_splits_and_both_encodings(spark, data):
    rows = scoring.encoded_corpus_job(spark, data).collect()
    n, size = len(rows), Counter(r.split for r in rows)
    assert size["test"] == n // 10
    assert size["validation"] == math.ceil((n - n // 10) / 10)
    ids = {r.sentence_id: r.input_ids for r in scoring.subword_encode(spark, data).collect()}
    labels = {r.sentence_id: r.labels for r in scoring.align_labels(spark, data).collect()}
    assert all(r.input_ids == ids[r.sentence_id] and r.labels == labels[r.sentence_id] for r in rows)


def test_three_way_split_reads_once_and_moves_nothing(spark, data):
    plan = corpus.split_three_ways(corpus.sentences(spark, data))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan
