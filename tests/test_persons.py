"""Invented names for persons in texts, and scores of found mentions against marks."""

import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tripkit.operators import corpus as labelled
from tripkit.operators import pseudonyms
from tripkit.plans import corpus, persons, tagging


def key(name):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", name).lower())


def names(spark, *entries):
    return spark.createDataFrame([(e,) for e in entries], "entry string")


def test_no_two_persons_share_a_name_and_none_gets_anothers(spark):
    # 27 names for 12 made-up persons, of whom 8 bear such a name themselves.
    mentioned = [f"{a} {b} {c}" for a in ("ana", "rui") for b in ("lima", "sá") for c in ("lima", "reis")]
    mentioned += ["zé", "ana", "maria do carmo", "ana lima"]
    people = spark.createDataFrame([(m,) for m in mentioned], "person string")
    first = names(spark, "Ana", "Rui", "Eva", "Ana", "Maria José", "")
    last = names(spark, "Lima", "Sá", "Reis", "De Souza")
    found = pseudonyms.assign_pseudonyms(people, first, last, 1).collect()
    given = {r.person: r.pseudonym for r in found}
    assert len(found) == 12 == len(set(map(key, given.values())))
    assert given.keys() == set(mentioned) and not set(map(key, given.values())) & set(mentioned)
    assert all(re.fullmatch(r"(Ana|Rui|Eva)( (Lima|Sá|Reis)){2}", p) for p in given.values())
    again = pseudonyms.assign_pseudonyms(people.repartition(7), first.repartition(3), last, 1).collect()
    assert {r.person: r.pseudonym for r in again} == given
    other = pseudonyms.assign_pseudonyms(people, first, last, 2).collect()
    assert {r.person: r.pseudonym for r in other} != given
    with pytest.raises(ValueError, match="too few"):
        pseudonyms.assign_pseudonyms(people, names(spark, "Ana"), last, 1)
    assert pseudonyms.assign_pseudonyms(people.limit(0), first, last, 1).count() == 0


def test_pseudonymized_texts_differ_in_names_only(spark, data_root):
    data = f"{data_root}/sf0.001"
    bodies = {r.text_id: r.body for r in tagging.messages(spark, data).collect() if r.body is not None}
    spans = defaultdict(list)
    for r in tagging.text_tagging_job(spark, data).collect():
        spans[r.text_id].append((r.start, r.end, r.mention))
    rows = persons.pseudonymize_texts_job(spark, data).collect()
    assert {r.text_id for r in rows} == bodies.keys() and len(rows) == len(bodies)
    given, by_body = {}, defaultdict(set)
    for r in rows:
        body, found = bodies[r.text_id], sorted(spans[r.text_id])
        edges = [0, *[x for start, end, _ in found for x in (start, end)], len(body)]
        kept = [re.escape(body[a:b]) for a, b in zip(edges[::2], edges[1::2])]
        match = re.fullmatch("(.+?)".join(kept), r.pseudonymized_body, re.DOTALL)
        assert match and r.n_replaced == len(found)
        for (_, _, mention), new in zip(found, match.groups()):
            assert given.setdefault(key(mention), new) == new
        by_body[body].add(r.pseudonymized_body)
    assert len(given) > 20 and len(set(map(key, given.values()))) == len(given)
    assert not set(map(key, given.values())) & given.keys()
    assert all(len(results) == 1 for results in by_body.values())


def test_mention_scores_equal_a_plain_count(spark, data_root):
    data = f"{data_root}/odd"
    rows = [r for r in spark.read.parquet(f"{data}/marked_texts.parquet").collect() if r.body is not None and r.marks is not None]
    known = set()
    for r in labelled.valid_sentences(corpus.sentences(spark, data)).collect():
        known |= {w for w, t in zip(r.tokens, r.tags) if t != "O"}
    texts = spark.createDataFrame([(r.marked_id, r.body) for r in rows], "text_id long, body string")
    found = defaultdict(set)
    for r in tagging.text_mentions(spark, data, texts).collect():
        found[r.text_id].add((r.start, r.end))
    counts = Counter()
    for r in rows:
        marks = {(m.start, m.end) for m in r.marks if m and None not in tuple(m) and 0 <= m.start < m.end <= len(r.body)}
        for span in marks | found[r.marked_id]:
            words = re.findall(r"[.,?!]|[^\s.,?!]+", r.body[slice(*span)])
            for group in ("all", "seen" if known & set(words) else "unseen"):
                counts[group, "marked"] += span in marks
                counts[group, "predicted"] += span in found[r.marked_id]
                counts[group, "correct"] += span in marks and span in found[r.marked_id]
    scores = {r.name_group: r for r in persons.mention_evaluation_job(spark, data).collect()}
    assert scores.keys() == {"seen", "unseen", "all"} and scores["all"].marked > 50
    for group, r in scores.items():
        marked, predicted, correct = (counts[group, c] for c in ("marked", "predicted", "correct"))
        assert (r.marked, r.predicted, r.correct) == (marked, predicted, correct)
        assert r.precision == (correct / predicted if predicted else 0) and r.recall == (correct / marked if marked else 0)
        assert abs(r.f1 * (r.precision + r.recall) - 2 * r.precision * r.recall) < 1e-12
        assert r.marked == scores["all"].marked or group != "all"


def test_changed_sentences_get_a_new_model(spark, tmp_path):
    rows = spark.range(30).select(F.col("id").alias("sentence_id"), F.array(F.lit("Ana")).alias("tokens"))
    rows.write.parquet(f"{tmp_path}/tagged_sentences.parquet")
    first = tagging.model_path(spark, str(tmp_path))
    assert tagging.model_path(spark, str(tmp_path)) == first
    rows.limit(1).write.mode("append").parquet(f"{tmp_path}/tagged_sentences.parquet")
    assert tagging.model_path(spark, str(tmp_path)) != first


def plain_sentences(body, marks):
    words = [(m.group(), *m.span()) for m in re.finditer(r"[.,?!]|[^\s.,?!]+", body)]
    tags = ["O"] * len(words)
    for start, end in marks:
        hit = [i for i, (_, a, b) in enumerate(words) if a < end and b > start]
        for i in hit:
            tags[i] = "B-PER" if i == hit[0] or tags[i] == "B-PER" else "I-PER"
    sentences, first = [], 0
    for i, (word, _, end) in enumerate(words):
        ends = word in (".", "?", "!") and tags[i] == "O" and body[end : end + 1] not in (".", "?", "!")
        if ends or i == len(words) - 1:
            sentences.append(([w for w, *_ in words[first : i + 1]], tags[first : i + 1]))
            first = i + 1
    return sentences


def test_marked_texts_become_labelled_sentences(spark, data_root):
    expected, faulty = {}, 0
    for r in spark.read.parquet(f"{data_root}/odd/marked_texts.parquet").collect():
        if r.body is None or r.marks is None:
            continue
        if any(m is None or None in tuple(m) or not 0 <= m.start < m.end <= len(r.body) for m in r.marks):
            faulty += 1
            continue
        for i, sentence in enumerate(plain_sentences(r.body, [tuple(m) for m in r.marks])):
            expected[r.marked_id, i] = sentence
    found = persons.marked_corpus_job(spark, f"{data_root}/odd")
    assert faulty and {(r.marked_id, r.sentence_no): (r.tokens, r.tags) for r in found.collect()} == expected
    assert labelled.invalid_sentences(found.withColumnRenamed("marked_id", "sentence_id")).count() == 0


def test_retrained_tagger_is_compared_on_the_same_sentences(spark, data_root):
    rows = {r.model: r for r in persons.tagger_retraining_job(spark, f"{data_root}/sf0.001").collect()}
    saved, new = rows["saved"], rows["retrained"]
    assert saved.sentences == new.sentences > 0 and saved.true_entities == new.true_entities
    assert (saved.chosen, new.chosen) == (saved.f1 >= new.f1, new.f1 > saved.f1)
