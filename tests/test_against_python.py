"""Queries without SQL, checked against plain Python versions on the small and odd tables."""

import math
import os
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tripkit.operators import corpus as corpus_ops
from tripkit.operators import encoding
from tripkit.plans import corpus, layered, scoring, tagging, trips

LABELS = ["O", "B-PER", "I-PER"]


def usable(r):
    return (r.tokens is not None and r.tags is not None and len(r.tokens) > 0
            and len(r.tokens) == len(r.tags) and all(t in LABELS for t in r.tags))


def spans(tags):
    out, i = [], 0
    while i < len(tags):
        if tags[i] == "B-PER" or (tags[i] == "I-PER" and (i == 0 or tags[i - 1] == "O")):
            j = i + 1
            while j < len(tags) and tags[j] == "I-PER":
                j += 1
            out.append((i, j))
            i = j
        else:
            i += 1
    return out


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def sentences(spark, odd):
    return spark.read.parquet(f"{odd}/tagged_sentences.parquet").collect()


def test_subword_encoding_matches_python(spark, odd, sentences):
    vocab = {r.piece: r.piece_id for r in spark.read.parquet(f"{odd}/subword_vocab.parquet").collect()}
    got = {r.sentence_id: r for r in scoring.encoded_valid(spark, odd).collect()}
    for s in sentences:
        if not usable(s):
            assert s.sentence_id not in got
            continue
        pieces, wids = [], []
        for w_i, w in enumerate(s.tokens):
            p = encoding.split_word(w, vocab, vocab["[UNK]"])
            pieces += p
            wids += [w_i] * len(p)
        ids = [vocab["[CLS]"]] + pieces[:126] + [vocab["[SEP]"]]
        w = [None] + wids[:126] + [None]
        pad = 128 - len(ids)
        r = got[s.sentence_id]
        assert r.input_ids == ids + [vocab["[PAD]"]] * pad
        assert r.attention_mask == [1] * len(ids) + [0] * pad
        assert r.word_ids == w + [None] * pad
        labels, prev = [], None
        for x in r.word_ids:
            if x is None:
                labels.append(-100)
            elif x != prev:
                labels.append(LABELS.index(s.tags[x]))
            else:
                labels.append(2 if s.tags[x] == "B-PER" else LABELS.index(s.tags[x]))
            prev = x
        assert r.labels == labels


def test_entity_metrics_match_python(spark, data_root):
    path = f"{data_root}/sf0.001"
    dec = scoring.decode_predictions(spark, path).collect()
    agg = defaultdict(lambda: [0, 0, 0, 0])
    for r in dec:
        t, p = set(spans(r.true_tags)), set(spans(r.pred_tags))
        a = agg[r.model_version]
        a[0] += 1
        a[1] += len(t)
        a[2] += len(p)
        a[3] += len(t & p)
    got = {r.model_version: r for r in scoring.entity_metrics(spark, path).collect()}
    for m, (n, te, pe, c) in agg.items():
        g = got[m]
        assert (g.rows, g.true_entities, g.pred_entities, g.correct) == (n, te, pe, c)
        prec = c / pe if pe else 0.0
        rec = c / te if te else 0.0
        assert g.f1 == pytest.approx(2 * prec * rec / (prec + rec) if prec + rec else 0.0)


def test_bio_tag_modes_match_python(spark, odd, sentences):
    got = {(r.sentence_id, r.mode): r.tags for r in corpus.bio_tag(spark, odd).collect()}
    for s in sentences:
        if not usable(s):
            continue
        names = []
        for a, b in spans(s.tags):
            nm = " ".join(s.tokens[a:b])
            if nm not in names:
                names.append(nm)
        first = ["O"] * len(s.tokens)
        for nm in names:
            words = nm.split(" ")
            if words[0] in s.tokens:
                i = s.tokens.index(words[0])
                for k in range(len(words)):
                    if i + k < len(first):
                        first[i + k] = "B-PER" if k == 0 else "I-PER"
        whole = ["O"] * len(s.tokens)
        for nm in sorted(names, key=lambda x: -len(x.split(" "))):
            words = nm.split(" ")
            k = len(words)
            for i in range(len(s.tokens)):
                if s.tokens[i:i + k] == words and all(t == "O" for t in whole[i:i + k]):
                    whole[i:i + k] = ["B-PER"] + ["I-PER"] * (k - 1)
        assert got[(s.sentence_id, "first_word")] == first
        assert got[(s.sentence_id, "whole_name")] == whole


def title(s):
    out, prev_letter = [], False
    for ch in s:
        letter = unicodedata.category(ch)[0] in "LM"
        out.append(ch.upper() if letter and not prev_letter else ch.lower())
        prev_letter = letter
    return "".join(out)


def test_lexicon_normalize_matches_python(spark, odd):
    rows = spark.read.parquet(f"{odd}/given_names.parquet").collect()
    exp = defaultdict(lambda: [0, 0, set()])
    for r in rows:
        if r.nome is None:
            continue
        n = unicodedata.normalize("NFC", r.nome).strip()
        if not n:
            continue
        e = exp[title(n)]
        e[0] += 1
        e[1] += r.ocorrencias
        if r.sexo is not None:
            e[2].add(r.sexo)
    got = {r.name: (r.rows, r.registrations, r.sexes) for r in corpus.lexicon_normalize(spark, odd).collect()}
    assert got == {k: (v[0], v[1], sorted(v[2])) for k, v in exp.items()}


def test_lexicon_mentions_match_python(spark, odd):
    import re
    firsts = {title(unicodedata.normalize("NFC", r.nome).strip())
              for r in spark.read.parquet(f"{odd}/given_names.parquet").collect()
              if r.nome is not None and unicodedata.normalize("NFC", r.nome).strip()}
    lasts = {title(unicodedata.normalize("NFC", r.line).strip())
             for r in spark.read.parquet(f"{odd}/surnames.parquet").collect()
             if unicodedata.normalize("NFC", r.line).strip()}
    exp = set()
    for r in spark.read.parquet(f"{odd}/message_texts.parquet").collect():
        if r.body is None:
            continue
        toks = re.sub(r"([.,?!])", r" \1", unicodedata.normalize("NFC", r.body)).split()
        i = 0
        while i < len(toks):
            if toks[i] in firsts:
                j = i + 1
                while j < len(toks) and toks[j] in lasts:
                    j += 1
                exp.add((r.text_id, i, j - i, " ".join(toks[i:j])))
                i = j
            else:
                i += 1
    got = {tuple(r) for r in tagging.lexicon_tag_texts(spark, odd).collect()}
    assert got == exp


def test_sampled_entities_follow_their_probabilities(spark, data_root):
    path = f"{data_root}/sf0.001"
    a = corpus.sample_entities(spark, path, n=4000, seed=11)
    rows = a.collect()
    n = len(rows)
    assert sorted(r.example_id for r in rows) == list(range(4000))
    second = sum(r.nome2 is not None for r in rows) / n
    assert abs(second - 0.3) <= 4 * math.sqrt(0.3 * 0.7 / n)
    with_surname = sum(" " in r.nome for r in rows) / n
    assert with_surname >= 0.5 - 4 * math.sqrt(0.25 / n)
    b = corpus.sample_entities(spark, path, n=4000, seed=11)
    assert sorted(map(tuple, b.collect())) == sorted(map(tuple, rows))


def test_labelled_corpus_is_consistent(spark, data_root):
    rows = corpus.labelled_corpus_job(spark, f"{data_root}/sf0.001", n=1000, seed=5).collect()
    assert len(rows) == 1000
    assert Counter(r.split for r in rows) == {"test": 100, "train": 900}
    for r in rows:
        assert len(r.tokens) == len(r.tags)
        assert "".join(r.tokens) == "".join(r.sentence.split())


def test_approximate_queries_within_bounds(spark, data_root):
    path = f"{data_root}/sf0.01"
    df = trips.trips(spark, path)
    exact = dict(
        trips.place_daily_counts(spark, path).where(F.col("DT_REFE").isNotNull())
        .groupBy(F.trunc("DT_REFE", "month").alias("m")).agg(F.count_distinct("LOCAL_INICIO")).collect()
    )
    for r in trips.approx_distinct_places(spark, path).collect():
        assert abs(r.places_estimate - exact[r.mes]) <= 0.1 * exact[r.mes]
    n = df.count()
    counts = dict(trips.place_daily_counts(spark, path).groupBy("LOCAL_INICIO").agg(F.sum("trips")).collect())
    got = {r.LOCAL_INICIO: r.est_trips for r in trips.approx_top_places(spark, path).collect()}
    for place, c in counts.items():
        if c >= 0.01 * n:
            assert abs(got[place] - c) <= 0.05 * c
        if c < 0.005 * n:
            assert place not in got


def test_mentions_obey_their_laws(spark, data_root):
    path = f"{data_root}/sf0.001"
    bodies = {r.text_id: r.body for r in spark.read.parquet(f"{path}/message_texts.parquet").collect()}
    by_text = defaultdict(list)
    for m in tagging.text_tagging_job(spark, path).collect():
        assert bodies[m.text_id][m.start:m.end] == m.mention
        assert 0.0 <= m.score <= 1.0
        by_text[m.text_id].append(m)
    for ms in by_text.values():
        ms.sort(key=lambda m: m.mention_no)
        assert all(a.end <= b.start for a, b in zip(ms, ms[1:]))
    for r in tagging.mask_person_names(spark, path).collect():
        ms = by_text.get(r.text_id, [])
        assert r.n_masked == len(ms)
        expect, last = [], 0
        for m in ms:
            expect.append(bodies[r.text_id][last:m.start])
            expect.append("[PESSOA]")
            last = m.end
        expect.append(bodies[r.text_id][last:])
        assert r.masked_body == "".join(expect)


def test_restarted_ingest_equals_one_run(spark, data_root, tmp_path):
    path = f"{data_root}/odd"
    records = trips.trips(spark, path)
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    layered.ingest_deliveries(spark, records, one)
    layered.ingest_deliveries(spark, records, two, max_batches=2)
    layered.ingest_deliveries(spark, records, two, max_batches=1)
    assert layered.ingest_deliveries(spark, records, two) >= 0
    a = sorted(map(tuple, layered.read_gold(spark, one).collect()), key=repr)
    b = sorted(map(tuple, layered.read_gold(spark, two).collect()), key=repr)
    assert a == b
    assert layered.ingest_deliveries(spark, records, two) == 0


def test_distance_quantiles_within_rank_error(spark, data_root):
    path = f"{data_root}/sf0.01"
    by_month = defaultdict(list)
    from tripkit.operators import cleaning
    df = trips.trips(spark, path).transform(cleaning.add_reference_date)
    for r in df.where("DT_REFE IS NOT NULL AND DISTANCIA IS NOT NULL").select(
            F.trunc("DT_REFE", "month").alias("m"), "DISTANCIA").collect():
        by_month[r.m].append(r.DISTANCIA)

    def exact(xs, q):
        xs = sorted(xs)
        need = math.ceil(q * len(xs) - 1e-12)
        return xs[max(need, 1) - 1]

    for r in trips.approx_distance_quantiles(spark, path).collect():
        xs = by_month[r.mes]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            assert exact(xs, max(q - 0.01, 0)) <= v <= exact(xs, min(q + 0.01, 1))


def test_decoded_tags_match_python(spark, data_root):
    path = f"{data_root}/sf0.001"
    labels = {r.sentence_id: r.labels for r in scoring.align_labels(spark, path).collect()}
    outs = {(r.example_id, r.model_version, r.scored_at): r.scores
            for r in spark.read.parquet(f"{path}/tagger_outputs.parquet").collect()}
    got = {(r.example_id, r.model_version, r.scored_at.replace(tzinfo=None) if r.scored_at else None): r
           for r in scoring.decode_predictions(spark, path).collect()}
    expected = {k for k in outs if k[0] in labels}
    assert len(got) == len(expected)
    for (eid, mv, at), scores in outs.items():
        if eid not in labels:
            continue
        r = got[(eid, mv, at)]
        keep = [(lab, s.index(max(s))) for lab, s in zip(labels[eid], scores) if lab != -100]
        assert r.true_tags == [LABELS[a] for a, _ in keep]
        assert r.pred_tags == [LABELS[b] for _, b in keep]


def test_name_leakage_matches_its_split(spark, data_root):
    path = f"{data_root}/sf0.001"
    rows = corpus.split_three_ways(corpus_ops.tagged_valid(corpus.sentences(spark, path))).collect()
    names = defaultdict(Counter)
    for r in rows:
        for a, b in spans(r.tags):
            names[r.split][" ".join(r.tokens[a:b])] += 1
    exp = {(s, e, c, e in names["train"]) for s in ("validation", "test") for e, c in names[s].items()}
    got = {tuple(r) for r in corpus_ops.name_leakage(spark.createDataFrame(rows)).collect()}
    assert got == exp


def test_model_comparison_uses_common_examples(spark, data_root):
    path = f"{data_root}/sf0.01"
    got = {r.model_version: r for r in scoring.model_comparison(spark, path).collect()}
    assert set(got) == {"ner-a", "ner-b"}
    assert got["ner-a"].examples == got["ner-b"].examples
    for r in got.values():
        assert 0.0 <= r.exact_match_share <= 1.0 and 0.0 <= r.f1 <= 1.0


def test_template_choices_are_uniform(spark, data_root):
    path = f"{data_root}/sf0.001"
    rows = corpus.render_templates(spark, path, n=7200, seed=3).collect()
    k = spark.read.parquet(f"{path}/sentence_templates.parquet").count()
    counts = Counter(r.template_id for r in rows)
    p = 1 / k
    se = math.sqrt(p * (1 - p) / len(rows))
    assert all(abs(c / len(rows) - p) <= 4 * se for c in counts.values())
    for r in rows[:200]:
        assert r.nome in r.sentence or "{nome}" not in r.sentence
        assert "  " not in r.sentence and r.sentence == r.sentence.strip()


def test_command_line_builds_layers(spark, tmp_path):
    from tripkit.__main__ import main
    src = tmp_path / "in"
    src.mkdir()
    # A made-up delivery file.
    (src / "a.csv").write_text(
        "DATA_INICIO;DATA_FIM;CATEGORIA;LOCAL_INICIO;LOCAL_FIM;PROPOSITO;DISTANCIA\n"
        "01-02-2016 1:25;01-02-2016 1:40;Negocio;A;B;Reunião;6.6\n"
        "01-02-2016 2:25;01-02-2016 2:40;Pessoal;A;UNK;;0.1\n", encoding="utf-8")
    main(["layers", "--source", str(src), "--target", str(tmp_path / "out")])
    gold = spark.read.parquet(str(tmp_path / "out" / "gold")).collect()
    assert len(gold) == 1 and gold[0].QT_CORR == 2 and gold[0].VL_AVG_DIST == 3.4


def test_hot_place_is_counted_exactly(spark):
    # Made-up trips: one pick-up place holds a third of all rows.
    from pyspark.sql import Row

    from tripkit.operators import profiling
    rows = [Row(DATA_INICIO=f"01-{1 + i % 28:02d}-2024 1:00", LOCAL_INICIO="Terminal" if i % 3 == 0 else f"p{i % 500}",
                DISTANCIA=1.0) for i in range(30000)]
    df = spark.createDataFrame(rows).repartition(16)
    per_day = profiling.place_daily_counts(df).where(F.col("LOCAL_INICIO") == "Terminal").agg(F.sum("trips")).first()[0]
    assert per_day == 10000
    top = {r.LOCAL_INICIO: r.est_trips for r in profiling.approx_top_places(df).collect()}
    assert top == {"Terminal": 10000.0}


def test_tagger_error_report_covers_the_test_split(spark, data_root):
    path = f"{data_root}/sf0.001"
    rows = tagging.tagger_error_report(spark, path).collect()
    shares = defaultdict(float)
    for r in rows:
        shares[(r.origin, r.true_tag)] += r.share
    assert all(abs(v - 1.0) < 1e-9 for v in shares.values())
    test = corpus.split_three_ways(corpus_ops.valid_sentences(corpus.sentences(spark, path))).where("split = 'test'")
    assert sum(r.positions for r in rows) == sum(len(r.tokens) for r in test.collect())


def test_lexicon_coverage_matches_python(spark, data_root):
    path = f"{data_root}/sf0.001"
    firsts = {title(unicodedata.normalize("NFC", r.nome).strip())
              for r in spark.read.parquet(f"{path}/given_names.parquet").collect()
              if r.nome is not None and unicodedata.normalize("NFC", r.nome).strip()}
    lasts = {title(unicodedata.normalize("NFC", r.line).strip())
             for r in spark.read.parquet(f"{path}/surnames.parquet").collect()
             if unicodedata.normalize("NFC", r.line).strip()}
    channel = {r.text_id: r.channel for r in spark.read.parquet(f"{path}/message_texts.parquet").collect()}
    exp = defaultdict(lambda: [0, 0, 0, 0])
    for m in tagging.text_tagging_job(spark, path).collect():
        w = unicodedata.normalize("NFC", m.mention).split(" ")
        e = exp[channel[m.text_id]]
        e[0] += 1
        e[1] += w[0] in firsts
        e[2] += len(w) > 1
        e[3] += len(w) > 1 and w[-1] in lasts
    got = {r.channel: [r.mentions, r.first_known, r.multi_word, r.last_known]
           for r in tagging.lexicon_coverage(spark, path).collect()}
    assert got == dict(exp)


def test_gold_change_log_chains_to_final_gold(spark, data_root):
    path = f"{data_root}/odd"
    log = sorted(layered.gold_change_log(spark, path).collect(), key=lambda r: r.batch)
    last = {}
    for r in log:
        assert r.previous_trips == last.get(r.DT_REFE)
        last[r.DT_REFE] = r.new_trips
    final = {r.DT_REFE: r.QT_CORR for r in layered.trip_incremental_ingest(spark, path).collect()}
    assert {d: n for d, n in last.items() if n is not None} == final
