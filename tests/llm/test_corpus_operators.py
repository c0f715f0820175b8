"""Operators on whole corpora against brute-force versions, on small made-up texts and vectors."""

import random
from collections import Counter, defaultdict

import numpy as np

from tripkit.llm import embedding_links, mixing, near_duplicates, repeated_passages, resharding
from tripkit.llm.components import components

TEXTS = "doc_id long, text string, source string, n int"


def groups(nodes, links):
    """The smallest node reachable from each."""
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (300, 200), (250, 300)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == groups({n for link in links for n in link}, links)


def made_up_corpus():
    """Word salads, changed copies of some, exact copies, and texts with few or no words."""
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(30, 150))) for _ in range(60)]
    for text in texts[:25]:
        for changes in (1, 2, 6):
            parts = text.split(" ")
            for _ in range(changes):
                parts[draw.randrange(len(parts))] = "changed"
            texts.append(" ".join(parts))
    return texts + texts[:10] * 3 + ["one two", "one two", "one  two ", "", "", None, None, " "]


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK_SKETCHES", 3)
    texts = dict(enumerate(made_up_corpus()))
    sets = {}
    for i, text in texts.items():
        words = (text or "").split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    count, root = Counter(x for link in links for x in link), groups(sets, links)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, text_key string, copies int")
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_links, r.class_id, r.kept) for r in found} == {i: (count[i], root[i], root[i] == i) for i in sets}


def test_chance_meetings_connect_nothing():
    draw = np.random.default_rng(4)
    centres = draw.integers(0, 256, (5, 144), dtype=np.uint8)
    rows = centres[np.arange(60) % 5]
    changed = draw.random(rows.shape) < 0.1
    rows = np.where(changed, draw.integers(0, 256, rows.shape, dtype=np.uint8), rows)
    assert near_duplicates.chained(rows).tolist() == (np.arange(60) % 5).tolist()
    path = np.repeat(centres[:1], 4, axis=0)  # each row resembles the next one only
    for k in range(1, 4):
        path[k:, 40 * (k - 1) : 40 * k] += 1
    assert near_duplicates.chained(path[[2, 0, 3, 1]]).tolist() == [0, 0, 0, 0]


def test_embedding_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "MEMBERS", 15)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 8))
    vectors = [(centres[i % 12] + draw.normal(size=8) * 0.12).tolist() for i in range(150)]
    vectors += [vectors[0]] * 5 + [None, [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, []]
    rows = [(i, v, None if i % 31 == 30 else i % 2) for i, v in enumerate(vectors)]
    units = {i: (label, np.array(v) / np.linalg.norm(v)) for i, v, label in rows if label is not None and i < 155}
    links = [(a, b) for a in units for b in units if a < b and units[a][0] == units[b][0] and units[a][1] @ units[b][1] >= 0.93]
    count, root = Counter(x for link in links for x in link), groups([r[0] for r in rows], links)
    found = embedding_links.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {i: (count[i], root[i]) for i in root}


def test_embedding_links_of_a_large_label_take_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "MEMBERS", 30)
    monkeypatch.setattr(embedding_links, "VISITORS", 60, raising=False)
    whole = embedding_links.local_components

    def bounded(n, a, b):
        assert n <= 180, f"{n} vectors in one task"
        return whole(n, a, b)

    monkeypatch.setattr(embedding_links, "local_components", bounded)
    draw = np.random.default_rng(3)
    units = draw.normal(size=(600, 16)) + np.repeat(draw.normal(size=(60, 16)) * 3, 10, axis=0)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = [(a, b) for a, b in np.argwhere(units @ units.T >= 0.93).tolist() if a < b]
    count, root = Counter(x for link in links for x in link), groups(range(600), links)
    rows = [(i, unit.tolist(), 1) for i, unit in enumerate(units)]
    found = embedding_links.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert links and {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {i: (count[i], root[i]) for i in root}


def test_repeated_passages_equal_brute_force(spark):
    draw = random.Random(2)
    base = "".join(draw.choice("ab ") for _ in range(3000))
    texts = {
        i: "".join(base[k : k + draw.randint(5, 120)] if draw.random() < 0.7 else "é🙂" * draw.randint(1, 40) for k in draw.sample(range(2900), draw.randint(0, 6)))
        for i in range(200)
    } | {500: None, 501: "", 502: "a" * 2000, 503: "a" * 49, 504: "a" * 50, 505: "x" * 100 + "a" * 60, 506: "a" * 2000}
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        stretches = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {j for k, s in enumerate(stretches) if s in seen for j in range(k, k + 50)}
        seen.update(stretches)
        expected[i] = (len(data), len(gone), sum(j - 1 not in gone for j in gone), bytes(b for j, b in enumerate(data) if j not in gone))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, ranges string, copy int")
    found = repeated_passages.remove_repeated(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def test_rows_that_repeat_a_document_give_one_result_each(spark):
    first, other = "".join(map(str, range(60))), "".join(map(str, range(200, 260)))
    rows = [(1, first), (2, first), (2, first), (3, other), (3, other), (4, first + other), (4, first + other)]
    found = repeated_passages.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = {1: first, 2: "", 3: other, 4: ""}
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in found if r.doc_id < 4) == [(i, kept[i]) for i, _ in rows if i < 4]
    joint = [bytes(r.kept).decode() for r in found if r.doc_id == 4]
    assert len(joint) == 2 and joint[0] == joint[1] and len(joint[0]) < 50


def test_resharding_moves_the_surplus_only(spark, tmp_path):
    flow = resharding.cheapest_flow([30, 50], [20, 20, 40], [[0, 1, 1], [1, 0, 1]])
    assert (flow[0][0], flow[1][1]) == (20, 20)
    assert [sum(f) for f in flow] == [30, 50]
    texts = [f"text {i} " * (i % 9) for i in range(3000)] + ["the same"] * 500 + [None, None]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], TEXTS)
    placed = resharding.reshard(docs, resharding.F.col("block") % 6, 8, str(tmp_path / "moved")).collect()
    assert sorted(r.doc_id for r in placed) == list(range(len(texts)))
    size, homes = Counter(), defaultdict(set)
    for r in placed:
        assert r.text == texts[r.doc_id]
        size[r.shard] += len((r.text or "").encode()) + 1
        homes[r.text].add(r.shard)
    assert max(size.values()) - min(size.values()) < 0.02 * sum(size.values()) / 8
    assert all(len(h) == 1 for h in homes.values())


def test_only_a_text_that_overfills_a_shard_is_split(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(resharding, "BLOCKS", 40)  # so that others share the hot text's block
    texts = ["hot text"] * 4000 + [f"copy {i % 500}" for i in range(2000)] + [None, "", "", None]
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, part int, shard int")
    placed = resharding.reshard(docs, resharding.F.col("block") % 6, 8, str(tmp_path / "moved")).collect()
    size, homes = Counter(), defaultdict(set)
    for r in placed:
        size[r.shard] += len((r.text or "").encode()) + 1
        homes[r.text].add(r.shard)
    assert sorted(r.doc_id for r in placed) == list(range(len(texts)))
    assert len(homes.pop("hot text")) > 1 and all(len(h) == 1 for h in homes.values())
    assert max(size.values()) - min(size.values()) < 0.2 * sum(size.values()) / 8


def test_mixture_meets_its_weights_and_keeps_all(spark):
    rows = [(i, "w " * (1 + i % 5), ("big", "small", None)[0 if i % 20 else 1 + i % 3 % 2], 1) for i in range(6000)]
    mixed = mixing.mix(spark.createDataFrame(rows, TEXTS), entropy=0.95, max_repeats=3.0).collect()
    times = Counter(r.doc_id for r in mixed)
    assert set(times) == {r[0] for r in rows} and max(times.values()) <= 3
    tokens, have = Counter(), Counter()
    for _, text, source, _ in rows:
        tokens[source or ""] += text.count(" ") + 1
    for r in mixed:
        have[r.source or ""] += r.text.count(" ") + 1
        assert 0 <= r.mix_position < 1
    weights = mixing.temperature_weights(tokens, mixing.solve_exponent(tokens, 0.95, 3.0))
    assert all(abs(have[s] / sum(have.values()) - w) < 0.005 for s, w in weights.items())


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], TEXTS)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert repeated_passages.remove_repeated(docs).count() == 0
    assert mixing.mix(docs).count() == 0
    assert embedding_links.similar_vectors(vectors).count() == 0
