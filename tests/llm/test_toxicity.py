"""The toxicity network: slopes against differences, words against a plain split, and accuracy on texts it wasn't shown."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa

from tripkit.llm import toxicity, window_network

DOCS = "doc_id long, text string, toxic int, score string"


def test_slopes_equal_differences():
    draw = np.random.default_rng(3)
    weights = {k: v.astype(float) for k, v in window_network.new_weights(4).items()}
    inputs, label = draw.normal(size=(window_network.WINDOW, 5, 4)), np.array([0.0, 1, 1, 0, 1])

    def loss():
        entered = inputs @ weights["enter"][:, None] + weights["start"][:, None]
        logit = window_network._attend(weights, window_network._read(weights, entered))[2]
        return np.mean(np.log1p(np.exp(logit)) - label * logit)

    slopes = window_network._gradients(weights, inputs, label)
    for name, values in weights.items():
        at = tuple(draw.integers(0, s) for s in values.shape)
        value = values[at]
        values[at] = value + 1e-2
        above = loss()
        values[at] = value - 1e-2
        below = loss()
        values[at] = value
        assert abs((above - below) / 2e-2 - slopes[name][at]) < 1e-4


def test_windows_overlap_and_cover_all_words():
    counts = np.array([0, 1, 32, 33, 100])
    words, text = window_network.windows(counts)
    total = counts.sum()
    for i, (first, n) in enumerate(zip(np.cumsum(counts) - counts, counts)):
        seen = words[text == i]
        assert set(seen[seen < total]) == set(range(first, first + n)) and len(seen) == max(1, -(-(n - 16) // 16))


def test_words_and_beginnings_share_slots_only_when_equal():
    texts = ["Some words, some WORDS", "", "wordsome", "x", "é1some words"]
    counts, slots = toxicity.word_slots(pa.array(texts))
    words = [w for t in texts for w in re.findall(r"[a-z\x80-\U0010ffff]+", t.lower())]
    assert counts.tolist() == [4, 0, 1, 1, 3] and len(words) == len(slots)
    for a, x in zip(words, slots):
        for b, y in zip(words, slots):
            assert (x[0] == y[0]) == (a == b)
            assert [p == q for p, q in zip(x[1:], y[1:])] == [
                a.encode()[:k] == b.encode()[:k] if min(len(a.encode()), len(b.encode())) >= k else max(len(a.encode()), len(b.encode())) < k
                for k in toxicity.BEGINNINGS
            ]


def made_up_documents(n):
    """Word salads of which every fourth holds made-up insults, some in forms that occur once."""
    draw = random.Random(4)
    common = ["".join(draw.choices("aeinrst", k=draw.randint(2, 9))) for _ in range(300)]
    for i in range(n):
        words = draw.choices(common, k=draw.randint(20, 150))
        if i % 4 == 0:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), "grubble" + draw.choice(["", "d", "".join(draw.choices("xyz", k=5))]))
        yield i, " ".join(words), int(i % 4 == 0), "made up"


def test_held_out_texts_are_told_apart(spark):
    rows = list(made_up_documents(1500))
    docs = spark.createDataFrame(rows + [(1501, None, None, "x"), (1502, "", None, "x"), (1503, "grubbled " * 5000, 1, "x")], DOCS)
    # Labels of the fold held out are turned round: none may be learned from.
    labels = spark.createDataFrame(
        [(i, 1 - t if zlib.crc32(str(i).encode()) % 5 == 0 else t) for i, _, t, _ in rows] + [(3, None)], "doc_id long, toxic int"
    )
    found = {r.row.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    held = [(found[i] >= 0.5) == t for i, _, t, _ in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert len(found) == 1503 and np.mean(held) > 0.97 and all(0 <= s <= 1 for s in found.values())
    assert found[1501] == found[1502] < 0.5 < found[1503]


def test_without_labels_scores_are_constant(spark):
    docs = spark.createDataFrame(list(made_up_documents(3)), DOCS)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity.score_toxicity(docs, none).collect()] == [0.0] * 3
    assert toxicity.score_toxicity(docs.limit(0), none).collect() == []
