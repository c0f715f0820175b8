"""Periodic runs against brute force, on small made-up word sequences."""

import random

from tripkit.llm import periodic_runs


def plain_lyndon_lengths(codes):
    ends = [next((j for j in range(i + 1, len(codes)) if codes[j:] < codes[i:]), len(codes)) for i in range(len(codes))]
    return [j - i for i, j in enumerate(ends)]


def plain_runs(words):
    """Every run and the collapsed text, by trying all periods."""
    runs = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            whole = words[i : j + q]
            if len(whole) >= max(6, 4 * q) and all(whole[p:] != whole[:-p] for p in range(1, q)):
                runs.append((i, len(whole), q))
            i = j + 1
    runs.sort(key=lambda r: (r[0], r[2]))
    dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_words(n):
    draw = random.Random(1)
    for _ in range(n):
        words = draw.choices("abcde"[: draw.randint(1, 5)], k=draw.randint(0, 25))
        if words and draw.random() < 0.6:
            words = words[: draw.randint(0, 5)] + words[: draw.randint(1, 7)] * draw.randint(2, 9) + words[: draw.randint(0, 9)]
        yield words


def test_lyndon_lengths_equal_brute_force():
    for words in made_up_words(3000):
        names = sorted(set(words))
        codes = [names.index(w) for w in words]
        assert periodic_runs.lyndon_lengths(codes) == plain_lyndon_lengths(codes)


def test_runs_equal_brute_force(spark):
    texts = [(" ", "\n", " \t ")[i % 3].join(words) for i, words in enumerate(made_up_words(1500))]
    texts += [None, "", " \n", "x " * 20_000 + "y", "a\xa0b " * 7, " ".join(map(str, range(500))) + " end" * 6]
    rows = [(i, text, "made up", 7) for i, text in enumerate(texts)] + [(0, "b b b b b b", "again", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, row int")
    found = periodic_runs.periodic_runs(docs, ["doc_id", "text"]).collect()
    assert len(found) == len(rows)
    for r in found:
        words = (r.row.text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        assert (r.n_words, ([tuple(run) for run in r.runs], r.collapsed)) == (len(words), plain_runs(words))


def test_strongest_run_is_the_first_of_equals(spark):
    texts = ["a a a a a a x b c b c b c b c b c b c", "p q", "a a a a a a a x b b b b b b b", None]
    digest = periodic_runs.run_digest(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in digest.collect()}
    assert found == {0: (2, 0, 6, 1, 6000), 1: (0, None, None, None, None), 2: (2, 0, 7, 1, 7000), 3: (0, None, None, None, None)}


def test_no_documents_give_no_rows(spark):
    assert periodic_runs.run_digest(spark.createDataFrame([], "doc_id long, text string")).collect() == []
