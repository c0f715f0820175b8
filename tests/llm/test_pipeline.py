"""The whole corpus pipeline on small made-up documents, and on none."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tripkit.llm.running import stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def written(spark, folder, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 10 else None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(bool(t) and "#" not in t), 0) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_keep_what_they_should(spark, tmp_path):
    draw = random.Random(6)
    words = ["".join(draw.choices("aeilnorst", k=draw.randint(2, 9))) for _ in range(500)]
    texts = [" ".join(draw.choices(words, k=draw.randint(30, 200))) for _ in range(300)]
    texts += [t + " end" for t in texts[:40]] + texts[:20] + [None, "", "too short", texts[0].replace(" ", " a@b.example ", 1)]
    texts += [" ".join(w + "##" for w in texts[i].split()) for i in range(60)]
    folder = written(spark, tmp_path, texts)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts, columns = [], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "test")
        counts.append(docs.select("doc_id").distinct().count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert counts[0] <= 361 and counts[1:] == [300] * 4
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0


def test_pipeline_of_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, [])).count() == 0


def test_one_row_of_each_group_stays_even_if_delivered_twice(spark, tmp_path):
    draw = random.Random(7)
    first, other, third = (" ".join("".join(draw.choices("aeilnorst", k=6)) for _ in range(60)) for _ in range(3))
    rows = [(1, first), (1, first), (2, first + " end"), (3, other), (3, other), (3, other), (4, None), (None, third), (5, ""), (6, third)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOCS)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(1, first), (3, other), (4, None), (None, third), (5, ""), (6, third)], key=str)
