"""Operators on single texts against plain versions, on small made-up texts."""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripkit.llm import packing, personal_data, quality_rules, token_counts, token_files
from tripkit.llm.token_ids import TextEncoder, read_spec, tokenizer_path

LETTERS = "aA .,'’\n\t  \xa0sé1²<|>é́İß漢🙂\x85\x1c -_▁\x1f@+"


def made_up_texts(n: int, longest: int = 40) -> list:
    """Random strings with odd characters, and some texts that are special to an operator."""
    draw = random.Random(3)
    return ["".join(draw.choice(LETTERS) for _ in range(draw.randint(0, longest))) for _ in range(n)] + [
        None, "", " ", "\n", "<|endoftext|> x<|endoftext|>", "don't DON'T we'll 123 ½", "x" * 5000, "a b " * 3000, "<s> a </s>",
    ]


def documents(spark, texts, **more):
    """Rows with doc_id and text, and columns named like those that operators add."""
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, n_words int")


def test_word_by_word_encoding_equals_the_library():
    texts = made_up_texts(3000)
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        library = Tokenizer.from_file(tokenizer_path(name))
        found = TextEncoder(read_spec(tokenizer_path(name))).encode(pa.array(texts))
        assert [f.tolist() for f in found] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_counts_equal_the_library(spark):
    texts = made_up_texts(3000)
    model = tokenizer_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = {r.doc_id: r for r in token_counts.token_counts(documents(spark, texts), model).collect()}
    assert [found[i].n_tokens for i in range(len(texts))] == [len(library.encode(t or "")) for t in texts]
    assert [found[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]


def test_packs_hold_every_id_once_without_gaps(spark):
    texts = made_up_texts(200)
    file = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    rows = packing.pack(packing.token_pieces(documents(spark, texts), file)).collect()
    ids, packs = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        packs[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        whole = [x for _, part in sorted(ids[i].items()) for x in part]
        assert whole == library.encode(text or "", add_special_tokens=False).ids + [0]
    for pack in packs.values():
        at = 0
        for offset, length in sorted(pack):
            assert offset == at
            at += length
        assert at <= 1024


def test_histogram_packing_places_all_lengths_with_little_padding():
    histogram = {length: 50 + length % 7 for length in range(1, 1025)}
    packs = packing.pack_histogram(histogram)
    placed = defaultdict(int)
    for pattern, count in packs:
        assert sum(pattern) <= 1024
        for length in pattern:
            placed[length] += count
    assert placed == histogram
    assert sum(k * n for k, n in histogram.items()) > 0.98 * 1024 * sum(n for _, n in packs)


def test_token_files_come_back_in_order(spark, tmp_path):
    texts = made_up_texts(200)
    file = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    token_files.write_token_files(documents(spark, texts), str(tmp_path / "ids"), file)
    files = token_files.read_token_files(spark, str(tmp_path / "ids"))
    found = {r.doc_id: r for r in token_files.with_starts(token_files.id_checksums(files), files.drop("ids")).collect()}
    at = 0
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    repeated = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_counts_equal_plain_ones(spark):
    texts = made_up_texts(500) + ["a b c d e f g h i\n" * 3, "same line\nsame line\n \n \nother"]
    for r in quality_rules.text_counts(documents(spark, texts), ["doc_id"]).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(texts[r.row.doc_id])


def test_quality_rules_hold_on_documents_they_have_not_seen(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    judged = quality_rules.judge(docs, labels.where("doc_id % 2 = 0")).where("not base_failed").selectExpr("row.doc_id", "kept")
    held_out = judged.join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    bad = [r.kept for r in held_out if r.quality == 0]
    good = [r.kept for r in held_out if r.quality == 1]
    assert sum(good) > 0.99 * len(good)
    assert sum(bad) < 0.25 * len(bad)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
            if {
                "email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15,
            }[kind]:
                found.append((m.start(), k, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(found))


def test_personal_data_equals_plain_patterns_and_finds_secrets(spark):
    draw = random.Random(5)  # all addresses, numbers and secrets here are made up for the test
    texts = ["".join(draw.choice("a1@.+- (9_%02é🙂\x01") for _ in range(draw.randint(0, 60))) for _ in range(3000)]
    texts += [None, "", "a@b.c@d.e a@b.com_x@d.org", "1.2.3.4.5.6.7.8 0255.1.1.1 256.1.1.1", "a" * 50000 + "@x" + ".y" * 20000, "1 " * 30000]
    texts += ["4111 1111-1111 1111 and +1 (202) 555-0143", "password=9f86d081884c7d659a2f is set", "averylongwordwithoutanymeaninginit"]
    found = personal_data.find_personal_data(documents(spark, texts)).select(
        "row.doc_id", personal_data.described("base").alias("base"), personal_data.described("spans").alias("all")
    )
    rows = {r.doc_id: r for r in found.collect()}
    assert [rows[i].base for i in range(len(texts))] == [plain_spans(t) for t in texts]
    assert rows[len(texts) - 2]["all"] == "secret:9:29"
    assert rows[len(texts) - 1]["all"] == ""


def test_assigned_secrets_of_any_length_are_found(spark):
    # All passwords and keys here are made up for the test.
    secrets = {
        "password=hunter2 is set": "hunter2", "pwd: abc.": "abc", '{"passwd": "x9!k,q"}': "x9!k,q", "API_KEY = 'k-17'": "k-17",
        "spring_datasource_password=tiger": "tiger", "Password:  p@ss/w0rd&more, then": "p@ss/w0rd&more",
    }
    plain = ["the password is long", "monkey: banana", "turkey = bird", "a: b", "password:", "no password == none"]
    for more in ([], ["an ordinary text with averylongwordwithoutanymeaninginit"] * 500, ['token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'] * 300):
        found = personal_data.find_personal_data(documents(spark, [*secrets, *plain, *more]))
        rows = {r.doc_id: r.text for r in found.select("row.doc_id", personal_data.mask(F.col("row.text"), F.col("spans")).alias("text")).collect()}
        assert [rows[i] for i in range(len(secrets))] == [t.replace(s, "<secret>") for t, s in secrets.items()]
        assert [rows[len(secrets) + i] for i in range(len(plain))] == plain
