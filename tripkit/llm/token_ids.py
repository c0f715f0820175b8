"""Token ids of whole texts, with each distinct word encoded once per worker.

Byte-level BPE never merges across the borders that its split pattern sets,
and a space after a word is always such a border.  Texts are therefore cut
at spaces, the distinct pieces are encoded, and the ids are put back in the
order of the text.  The result equals encoding the whole text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

#: The split pattern of byte-level BPE files that name none themselves.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: All characters with the Unicode property White_Space.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Texts in which spaces stand alone between words, and "\n" is the only other white space.
LOOSE_SPACE = r"^ | $|  |\n | \n|[\t\x0b-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+$")
#: Words whose case and composition are the same by every library: ASCII and composed Latin letters.
PLAIN = re.compile("[\n -~\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0139-\u0148]*")
#: Between words while texts are cut; texts that hold it are cut by ``WORD``.
CUT = "\x1f"
#: Text encoded at once; bounds a worker's memory, whatever the batch size.
SLICE_BYTES = 8 << 20
#: Bytes of words that a worker remembers before it starts afresh.
REMEMBERED_BYTES = 24 << 20
#: Ends a word while it is merged, for files that mark word ends; plain words don't hold it.
END = "\0"


def slices(texts: pa.Array, size: int = SLICE_BYTES):
    """Consecutive parts of ``texts`` of about ``size`` bytes, at least one text each."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield texts.slice(at, to - at)
        at = to


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of ``text``, so that results of long texts don't pile up."""
    for batch in batches:
        at = 0
        for part in slices(pc.fill_null(batch.column("text"), "")):
            yield batch.slice(at, len(part))
            at += len(part)


def words_of(texts: pa.Array, loose: str = LOOSE_SPACE, word: re.Pattern = WORD) -> tuple[pa.Array, np.ndarray]:
    """The words of all ``texts`` with the white space before them, and how many each text has."""
    odd = pc.match_substring_regex(texts, f"{loose}|{CUT}").to_numpy(zero_copy_only=False)
    cut = pc.split_pattern(pc.replace_substring(texts, " ", f"{CUT} "), CUT)
    if odd.any():
        found = [word.findall(t.as_py()) if o else w for t, o, w in zip(texts, odd, cut)]
        cut = pa.array([w if o else w.as_py() for o, w in zip(odd, found)], pa.list_(pa.string()))
    return cut.flatten(), pc.list_value_length(cut).to_numpy(zero_copy_only=False).astype(np.int64)


class WordTable:
    """What ``encode`` gives for each word met so far, as unsigned 32-bit integers."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.words = pa.array([], pa.string())
        self.ends = np.zeros(1, np.int32)
        self.values = np.zeros(0, "<u4")

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All values of ``words`` in a row, and how many each word has."""
        if self.words.nbytes > REMEMBERED_BYTES:
            self._clear()
        at = pc.index_in(words, value_set=self.words)
        if at.null_count:
            new = pc.unique(words.filter(pc.is_null(at)))
            coded = [self.encode(w) for w in new.to_pylist()]
            self.words = pa.concat_arrays([self.words, new])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(c) // 4 for c in coded], dtype=np.int32)])
            self.values = np.concatenate([self.values, np.frombuffer(b"".join(coded), "<u4")])
            at = pc.index_in(words, value_set=self.words)
        at = at.to_numpy()
        n = np.diff(self.ends)[at]
        done = np.cumsum(n, dtype=np.int32)
        place = np.repeat(self.ends[1:][at] - done, n)
        place += np.arange(len(place), dtype=np.int32)
        return self.values[place], n


def _byte_characters() -> dict[int, str]:
    """Byte-level BPE writes each byte as a visible character: itself, or the next from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(seen)]
    return {b: chr(b) for b in seen} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes texts by a byte-level BPE file of the tokenizers library, given as its JSON text.

    No special tokens are added; the strings of special tokens inside a
    text become those tokens, as the library has it by default.  Plain words
    are merged by tiktoken with the file's own vocabulary, several times as
    fast; all others go to the library itself.
    """

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        steps = parsed["pre_tokenizer"].get("pretokenizers", [parsed["pre_tokenizer"]])
        own = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), None)
        self.library = Tokenizer.from_str(spec)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in parsed["added_tokens"]) or "$^")
        self.lower = "Lowercase" in json.dumps(parsed["normalizer"])
        self.parts = regex.compile(own) if own else None
        mark = parsed["model"]["end_of_word_suffix"] or ""
        hidden = {c: b for b, c in _byte_characters().items()}
        known = {t["content"] for t in parsed["added_tokens"]}
        ranks = {}
        for token, rank in parsed["model"]["vocab"].items():
            if token not in known:
                ended = bool(mark) and token.endswith(mark)
                ranks[bytes(hidden[c] for c in token.removesuffix(mark)) + END.encode() * ended] = rank
        self.merge = tiktoken.Encoding(
            "words", pat_str=f"[^{END}]+{END}" if own else BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self.table = WordTable(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        if not PLAIN.fullmatch(word) or self.special.search(word):
            return array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes()
        if self.lower:
            word = word.lower()
        if self.parts:
            word = word.strip()
            word = word + END if word.isalpha() else "".join([p + END for p in self.parts.findall(word)])
        return array("I", self.merge(word)).tobytes()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text (null: none) as unsigned 32-bit integers."""
        out: list[np.ndarray] = []
        for part in slices(pc.fill_null(texts, "")):
            words, count = words_of(part)
            ids, n = self.table.look_up(words)
            ends = np.concatenate([[0], np.cumsum(n)])[np.concatenate([[0], np.cumsum(count)])]
            out += [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]
        return out


_ENCODERS: dict[int, TextEncoder] = {}


def text_encoder(spec: str) -> TextEncoder:
    """The worker's encoder for this file, kept from task to task."""
    key = hash(spec)
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(spec)
    return _ENCODERS[key]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_spec(path: str) -> str:
    """A tokenizer file's text.  It is read once and sent to the tasks; its size doesn't depend on the corpus."""
    with open(path, encoding="utf-8") as file:
        return file.read()
