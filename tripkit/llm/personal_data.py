"""Personal data and secrets in texts, with Spark functions only.

Fixed patterns find e-mail and IP addresses, card and phone numbers.  Secrets
have no fixed form, so several weak labelers vote on every long word, and on
words of any length that are assigned to a telling word: one knows key formats, one looks for telling words before it, others look at what
stands next to it and at its mix of characters.  Expectation-maximisation
estimates how far each labeler can be trusted from how often they agree, and
a logistic classifier trained on its verdicts decides on each span.  What is
assigned to a password's name is a secret without a vote, however short.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.running import stored
from tripkit.session import table

# Each pattern starts where a run of its characters starts, or where the last match ended (\G), and never
# gives characters back: it finds what the plain pattern finds, in time linear in the text.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "secret")

#: Words of at least 16 characters with a digit, or of at least 24.
LONG_WORD = r"(?<![A-Za-z0-9+/_-])(?:(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+|[A-Za-z0-9+/_-]{24,}+)"
SECRET_WORDS = ("password", "passwd", "pwd", "passphrase", "secret", "token", "key", "credential", "bearer")
KEY_FORMAT = r"^(?:[0-9a-f]{16,}|[0-9A-F]{16,}|AKIA[0-9A-Z]{16}|gh[a-z]_[0-9A-Za-z]{30,}|sk-[0-9A-Za-z_-]{20,})$"
PASSWORD_NAMES = "password|passwd|pwd|passphrase"
#: Telling words that may be assigned a short secret.  The "key" of "monkey" tells nothing.
NAMES = rf"{PASSWORD_NAMES}|secret|token|credential|bearer|(?:(?<![a-z])|api|access|auth|private|secret)key"
#: What stands between a name and its value, as in password=, "token": " and pwd := '.
SIGN = r"[\"']?[\x20\t]{0,3}:?[=:][\x20\t]{0,3}[\"']?"
#: A word of any length up to white space, a quote or the end of a sentence, where a telling word assigns it.
ASSIGNED_WORD = rf"(?<=[=:\x20\t\"'])(?<=(?i:{NAMES}){SIGN})(?![=:])[^\s\"']*[^\s\"'.,;]"
#: Finds texts with assigned words faster than the words themselves.
HAS_ASSIGNED = rf"[=:](?<=(?i:{NAMES}){SIGN})"
BEFORE = 24
#: Spans that the estimate starts from, on either side: no labeler votes, or all do.
PRIOR = 10.0

#: Set around matches; texts that hold it are read as if it were the next character, which no pattern knows either.
MARK, INSTEAD = "\x01", "\x02"
MATCHES = "array<struct<start:int,end:int,found:string,before:string>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right: code points ``start`` and ``end`` (exclusive), what was found and what stands before."""
    parts = F.split(F.regexp_replace(text, F.lit(pattern), F.lit(f"{MARK}$0{MARK}")), MARK)
    begin = F.struct(F.lit(0).alias("at"), F.lit(True).alias("between"), F.lit("").alias("before"), F.array().cast(MATCHES).alias("out"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        match = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("found"), state["before"].alias("before"))
        return F.struct(
            end.alias("at"), (~state["between"]).alias("between"),
            F.right(F.concat(state["before"], part), F.lit(BEFORE)).alias("before"),
            F.when(state["between"], state["out"]).otherwise(F.array_append(state["out"], match)).alias("out"),
        )

    return F.aggregate(parts, begin, step, lambda state: state["out"])


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _is_ip(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.lpad(F.ltrim(p, F.lit("0")), 3, "0") <= "255"))


def _is_card(found: Column) -> Column:
    return F.length(_digits(found)).between(14, 19) & F.call_function("luhn_check", _digits(found))


def _is_phone(found: Column) -> Column:
    return F.length(_digits(found)).between(10, 15)


def _found(text: Column, likely: Column, pattern: str, holds=None) -> Column:
    """Matches for which ``holds`` is true, searched for only in texts that are ``likely`` to have some."""
    found = matches(text, pattern)
    if holds:
        found = F.filter(found, lambda m: holds(m["found"]))
    return F.when(likely, found).otherwise(F.array().cast(MATCHES))


def _votes(word: Column) -> dict[str, Column]:
    """What each labeler says of a word and what stands before it."""
    found, before = word["found"], F.lower(word["before"])
    digits = F.length(_digits(found))
    return {
        "key_format": found.rlike(KEY_FORMAT),
        "secret_word": before.rlike("|".join(SECRET_WORDS)),
        "assigned": before.rlike(r"[=:]\s*[\"']?$"),
        "mixed": (digits >= 3) & (F.length(found) - digits >= 3),
    }


LABELERS = ("key_format", "secret_word", "assigned", "mixed")
#: Further traits that the classifier sees.
TRAITS = ("long", "capitals")


def _traits(word: Column) -> dict[str, Column]:
    return {"long": F.length(word["found"]) >= 32, "capitals": word["found"].rlike("^[A-Z0-9]+$")}


def _is_named(word: Column) -> Column:
    """True for what is assigned to a password's name, and for mixes of letters and digits assigned to another telling word."""
    found, before = word["found"], word["before"]
    mix = found.rlike("[0-9]") & found.rlike("[A-Za-z]")
    return before.rlike(f"(?i:{PASSWORD_NAMES}){SIGN}$") | (mix & before.rlike(f"(?i:{NAMES}){SIGN}$"))


def trust_labelers(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance that each row of ``votes`` (0 or 1 for each labeler) is real, by expectation-maximisation.

    Labelers err independently, each at its own rate among real spans and
    among others.  ``counts`` says how often each row occurs.
    """
    votes = np.vstack([votes, np.zeros(votes.shape[1]), np.ones(votes.shape[1])])
    counts = np.append(counts, [PRIOR, PRIOR])
    real = votes.mean(axis=1)
    for _ in range(rounds):
        odds = np.zeros(len(votes))
        for sign, weight in ((1, counts * real), (-1, counts * (1 - real))):
            rate = (weight @ votes + 0.5) / (weight.sum() + 1)
            odds += sign * (np.log(weight.sum() + 0.5) + votes @ np.log(rate) + (1 - votes) @ np.log(1 - rate))
        real = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        real[-2:] = 0, 1
    return real[:-2]


def fit_classifier(traits: np.ndarray, real: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic classifier, the constant last, for the chances ``real`` of rows that occur ``counts`` times."""
    traits = np.column_stack([traits, np.ones(len(traits))])
    weights = np.zeros(traits.shape[1])
    share = counts / max(counts.sum(), 1)
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(traits @ weights, -30, 30)))
        slope = traits.T @ (share * (guess - real)) + 1e-4 * weights
        curve = (traits.T * (share * guess * (1 - guess))) @ traits + 1e-4 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def _as_spans(found: Column, kind: str) -> Column:
    code = F.lit(KINDS.index(kind))
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), code.alias("kind"), m["end"].alias("end")))


def count_kind(spans: str, kind: str) -> Column:
    """How many of ``spans`` are of this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` as ``row``, with ``base`` and ``spans``: arrays of (start, kind, end) in order of start and kind.

    ``row`` holds all columns of ``docs``, of which only ``text`` is looked
    at, in full.  ``kind`` is a position in KINDS.  ``base`` has what the
    fixed patterns find, ``spans`` those and the secrets.  A null or empty
    text has none, and spans may overlap.
    """
    text = F.translate(F.coalesce("text", F.lit("")), MARK, INSTEAD)
    has = lambda pattern: text.rlike(pattern)
    found = {
        "email": _found(text, text.contains("@"), EMAIL),
        "ip": _found(text, has(r"[0-9]\.[0-9]"), IP, _is_ip),
        "card": _found(text, has("[0-9][ -]?[0-9][ -]?[0-9]"), CARD, _is_card),
        "phone": _found(text, text.contains("+"), PHONE, _is_phone),
    }
    base = [_as_spans(spans, kind) for kind, spans in found.items()]
    long_words = _found(text, has("[A-Za-z0-9+/_-]{16}"), LONG_WORD)
    words = F.transform(
        F.when(has(HAS_ASSIGNED), matches(text, f"{ASSIGNED_WORD}|{LONG_WORD}")).otherwise(long_words),
        lambda w: F.struct(w["start"].alias("start"), w["end"].alias("end"), _is_named(w).alias("named"), *[v.cast("int").alias(n) for n, v in (_votes(w) | _traits(w)).items()]),
    )
    rows = stored(
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.array_sort(F.concat(*base)).alias("base"), words.alias("words")),
        "personal-data",
    )
    names = [*LABELERS, *TRAITS]
    seen = rows.select(F.explode("words").alias("w")).groupBy(*[f"w.{n}" for n in names]).count().collect()  # 64 rows at most
    table_ = np.array([[*r] for r in sorted(seen)], dtype=float).reshape(-1, len(names) + 1)
    traits, counts = table_[:, :-1], table_[:, -1]
    weights = fit_classifier(traits, trust_labelers(traits[:, : len(LABELERS)], counts), counts)

    def is_secret(word: Column) -> Column:
        score = F.lit(float(weights[-1]))
        for name, weight in zip(names, weights):
            score = score + word[name] * F.lit(float(weight))
        return word["named"] | (score > 0)

    def apart(word: Column) -> Column:
        return ~F.exists("base", lambda b: (b["start"] < word["end"]) & (word["start"] < b["end"]))

    secrets = _as_spans(F.filter("words", lambda w: is_secret(w) & apart(w)), "secret")
    return rows.select("row", "base", F.array_sort(F.concat("base", secrets)).alias("spans"))


def mask(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; of overlapping spans, the first names them all."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        kind = F.element_at(F.array(*[F.lit(f"<{k}>") for k in KINDS]), span["kind"] + 1)
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], gap, kind)).alias("out"),
        )

    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, rest)).otherwise(text)


def described(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data or secrets, with the number of each kind that fixed patterns find."""
    found = find_personal_data(table(spark, data_dir, "documents"))
    counts = [count_kind("base", kind).alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("row.doc_id", *counts, F.sha2(described("base"), 256).alias("base_sha256"), described("spans").alias("spans"))
