"""Text helpers: markers, white space, Unicode composition, title case, tokens."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

PLACEHOLDER = "não_registrado"
# Values meaning "missing", matched against the whole lower-cased value.
MISSING_MARKERS = ("unknown location", "unk", "n/a")

# Java regex for one Unicode white-space character (tabs, no-break spaces, line ends).
WS = r"(?U)\s"
# Punctuation split off as separate tokens by default.
DEFAULT_PUNCTUATION = (".", ",")
SENTENCE_PUNCTUATION = (".", ",", "?", "!")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c, markers=MISSING_MARKERS) -> Column:
    """Null, or a whole value equal to a marker ignoring case only."""
    c = _col(c)
    return c.isNull() | F.lower(c).isin(list(markers))


def fill_missing_value(c, value: str = PLACEHOLDER, markers=MISSING_MARKERS) -> Column:
    """The value, or ``value`` when it is null or a marker."""
    c = _col(c)
    return F.when(is_missing(c, markers), F.lit(value)).otherwise(c)


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), rf"^{WS}+|{WS}+$", "")


def squeeze_ws(c) -> Column:
    """Collapse every run of Unicode white space to one space and trim the ends."""
    return strip_ws(F.regexp_replace(_col(c), rf"{WS}+", " "))


def is_blank(c) -> Column:
    """Empty or only Unicode white space (false for null)."""
    return _col(c).rlike(rf"^{WS}*$")


@F.pandas_udf(StringType())
def _nfc_batch(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFC")


def nfc(c) -> Column:
    """Compose to Unicode NFC.

    Spark SQL has no Unicode normalization function, so this is an
    Arrow-batched pandas UDF; apply it to distinct values where possible.
    """
    return _nfc_batch(_col(c))


def title_case(c) -> Column:
    """In each run of letters (combining marks included) upper-case the first, lower the rest.

    Any other character (space, hyphen, apostrophe) ends a run, so
    ``ana-maria d'avila JOÃO`` becomes ``Ana-Maria D'Avila João``.
    """
    chars = F.regexp_extract_all(_col(c), F.lit(r"(?s)."), 0)
    letter = r"^[\p{L}\p{M}]$"
    cased = F.transform(
        chars,
        lambda ch, i: F.when(
            ch.rlike(letter)
            & ((i == 0) | ~F.coalesce(F.get(chars, i - 1).rlike(letter), F.lit(False))),
            F.upper(ch),
        ).otherwise(F.lower(ch)),
    )
    return F.when(_col(c).isNotNull(), F.array_join(cased, ""))


def punct_class(punctuation) -> str:
    """A regex character class of the given marks."""
    return "[" + "".join("\\" + p for p in punctuation) + "]"


def word_tokens(c, punctuation=DEFAULT_PUNCTUATION) -> Column:
    """Put a space before each punctuation mark, split on white-space runs, drop empties.

    Nothing is inserted after the mark, so ``a.b`` gives ``a`` and ``.b``.
    Null stays null; empty or blank text gives an empty array.
    """
    spaced = F.regexp_replace(_col(c), f"({punct_class(punctuation)})", " $1")
    return F.filter(F.split(spaced, rf"{WS}+"), lambda t: F.length(t) > 0)
