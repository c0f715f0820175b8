"""Invented names for persons: one for each, never shared, and never that of another person in the texts.

All names that a first name and two surnames can form are numbered.  Persons
are numbered too, and a keyed permutation takes each to a name of its own.
Persons whose new name would be that of someone mentioned are numbered anew
from where the last turn ended, so every name is tried once at most, and there
are enough names whenever there is one for each person besides those.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions.text import WS, nfc
from tripkit.operators.sampling import dense_index

#: Numbers of names are multiplied in the permutation, which takes more than 64 bits.
WIDE = "decimal(38,0)"


def person_key(name) -> Column:
    """What two spellings of one person's name have in common: composed, in lower case, with single spaces."""
    return F.regexp_replace(F.lower(nfc(name)), f"{WS}+", " ")


def _single_words(entries: DataFrame) -> DataFrame:
    """(idx, entry) of the distinct entries that are one word, so that joined names can be read in one way only."""
    words = entries.select("entry").where(~F.col("entry").rlike(WS) & (F.length("entry") > 0))
    return dense_index(words.groupBy(F.lower("entry").alias("key")).agg(F.min("entry").alias("entry")), "key")


def _keyed(seed: int, what: str, size: int) -> int:
    return int(hashlib.sha256(f"{seed}:{what}".encode()).hexdigest(), 16) % size


def assign_pseudonyms(persons: DataFrame, first_names: DataFrame, surnames: DataFrame, seed: int) -> DataFrame:
    """(person, pseudonym) for the distinct keys in ``persons`` (person), as ``person_key`` gives them.

    ``first_names`` and ``surnames`` (entry) are cleaned names in title case;
    entries of several words aren't used.  The result depends on the seed, the
    persons and the names alone.  Fails if there are too few names.
    """
    first, last = _single_words(first_names), _single_words(surnames)
    f, l = first.count(), last.count()
    size = f * l * l
    factor = next((k for k in range(_keyed(seed, "factor", size), 2 * size) if math.gcd(k, size) == 1), 1) if size else 1
    shift = _keyed(seed, "shift", size) if size else 0
    left = persons.select("person", F.xxhash64("person", F.lit(seed)).alias("_draw"))
    found, tried = None, 0
    while n := left.count():
        if tried + n > size:
            raise ValueError(f"{size} names are too few")
        number = (F.col("number") + F.lit(tried)).cast(WIDE)
        name = F.pmod(number * F.lit(factor).cast(WIDE) + F.lit(shift).cast(WIDE), F.lit(size).cast(WIDE)).cast("long")
        named = dense_index(left, "_draw", "person", out="number").withColumn("_name", name)
        for table, part, out in ((first, F.col("_name") % f, "_1"), (last, F.expr(f"_name div {f} % {l}"), "_2"), (last, F.expr(f"_name div {f * l}"), "_3")):
            named = named.withColumn("idx", part).join(table.select("idx", F.col("entry").alias(out)), "idx").drop("idx")
        named = named.select("person", "_draw", F.concat_ws(" ", "_1", "_2", "_3").alias("pseudonym"))
        taken = persons.select(F.col("person").alias("_key"), F.lit(True).alias("_taken"))
        named = named.withColumn("_key", F.lower("pseudonym")).join(taken, "_key", "left").drop("_key").checkpoint()
        free = named.where("_taken is null").select("person", "pseudonym")
        found = free if found is None else found.union(free)
        left, tried = named.where("_taken").select("person", "_draw"), tried + n
    return found if found is not None else left.select("person", F.lit(None).cast("string").alias("pseudonym"))
