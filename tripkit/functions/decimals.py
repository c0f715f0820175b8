"""Exact decimal measures.

Distances are doubles; each is read as its shortest decimal text (Spark's
double-to-decimal cast goes through that text) so sums and means are exact
and rounding is half up, independent of summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_SCALE = 10
MEASURE_TYPE = f"decimal(28,{MEASURE_SCALE})"


def as_decimal(c) -> Column:
    """A double as an exact decimal through its shortest text."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MEASURE_TYPE)


def exact_mean(total: str, n: str, digits: int = 1) -> Column:
    """Round ``total / n`` half up to ``digits`` decimals, exactly.

    ``total`` names a decimal sum at scale ``MEASURE_SCALE`` and ``n`` a
    count column.  The quotient is taken on whole units with integral
    division (``div``), so no intermediate rounding can move a mean across
    a half-way point.  Null when ``n`` is 0.
    """
    units = f"cast(abs(`{total}`) * {10 ** MEASURE_SCALE} as decimal(38,0))"
    step = f"cast(`{n}` * {10 ** (MEASURE_SCALE - digits)} as decimal(38,0))"
    quotient = f"({units} div {step})"
    rem = f"({units} - cast({quotient} as decimal(38,0)) * {step})"
    scaled = f"(({quotient} + if({rem} * 2 >= {step}, 1, 0)) * signum(`{total}`))"
    return F.expr(f"if(`{n}` > 0, cast({scaled} / {10 ** digits} as double), null)")
