"""Ratio metrics computed as ratios of sums at any grain, never as averages of ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ratio_metrics(agg: DataFrame, dims: Sequence[str], ratios: dict[str, tuple[str, str]],
                  totals: bool = False) -> DataFrame:
    """Each ratio ``name -> (numerator, denominator)`` as sum/sum per ``dims``; NULL when the divisor is 0.

    Additive tables store sums and counts only, so any grain is a regrouping.
    With ``totals`` the grand totals of each leading prefix of ``dims`` are added
    (a rollup), marked by NULL in the rolled-up dimensions.
    """
    cols = sorted({c for pair in ratios.values() for c in pair})
    grouped = agg.rollup(*dims) if totals else agg.groupBy(*dims)
    summed = grouped.agg(*[F.sum(c).alias(c) for c in cols])

    def ratio(num: str, den: str) -> Column:
        return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))
    return summed.select(*dims, *[ratio(n, d).alias(name) for name, (n, d) in ratios.items()])
