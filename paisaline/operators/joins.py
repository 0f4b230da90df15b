"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sets broadcast by the jobs (vendors, calendar dates, chosen files) stay far
# below this; anything larger is joined with a shuffle instead.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unmarked.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for the
    small key sets it is meant for and never pulls a large side to the driver.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
