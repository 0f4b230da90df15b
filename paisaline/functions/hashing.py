"""Stable MD5 keys and row hashes over '|'-joined text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def md5_key(*cols) -> Column:
    """Lower-hex MD5 of the parts joined by '|'; NULL if any part is NULL."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("|"))
        parts.append(_text(c))
    return F.md5(F.concat(*parts))


def md5_row_hash(*cols) -> Column:
    """Lower-hex MD5 of the parts joined by '|', each NULL taken as ''.

    ``concat_ws`` alone would skip NULLs and shift the fields, so every part is
    coalesced first.
    """
    return F.md5(F.concat_ws("|", *[F.coalesce(_text(c), F.lit("")) for c in cols]))
