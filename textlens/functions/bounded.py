"""Size checks for small reference tables.

A lookup table (a lexicon, a gazetteer, a query batch) may be shipped to
every task only when its size is checked first; callers fall back to a
shuffled join when the check fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

# Rows a reference list may have to be inlined into expressions or broadcast.
MAX_LOOKUP_ROWS = 50_000


def collect_if_small(df: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> list[Row] | None:
    """All rows of ``df`` when there are at most ``limit``, else None.

    Reads at most ``limit + 1`` rows, so the check itself is bounded.
    """
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def is_small(df: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> bool:
    """Whether ``df`` has at most ``limit`` rows (reads at most ``limit + 1``)."""
    return df.limit(limit + 1).count() <= limit
