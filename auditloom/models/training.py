"""Prepare training data for reproducible model fitting."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def repartition_deterministically(
    df: DataFrame, row_count: int, *keys: str
) -> DataFrame:
    """Repartition and sort by `keys` so that seeded sampling and sums do not depend on the input file layout."""
    return df.repartition(
        max(math.ceil(row_count / ROWS_PER_TASK), 1), *keys
    ).sortWithinPartitions(*keys)
