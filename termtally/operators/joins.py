"""Join helpers: broadcasting a side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast: a million short rows
# (a term, a few ids) stay well under the broadcast size limit and executor memory.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` hinted for a broadcast join when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is returned
    without the hint, so the join falls back to a shuffle join (or to the
    broadcast adaptive execution picks from the measured size).
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small
