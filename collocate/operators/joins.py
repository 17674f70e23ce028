"""Join helpers that keep broadcasts to sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Side tables at or below this many rows are broadcast to every task; larger
# ones take a shuffled join.  A stop list has hundreds of rows.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``side`` for broadcast only if it really has at most ``max_rows`` rows.

    Counting reads at most ``max_rows + 1`` rows, so the check stays cheap
    even when the side turns out to be large; such a side is returned as it
    is and Spark (with adaptive execution) chooses a shuffled join.
    """
    seen = side.limit(max_rows + 1).count()
    return F.broadcast(side) if seen <= max_rows else side
