"""Column expressions: Java-compatible text parsing, decades and the LLR score."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decade(year: Column | str) -> Column:
    """The decade of a year, truncating toward zero: 1995 -> 1990, -15 -> -10."""
    y = F.col(year) if isinstance(year, str) else year
    return (y - y % 10).cast("int")
