"""Right-closed histogram bins centred on multiples of the bin width."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_index(value: Column, width: Column) -> Column:
    """Return the index of the bin containing ``value``. At width 100, 50 is in bin 0 and 51 is in bin 1."""
    return F.ceil(value / width - 0.5)


def bin_edges(index: Column, width: Column) -> tuple[Column, Column]:
    """Return a bin's lower (exclusive) and upper (inclusive) edges."""
    return (index - 0.5) * width, (index + 0.5) * width
