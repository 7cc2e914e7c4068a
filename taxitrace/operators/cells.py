"""The grid that city-wide reports count by: cells of a hundredth of a degree."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CELLS_PER_DEGREE = 100


def cell(degrees: Column) -> Column:
    """Column or row of the grid that a longitude or latitude falls in."""
    return F.floor(degrees * F.lit(float(CELLS_PER_DEGREE)))
