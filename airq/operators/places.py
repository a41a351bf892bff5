"""Laying out a table by place and time, so that a small map area needs little reading."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq.schemas import DATE_PARTITIONS

#: Bits for each of latitude and longitude in the order of rows.
BITS = 12


def cell_order(latitude: str = "latitude", longitude: str = "longitude", bits: int = BITS) -> Column:
    """The place of a position along a Z-shaped curve, on which neighbours mostly stay close; null without a position."""
    last = F.lit((1 << bits) - 1)  # also for the upper edge of the map
    step = lambda c, least, width: F.when(F.col(c).isNotNull(), F.least(F.floor((F.col(c) - least) / width * (1 << bits)), last)).cast("long")
    y, x = step(latitude, -90, 180), step(longitude, -180, 360)
    bit = lambda value, i: F.shiftright(value, i).bitwiseAND(F.lit(1).cast("long"))
    parts = [F.shiftleft(bit(value, i), 2 * i + side) for i in range(bits) for side, value in ((0, x), (1, y))]
    return reduce(Column.__add__, parts)


def by_place_and_time(df: DataFrame) -> DataFrame:
    """Rows sorted by local date and, within each, along the curve, in ranges of about equal size."""
    keys = [*DATE_PARTITIONS, "_cell"]
    return df.withColumn("_cell", cell_order()).repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_cell")


def inside(latitudes: tuple[float, float], longitudes: tuple[float, float]) -> Column:
    """Whether a position lies in an area, edges included. The scan skips row groups that lie outside."""
    return F.col("latitude").between(*map(float, latitudes)) & F.col("longitude").between(*map(float, longitudes))
