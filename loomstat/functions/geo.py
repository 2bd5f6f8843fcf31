"""Bounding-box tests and location labels for geotagged posts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BoundingBox:
    """A longitude/latitude box with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float

    def contains(self, lon: Column, lat: Column) -> Column:
        return (lon.between(self.west, self.east)) & (lat.between(self.south, self.north))


# The box the trending report over the Philippines filters on (longitude, latitude order).
PHILIPPINES_BOX = BoundingBox(west=117.17427453, south=5.58100332277,
                              east=126.537423944, north=18.5052273625)


def in_box(box: BoundingBox, lat: str = "lat", lon: str = "lon", place_lat: str = "place_lat",
           place_lon: str = "place_lon") -> Column:
    """True when the post's own point is in ``box``, or, lacking a point, its place's point.

    Written as a plain disjunction of comparisons (not ``coalesce``) so the Parquet reader
    can use it to skip row groups. A post with neither point is out.
    """
    own = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    return ((own & box.contains(F.col(lon), F.col(lat)))
            | (~own & box.contains(F.col(place_lon), F.col(place_lat))))


def location_label(lat: str = "lat", lon: str = "lon", place_name: str = "place_name",
                   default: str = "(no location)") -> Column:
    """``(lat,lon)`` when both are present, else the place name, else ``default``.

    Numbers are written the way Spark casts doubles to text: the shortest decimal that reads
    back as the same double, with at least one digit after the point.
    """
    point = F.concat(F.lit("("), F.col(lat).cast("string"), F.lit(","),
                     F.col(lon).cast("string"), F.lit(")"))
    return F.coalesce(point, F.col(place_name), F.lit(default))
