"""Boxes and planar geometry helpers shared by the grid and raster jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column

from gridpanel.functions.numeric import col_of


@dataclass(frozen=True)
class Box:
    """A longitude/latitude rectangle, all edges inclusive."""

    west: float
    south: float
    east: float
    north: float

    def contains(self, lat: Column | str, lon: Column | str) -> Column:
        return (col_of(lat).between(self.south, self.north)
                & col_of(lon).between(self.west, self.east))

    def meets(self, west: Column | str, south: Column | str,
              east: Column | str, north: Column | str) -> Column:
        """True when the box [west, east] x [south, north] shares at least one point with this one."""
        return ((col_of(west) <= self.east) & (col_of(east) >= self.west)
                & (col_of(south) <= self.north) & (col_of(north) >= self.south))


# The study area: lat 17.5 to 23.0, lon 81.0 to 87.5.
STUDY_BOX = Box(west=81.0, south=17.5, east=87.5, north=23.0)
# The raster window of the boundary study: lon 77.0 to 89.5, lat 15.5 to 27.5.
RASTER_WINDOW = Box(west=77.0, south=15.5, east=89.5, north=27.5)
