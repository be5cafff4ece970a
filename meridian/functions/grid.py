"""The 500 m taxi grid: cell lookup, corners, distances and map links.

A :class:`Grid` holds the constants; its methods return Spark columns built
from double arithmetic, so they stay inside generated code and Catalyst can
push predicates on them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of the map links: a map search for "LAT,LON".
MAP_SEARCH_URL = "https://www.google.com/maps/search/?api=1&query="


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Grid:
    """A rectangular grid whose origin is the north-west corner.

    Row ``(max_lat - lat) / lat_delta`` and column ``(lon - min_lon) / lon_delta``
    are truncated toward zero. Index 0 also collects points just outside the
    origin, so the usable cells are ``first..last`` in both directions.
    """

    min_lon: float = -74.916578
    max_lat: float = 41.47718278
    lon_delta: float = 0.005986
    lat_delta: float = 0.004491556
    size: int = 300
    first: int = 1
    last: int = 299

    def index(self, offset: Column, delta: float) -> Column:
        return (offset / F.lit(delta)).try_cast("int")

    def row(self, lat: Column | str) -> Column:
        return self.index(F.lit(self.max_lat) - _col(lat), self.lat_delta)

    def col(self, lon: Column | str) -> Column:
        return self.index(_col(lon) - F.lit(self.min_lon), self.lon_delta)

    def cell(self, lat: Column | str, lon: Column | str) -> tuple[Column, Column]:
        """Row and column of a position; both null if either coordinate is null or not finite.

        ``try_cast`` already turns null, NaN and infinite quotients into null,
        so each coordinate is referenced once per index: the expressions stay
        small even when the coordinates are themselves computed.
        """
        row, col = self.row(lat), self.col(lon)
        return F.when(col.isNotNull(), row), F.when(row.isNotNull(), col)

    def usable(self, index: Column | str) -> Column:
        """True for an index inside ``first..last``; null for a null index.

        Written as one distance test, ``|2 i - (first + last)| <= last - first``,
        so the index expression appears once.
        """
        return (F.abs(_col(index) * 2 - F.lit(self.first + self.last))
                <= F.lit(self.last - self.first))

    def covering_box(self, lat: Column | str, lon: Column | str) -> Column:
        """A range test on raw coordinates implied by both indices being usable.

        It is one cell wider than the usable cells on every side, so it never
        drops an in-bounds point, and it is a plain comparison that Spark can
        push into a Parquet scan to skip row groups.
        """
        lat_lo = self.max_lat - (self.last + 2) * self.lat_delta
        lat_hi = self.max_lat - (self.first - 1) * self.lat_delta
        lon_lo = self.min_lon + (self.first - 1) * self.lon_delta
        lon_hi = self.min_lon + (self.last + 2) * self.lon_delta
        return _col(lat).between(lat_lo, lat_hi) & _col(lon).between(lon_lo, lon_hi)

    def corner_lat(self, row: Column | str) -> Column:
        """Latitude of the north-west corner of a cell row."""
        return F.lit(self.max_lat) - _col(row) * F.lit(self.lat_delta)

    def corner_lon(self, col: Column | str) -> Column:
        """Longitude of the north-west corner of a cell column."""
        return F.lit(self.min_lon) + _col(col) * F.lit(self.lon_delta)

    def centre_lat(self, row: Column | str) -> Column:
        return F.lit(self.max_lat) - (_col(row) + F.lit(0.5)) * F.lit(self.lat_delta)

    def centre_lon(self, col: Column | str) -> Column:
        return F.lit(self.min_lon) + (_col(col) + F.lit(0.5)) * F.lit(self.lon_delta)


DEFAULT_GRID = Grid()


def cell_distance(row_a: Column | str, col_a: Column | str,
                  row_b: Column | str, col_b: Column | str) -> Column:
    """Manhattan distance between two cells, in cells."""
    return F.abs(_col(row_a) - _col(row_b)) + F.abs(_col(col_a) - _col(col_b))


def coordinate_text(value: Column | str, digits: int | None = 4) -> Column:
    """A coordinate printed with exactly ``digits`` decimals and no grouping, or in full with None."""
    if digits is None:
        return _col(value).cast("string")
    return F.replace(F.format_number(_col(value), digits), F.lit(","), F.lit(""))


def map_link(lat: Column | str, lon: Column | str, digits: int | None = 4) -> Column:
    """Map search link for a position, each coordinate at ``digits`` decimals, or in full with None."""
    return F.concat(F.lit(MAP_SEARCH_URL), coordinate_text(lat, digits), F.lit(","),
                    coordinate_text(lon, digits))


def zone_data(zone: Column | str, link: Column | str) -> Column:
    """Zone name and link joined by a vertical bar."""
    return F.concat_ws("|", _col(zone), _col(link))


def split_zone_data(text: Column | str) -> tuple[Column, Column]:
    """The inverse of :func:`zone_data`: zone name and link."""
    return (F.split_part(_col(text), F.lit("|"), F.lit(1)),
            F.split_part(_col(text), F.lit("|"), F.lit(2)))


def profitability_index(revenue: Column | str, taxis: Column | str) -> Column:
    """Average revenue per empty taxi, unrounded."""
    return _col(revenue) / _col(taxis)


def log_density(count: Column | str) -> Column:
    """Natural logarithm of one plus a count, for density maps."""
    return F.log1p(_col(count))


def hour_of_day(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of a timestamp, independent of the session time zone."""
    day_micros = F.pmod(F.unix_micros(_col(ts)), F.lit(86_400_000_000))
    return F.floor(day_micros / F.lit(3_600_000_000)).cast("int")
