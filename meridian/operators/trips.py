"""Operators over taxi trips: grid cells, features, filters, demand, supply, profitability.

The area-hour table needs demand (valid trips per pickup cell and hour) and
supply (drop-offs per drop-off cell and pickup hour). :func:`area_totals`
gets both from one scan and one shuffle: each in-bounds trip contributes a
demand row for its pickup cell and a supply row for its drop-off cell, and a
single ``groupBy`` sums them. The key space is bounded by the grid
(``24 x 299 x 299`` area-hours), so partial aggregation collapses any busy
cell before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.grid import DEFAULT_GRID, Grid, hour_of_day, profitability_index

AREA_KEYS = ["hour", "grid_row", "grid_col"]
# Money is summed in fixed point (millionths), so means do not depend on row order.
MONEY_SCALE = 1_000_000


def assign_cells(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Add ``p_row, p_col, d_row, d_col``: the pickup and drop-off cells."""
    p_row, p_col = grid.cell("pickup_latitude", "pickup_longitude")
    d_row, d_col = grid.cell("dropoff_latitude", "dropoff_longitude")
    return trips.withColumns({"p_row": p_row, "p_col": p_col, "d_row": d_row, "d_col": d_col})


def trip_features(trips: DataFrame) -> DataFrame:
    """Add ``hour`` (UTC pickup hour, all dates pooled) and ``total_profit`` (fare + tip)."""
    return trips.withColumns({
        "hour": hour_of_day("pickup_datetime"),
        "total_profit": F.col("fare_amount") + F.col("tip_amount"),
    })


def in_bounds_condition(grid: Grid = DEFAULT_GRID) -> Column:
    """True when both cells of a trip are non-null and usable."""
    return (grid.usable("p_row") & grid.usable("p_col")
            & grid.usable("d_row") & grid.usable("d_col"))


_POSITIONS = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]


def in_bounds(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Trips whose pickup and drop-off cells are both non-null and usable.

    When the raw positions are present, a covering range test on them comes
    first: it reaches the Parquet scan as pushed filters, while the exact
    test on the cells decides.
    """
    if all(c in trips.columns for c in _POSITIONS):
        trips = trips.where(grid.covering_box("pickup_latitude", "pickup_longitude")
                            & grid.covering_box("dropoff_latitude", "dropoff_longitude"))
    return trips.where(in_bounds_condition(grid))


def valid_condition(min_secs: int = 60) -> Column:
    """True for trips longer than ``min_secs`` with a positive fare plus tip that is a number."""
    return ((F.col("trip_time_in_secs") > min_secs) & (F.col("total_profit") > 0)
            & ~F.isnan("total_profit"))


def valid_trips(trips: DataFrame, min_secs: int = 60) -> DataFrame:
    """Trips longer than ``min_secs`` seconds with a positive fare plus tip; nulls fail."""
    return trips.where(valid_condition(min_secs))


def prepared_trips(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Cells and features of in-bounds trips."""
    return in_bounds(trip_features(assign_cells(trips, grid)), grid)


def count_in_bounds(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``in_bounds``: the number of trip rows inside the usable grid."""
    return in_bounds(assign_cells(trips, grid), grid).agg(F.count(F.lit(1)).alias("in_bounds"))


def pickup_density(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``grid_row, grid_col, pickups``: in-bounds pickups per occupied cell, all hours."""
    return (in_bounds(assign_cells(trips, grid), grid)
            .groupBy(F.col("p_row").alias("grid_row"), F.col("p_col").alias("grid_col"))
            .agg(F.count(F.lit(1)).alias("pickups")))


def pickup_density_by_hour(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``hour, grid_row, grid_col, pickups``: in-bounds pickups per cell and pickup hour."""
    return (in_bounds(trip_features(assign_cells(trips, grid)), grid)
            .groupBy("hour", F.col("p_row").alias("grid_row"), F.col("p_col").alias("grid_col"))
            .agg(F.count(F.lit(1)).alias("pickups")))


def demand(valid: DataFrame) -> DataFrame:
    """``hour, grid_row, grid_col, avg_revenue, num_trips`` per pickup cell and hour."""
    return (valid.groupBy("hour", F.col("p_row").alias("grid_row"), F.col("p_col").alias("grid_col"))
            .agg(F.sum(_money_units("total_profit")).alias("_revenue_units"),
                 F.count(F.lit(1)).alias("num_trips"))
            .select(*AREA_KEYS, _mean_money("_revenue_units", "num_trips").alias("avg_revenue"),
                    "num_trips"))


def supply(in_bounds_trips: DataFrame) -> DataFrame:
    """``hour, grid_row, grid_col, empty_taxis``: drop-offs per drop-off cell and pickup hour."""
    return (in_bounds_trips
            .groupBy("hour", F.col("d_row").alias("grid_row"), F.col("d_col").alias("grid_col"))
            .agg(F.count(F.lit(1)).alias("empty_taxis")))


def match_supply(demand_df: DataFrame, supply_df: DataFrame) -> DataFrame:
    """Inner join of demand and supply on hour and cell; one-sided cells disappear."""
    return demand_df.join(supply_df, AREA_KEYS, "inner")


def _money_units(col: str) -> Column:
    # Whole units kept as doubles: exact sums in any order, and no amount is too large.
    return F.round(F.col(col) * F.lit(float(MONEY_SCALE)))


def _mean_money(units: str, count: str) -> Column:
    return F.when(F.col(count) > 0,
                  F.col(units).cast("double") / F.lit(float(MONEY_SCALE)) / F.col(count))


def area_contributions(prepared: DataFrame, min_secs: int = 60) -> DataFrame:
    """Each in-bounds trip as a demand row (pickup cell) and a supply row (drop-off cell)."""
    valid = valid_condition(min_secs)
    roles = F.array(
        F.struct(F.col("p_row").alias("grid_row"), F.col("p_col").alias("grid_col"),
                 F.when(valid, 1).otherwise(0).alias("trips"),
                 F.when(valid, _money_units("total_profit")).otherwise(0.0).alias("revenue"),
                 F.lit(0).alias("taxis")),
        F.struct(F.col("d_row").alias("grid_row"), F.col("d_col").alias("grid_col"),
                 F.lit(0).alias("trips"), F.lit(0.0).alias("revenue"),
                 F.lit(1).alias("taxis")),
    )
    return prepared.select("hour", F.inline(roles))


def area_partials() -> list[Column]:
    """Mergeable sums behind :func:`area_totals`."""
    return [
        F.sum("trips").cast("long").alias("num_trips"),
        F.sum("revenue").alias("_revenue_units"),
        F.sum("taxis").cast("long").alias("empty_taxis"),
    ]


def area_totals(prepared: DataFrame, min_secs: int = 60) -> DataFrame:
    """Demand and supply of every area-hour from one aggregation."""
    return (area_contributions(prepared, min_secs)
            .groupBy(*AREA_KEYS).agg(*area_partials()))


def min_support(areas: DataFrame, taxis: int = 3, trips: int = 3) -> DataFrame:
    """Area-hours with at least ``taxis`` empty taxis and ``trips`` trips."""
    return areas.where((F.col("empty_taxis") >= taxis) & (F.col("num_trips") >= trips))


def round_metrics(areas: DataFrame, digits: int = 2) -> DataFrame:
    """Round ``avg_revenue`` and ``profitability_index`` half up to ``digits`` decimals."""
    return areas.withColumns({"avg_revenue": F.round("avg_revenue", digits),
                              "profitability_index": F.round("profitability_index", digits)})


def score_areas(totals: DataFrame, min_taxis: int = 3, min_trips: int = 3,
                digits: int | None = 2) -> DataFrame:
    """Supported area-hours with revenue and index, rounded half up unless ``digits`` is None.

    Rounding happens after the division, so the index is computed from the
    unrounded mean.
    """
    supported = min_support(totals, min_taxis, min_trips)
    revenue = _mean_money("_revenue_units", "num_trips")
    index = profitability_index(revenue, F.col("empty_taxis"))
    scored = supported.select(*AREA_KEYS, revenue.alias("avg_revenue"), "empty_taxis",
                              "num_trips", index.alias("profitability_index"))
    return scored if digits is None else round_metrics(scored, digits)


def area_profitability(trips: DataFrame, grid: Grid = DEFAULT_GRID, min_secs: int = 60,
                       min_taxis: int = 3, min_trips: int = 3,
                       digits: int | None = 2) -> DataFrame:
    """``hour, grid_row, grid_col, avg_revenue, empty_taxis, num_trips, profitability_index``.

    Demand counts valid trips (longer than ``min_secs``, positive fare plus
    tip); supply counts every in-bounds drop-off by pickup hour. Only
    area-hours present on both sides and meeting both support thresholds are
    kept.
    """
    totals = area_totals(prepared_trips(trips, grid), min_secs)
    both_sides = (F.col("num_trips") > 0) & (F.col("empty_taxis") > 0)
    return score_areas(totals.where(both_sides), min_taxis, min_trips, digits)


AREA_COLUMNS = ["grid_row", "grid_col", "avg_revenue", "empty_taxis", "num_trips",
                "profitability_index"]


def at_hours(areas: DataFrame, hours: list[int] | tuple[int, ...]) -> DataFrame:
    """Area-hours at the given hours of day."""
    return areas.where(F.col("hour").isin(list(hours)))


def top_areas_per_hour(areas: DataFrame, k: int = 5) -> DataFrame:
    """``hour, rank`` and the area columns of each hour's ``k`` best cells.

    Ranked by index descending, ties by row then column. The window is
    partitioned by hour and its rank limit is applied on each map task before
    the shuffle, so at most ``k`` rows per hour and task move.
    """
    order = Window.partitionBy("hour").orderBy(
        F.col("profitability_index").desc(), F.col("grid_row").asc(), F.col("grid_col").asc())
    ranked = areas.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("hour", F.col("rank").cast("int").alias("rank"), *AREA_COLUMNS)


def top_areas(areas: DataFrame, k: int = 5) -> DataFrame:
    """``rank`` and the area-hour columns of the ``k`` best area-hours of the whole day."""
    from meridian.operators.ordering import top_k

    order = [F.col("profitability_index").desc(), F.col("hour").asc(),
             F.col("grid_row").asc(), F.col("grid_col").asc()]
    return top_k(areas.select("hour", *AREA_COLUMNS), order, k, name="rank")
