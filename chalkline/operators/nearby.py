"""Nearest-neighbour search for locations with a lower value, without a cross join."""

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    explode,
    floor,
    least,
    lit,
    radians,
    row_number,
    sin,
    sqrt,
)

from chalkline.operators.lookup import lookup_join
from chalkline.sources.scratch import materialize

EARTH_RADIUS_KM = 6371
# Successive search radii, as fractions of the maximum distance.
_SEARCH_RADIUS_FRACTIONS = (1 / 125, 1 / 25, 1 / 5, 1)
_POINT_COLUMNS = ("lat", "lon", "value")


def great_circle_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the great-circle distance in km between two points, using the haversine formula."""
    lat_term, lon_term = (
        sin(radians(delta) / 2) ** 2 for delta in (other_lat - lat, other_lon - lon)
    )
    haversine = lat_term + cos(radians(lat)) * cos(radians(other_lat)) * lon_term
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def find_nearest_with_lower_value(
    locations: DataFrame, k: int, max_km: float
) -> DataFrame:
    """For each location, find the ``k`` nearest locations within ``max_km`` that have a lower value.

    ``locations`` has ``name``, ``lat``, ``lon`` and ``value``. Each match adds ``rank_no``,
    ``other_name``, ``other_value`` and ``distance_km``; ties are broken by name.

    Locations are bucketed into the cells of a 3D grid, so the poles and the date line need no
    special handling. The search starts with small cells, and only locations with fewer than ``k``
    matches move on to larger ones, which avoids all-pairs comparisons in dense areas.
    Locations with the same position and value share one query, and at most ``k`` of them are candidates.
    Cells with no lower value are pruned, so locations tied for the minimum are never paired.
    """
    candidates = _top_n(locations, k, "name").select(
        *(col(name).alias(f"other_{name}") for name in locations.columns)
    )
    distance = great_circle_km(*map(col, ("lat", "lon", "other_lat", "other_lon")))
    pending = locations.select(*_POINT_COLUMNS).distinct()
    results = []
    for fraction in _SEARCH_RADIUS_FRACTIONS:
        radius_km = fraction * max_km
        # A sphere of this radius intersects only the eight cells around the grid corner nearest to its centre.
        cell_size = 2 * radius_km + 1e-6
        corner = [
            F.round(coord / cell_size).cast("bigint")
            for coord in _to_cartesian("lat", "lon")
        ]
        adjacent_cells = (
            array(*(coord - offset for coord, offset in zip(corner, offsets)))
            for offsets in product((0, 1), repeat=3)
        )
        candidate_cell = array(
            *(
                floor(coord / cell_size)
                for coord in _to_cartesian("other_lat", "other_lon")
            )
        )
        bucketed = candidates.withColumn("cube", candidate_cell)
        cell_minima = bucketed.groupBy("cube").agg(F.min("other_value").alias("lowest"))
        probes = lookup_join(
            pending.withColumn("cube", explode(array(*adjacent_cells))),
            cell_minima,
            ["cube"],
            spread_by=_POINT_COLUMNS,
        )
        eligible_probes = probes.filter(col("lowest") < col("value"))
        pairs = lookup_join(
            eligible_probes, bucketed, ["cube"], spread_by=_POINT_COLUMNS, how="inner"
        ).withColumn("distance_km", distance)
        matches = pairs.filter(
            (col("other_value") < col("value")) & (col("distance_km") <= radius_km)
        )
        nearest = materialize(
            _top_n(
                matches.select(
                    *_POINT_COLUMNS, "other_name", "other_value", "distance_km"
                ),
                k,
                "distance_km",
                "other_name",
            )
        )
        resolved = nearest.filter(col("rank_no") == k).select(*_POINT_COLUMNS)
        results.append(
            nearest
            if fraction == 1
            else nearest.join(resolved, list(_POINT_COLUMNS), "left_semi")
        )
        pending = pending.join(resolved, list(_POINT_COLUMNS), "left_anti")
    return lookup_join(
        locations,
        reduce(DataFrame.unionByName, results),
        _POINT_COLUMNS,
        spread_by=["name"],
        how="inner",
    )


def _top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*_POINT_COLUMNS).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def _to_cartesian(lat: str, lon: str) -> list[Column]:
    xy_radius, z = (EARTH_RADIUS_KM * trig_fn(radians(lat)) for trig_fn in (cos, sin))
    return [xy_radius * cos(radians(lon)), xy_radius * sin(radians(lon)), z]
