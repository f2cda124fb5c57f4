"""Geodata: restriction zones at assets, population under assets, stored zone lookups.

Spark has no spatial predicates, so containment is an equi-join on grid
cells followed by an exact even-odd test written with ``aggregate`` over the
ring's edges.  Each zone is copied to the grid cells its bounding box
covers; each point falls in one cell, so the join never pairs every point
with every zone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattframe.functions import json_values as J
from wattframe.functions.sizing import broadcast_if_small, fence

# Languages of the zone lookup texts.
LANGUAGES = ("de", "fr", "it", "en")
# ISO-8601 duration PnDTnHnMnS with every part optional (days, hours, minutes, seconds).
ISO_DURATION = r"^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$"

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
CELL_LEVELS = 8  # every level quarters the edges of the cells; those of the last are about 200 m long


def asset_points(assets: DataFrame) -> DataFrame:
    """Distinct (asset_id, latitude, longitude) with all three present."""
    return assets.where(F.col("asset_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "asset_id", "latitude", "longitude"
    ).distinct()


def _usable_ring(ring: Column) -> Column:
    return ring.isNotNull() & (F.size(F.array_distinct(ring)) >= 3)


def point_in_ring(x: Column, y: Column, ring: Column) -> Column:
    """Even-odd test of point (x, y) against ``ring``, closed from its last point to its first."""
    n = F.size(ring)

    def crossing(acc: Column, i: Column) -> Column:
        a = F.element_at(ring, i + 1)
        b = F.element_at(ring, F.pmod(i + 1, n) + 1)
        straddles = (a["y"] > y) != (b["y"] > y)
        x_cross = (b["x"] - a["x"]) * (y - a["y"]) / (b["y"] - a["y"]) + a["x"]
        return acc + F.when(straddles & (x < x_cross), 1).otherwise(0)

    count = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), crossing)
    return F.when(_usable_ring(ring), F.pmod(count, 2) == 1).otherwise(F.lit(False))


def zone_cells(zones: DataFrame, cell_deg: float) -> DataFrame:
    """One row per zone and grid cell touched by the zone's bounding box."""
    usable = zones.where(_usable_ring(F.col("ring")))
    bbox = usable.select(
        "zone_id", "ring",
        F.floor(F.array_min(F.col("ring.x")) / cell_deg).alias("x0"), F.floor(F.array_max(F.col("ring.x")) / cell_deg).alias("x1"),
        F.floor(F.array_min(F.col("ring.y")) / cell_deg).alias("y0"), F.floor(F.array_max(F.col("ring.y")) / cell_deg).alias("y1"),
    )
    return bbox.select(
        "zone_id", "ring",
        F.explode(F.sequence("x0", "x1")).alias("cx"),
        "y0", "y1",
    ).select("zone_id", "ring", "cx", F.explode(F.sequence("y0", "y1")).alias("cy"))


def zones_at_points(points: DataFrame, zones: DataFrame, cell_deg: float = 0.1) -> DataFrame:
    """Every zone containing each point; points in no zone keep one row with a null zone_id."""
    cells = zone_cells(zones, cell_deg)
    keyed = points.withColumns({
        "cx": F.floor(F.col("longitude") / cell_deg), "cy": F.floor(F.col("latitude") / cell_deg),
    })
    hits = keyed.join(cells, ["cx", "cy"], "inner").where(point_in_ring(F.col("longitude"), F.col("latitude"), F.col("ring")))
    hits = hits.select("asset_id", "latitude", "longitude", "zone_id").distinct()
    return points.join(hits, ["asset_id", "latitude", "longitude"], "left").select("asset_id", "latitude", "longitude", "zone_id")


def population_at_points(points: DataFrame, grid: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Population of the grid cell under each point (null where the grid has no cell).

    The grid holds one row per cell (repeated rows are copies) and is
    broadcast after a size check.
    """
    cells = broadcast_if_small(grid.dropDuplicates(["cell_x", "cell_y"]).select("cell_x", "cell_y", "population"))
    keyed = points.withColumns({
        "cell_x": F.floor(F.col("longitude") * F.lit(float(cells_per_degree))).cast("long"),
        "cell_y": F.floor(F.col("latitude") * F.lit(float(cells_per_degree))).cast("long"),
    })
    return keyed.join(cells, ["cell_x", "cell_y"], "left").select("asset_id", "latitude", "longitude", "cell_x", "cell_y", "population")


def flight_report(population: DataFrame, zones_at: DataFrame) -> DataFrame:
    """Per asset point: population and the ascending distinct zone ids containing it."""
    zone_lists = zones_at.groupBy("asset_id", "latitude", "longitude").agg(
        F.array_sort(F.collect_set("zone_id")).alias("zone_ids")
    )
    return population.join(zone_lists, ["asset_id", "latitude", "longitude"], "left").select(
        "asset_id", "latitude", "longitude", "population",
        F.coalesce(F.size("zone_ids"), F.lit(0)).cast("int").alias("zone_count"),
        F.coalesce(F.col("zone_ids"), F.array().cast("array<bigint>")).alias("zone_ids"),
    )


def _int_field(doc: Column, path: str) -> Column:
    t = J.field_type(doc, path)
    text = F.when(t == F.lit("STRING"), F.trim(F.variant_get(doc, path, "string")))
    as_text = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    return F.coalesce(as_text, F.when(J.is_integer_type(t), F.try_variant_get(doc, path, "bigint")))


def iso_duration(text: Column) -> Column:
    """ISO-8601 PnDTnHnMnS text as a day-time interval; null if not of that form."""
    ok = text.rlike(ISO_DURATION) & (text != F.lit("P")) & ~text.endswith("T")

    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(text, ISO_DURATION, i).try_cast("int"), F.lit(0))

    secs = F.coalesce(F.regexp_extract(text, ISO_DURATION, 4).try_cast("decimal(18,6)"), F.lit(0).cast("decimal(18,6)"))
    return F.when(ok, F.make_dt_interval(part(1), part(2), part(3), secs))


def flatten_zone_results(responses: DataFrame, lang: str = "en") -> tuple[DataFrame, DataFrame]:
    """One row per zone in stored lookup responses, with text in ``lang``; and the quarantined bodies.

    A body is quarantined when it does not parse as a JSON object or holds an
    error instead of ``results``.  Returns ``(zones, quarantine)``.
    """
    if lang not in LANGUAGES:
        raise ValueError(f"lang must be one of {LANGUAGES}")
    doc = J.strict_parse_json(F.col("body"))
    parsed = fence(responses.withColumn("_doc", doc).withColumn("_results_type", J.field_type(F.col("_doc"), "$.results")))
    ok = J.is_object(F.col("_doc")) & F.coalesce(F.col("_results_type").startswith("ARRAY"), F.lit(False))
    quarantine = parsed.where(~ok).select("lookup_id", "body")
    items = parsed.where(ok).select("lookup_id", F.explode(F.try_variant_get("_doc", "$.results", "array<variant>")).alias("r"))
    r = F.col("r")
    a = "$.attributes"
    out = items.select(
        "lookup_id",
        _int_field(r, "$.featureId").alias("feature_id"),
        J.json_text(r, f"{a}.zone_name_{lang}").alias("zone_name"),
        J.json_text(r, f"{a}.zone_restriction_{lang}").alias("restriction"),
        J.json_text(r, f"{a}.zone_message_{lang}").alias("message"),
        J.json_text(r, f"{a}.auth_name_{lang}[0]").alias("authority"),
        _int_field(r, f"{a}.air_vol_lower_limit").alias("lower_limit_m"),
        _int_field(r, f"{a}.air_vol_upper_limit").alias("upper_limit_m"),
        (J.json_text(r, f"{a}.time_permanent") == F.lit("Yes")).alias("permanent"),
        iso_duration(J.json_text(r, f"{a}.auth_intervalbefore[0]")).alias("notice"),
    )
    return out, quarantine


def on_sphere(places: DataFrame) -> DataFrame:
    """Add the point ``x, y, z`` of the unit sphere at ``lat`` and ``lng``; rows off the globe or without a place are dropped.

    The two names of the date line, and all those of a pole, give one point.
    """
    lat, lng = F.col("lat"), F.col("lng")
    valid = places.where(lat.between(-90, 90) & lng.between(-180, 180))
    phi = F.radians(lat)
    turn = F.radians(F.when(F.abs(lat) == 90, 0.0).when(lng == -180, 180.0).otherwise(lng))
    flat = F.when(F.abs(lat) == 90, 0.0).otherwise(F.cos(phi))
    return valid.withColumns({"x": flat * F.cos(turn), "y": flat * F.sin(turn), "z": F.sin(phi)})


def _cell(level: int | Column) -> Column:
    """The cell of a point at ``level``: a number made of its places along the axes."""
    parts = F.pow(F.lit(4.0), F.lit(level) if isinstance(level, int) else level)
    x, y, z = (F.least(F.floor((F.col(a) + 1) / 2 * parts), parts.cast("bigint") - 1) for a in AXES)
    return F.shiftleft(x, 40) + F.shiftleft(y, 20) + z


def cell_tree(points: DataFrame) -> DataFrame:
    """Cells of all levels that hold a point: ``level, parent, cell``, one of their points, and the box around all of them."""
    each = points.select(*AXES, F.explode(F.sequence(F.lit(2), F.lit(CELL_LEVELS))).alias("level"))
    box = [f(a).alias(f"{name}_{a}") for name, f in (("low", F.min), ("high", F.max)) for a in AXES]
    keyed = each.withColumns({"parent": _cell(F.col("level") - 1), "cell": _cell(F.col("level"))})
    return keyed.groupBy("level", "parent", "cell").agg(F.min(F.struct(*AXES)).alias("one"), *box)


def _length(part: Callable[[str], Column]) -> Column:
    return F.sqrt(sum((part(a) * part(a) for a in AXES[1:]), part(AXES[0]) * part(AXES[0])))


def nearest_places(places: DataFrame, targets: DataFrame, tree: DataFrame) -> DataFrame:
    """For every distinct ``lat, lng`` of ``places`` the nearest target, however far: ``lat, lng, target, distance_km``.

    ``targets`` has ``target, x, y, z``; of several at one point the smallest
    counts.  ``tree`` is their ``cell_tree``.  Each place goes down the tree
    and keeps only those cells that could hold something nearer than the
    nearest point known so far: a few of each level, so places and targets
    are never all paired.
    """
    spots = on_sphere(places.select("lat", "lng").distinct())
    # the 4 x 4 x 4 cells of the first level
    top = [(x << 40) + (y << 20) + z for x in range(4) for y in range(4) for z in range(4)]
    kept = spots.select("lat", "lng", *AXES, F.explode(F.lit(top)).alias("parent"))
    best = F.min("most").over(Window.partitionBy("lat", "lng"))
    for level in range(2, CELL_LEVELS + 1):
        cells = broadcast_if_small(tree.where(F.col("level") == level).drop("level"))
        met = kept.join(cells, "parent").withColumns({
            "most": _length(lambda a: F.col(a) - F.col(f"one.{a}")),
            "least": _length(lambda a: F.greatest(F.lit(0.0), F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"))),
        })
        near = met.withColumn("best", best).where(F.col("least") <= F.col("best") + 1e-12)
        kept = near.select("lat", "lng", *AXES, F.col("cell").alias("parent"))
    ends = targets.groupBy(*[F.col(a).alias(f"to_{a}") for a in AXES], _cell(CELL_LEVELS).alias("parent")).agg(F.min("target").alias("target"))
    apart, together = (_length(lambda a, sign=sign: F.col(a) + sign * F.col(f"to_{a}")) for sign in (-1, 1))
    angle = 2 * F.atan2(apart, together)  # exact for near and for opposite points alike
    pairs = kept.join(broadcast_if_small(ends), "parent").select("lat", "lng", F.struct((angle * EARTH_RADIUS_KM).alias("km"), "target").alias("end"))
    return pairs.groupBy("lat", "lng").agg(F.min("end").alias("end")).select("lat", "lng", "end.target", F.col("end.km").alias("distance_km"))
