"""Clusters of count sites that lie within a distance of each other (chains linked).

Finding all site pairs within ``d`` naively compares every pair.  Instead each site's
position becomes a point on the unit sphere, placed in a cube grid whose cells have a
diagonal just under the chord of distance ``d``.  Any two points in one cell are
neighbours, so a cell is a single graph node and no pairs inside a cell are formed.

Two cells at most two steps apart on each axis may link.  Whether they do is decided
without pairing all their points:

* a cell pair whose point counts multiply to at most ``max_pairs`` compares its points
  with the exact great-circle distance;
* a busier pair is split into the occupied sub-cells (halving the side) of each cell.
  A sub-cell pair whose boxes are surely within the chord links the two cells at once,
  one whose boxes are surely farther apart is dropped, and the rest go round again.

So no task compares more than ``max_pairs`` points for one pair of boxes, however many
sites share a neighbourhood, and the answer stays exact: boxes shrink until the points
they hold are few.  Components of the cell graph come from ``connected_components``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmart.operators.graph import checkpointed, connected_components
from fieldmart.plans.models import read_birds

# Mean Earth radius in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088

# Relative slack kept by the grid shortcuts, far above the rounding error of the
# great-circle formula, so a shortcut never settles a pair the formula would not.
SLACK = 1e-5

# Deepest halving of a cell; past it boxes are narrower than the coordinates' precision.
MAX_LEVEL = 40

AXES = ("x", "y", "z")


def great_circle_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> F.Column:
    """Haversine distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _offsets() -> list[tuple[int, int, int]]:
    """Cell offsets in the upper half of the 5x5x5 neighbourhood (each pair once)."""
    out = []
    for dx in range(-2, 3):
        for dy in range(-2, 3):
            for dz in range(-2, 3):
                if (dx, dy, dz) > (0, 0, 0):
                    out.append((dx, dy, dz))
    return out


def site_positions(birds: DataFrame) -> DataFrame:
    """Each distinct LOC_ID with its least (LATITUDE, LONGITUDE) pair, or NULLs."""
    have = F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()
    return (
        birds.groupBy(F.col("LOC_ID").alias("loc_id"))
        .agg(F.min(F.when(have, F.struct(F.col("LATITUDE").alias("lat"), F.col("LONGITUDE").alias("lon")))).alias("_p"))
        .select("loc_id", F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon"))
    )


def _box(level: int, prefix: str) -> list[F.Column]:
    """Integer box of each point at ``level`` (cells of side 2**-level grid units)."""
    scale = float(2**level)
    return [F.floor(F.col(f"u{a}") * F.lit(scale)).alias(f"{prefix}{a}") for a in AXES]


def _gaps(reach: float, level: int) -> tuple[F.Column, F.Column]:
    """Whether boxes a* and b* at ``level`` are surely within ``reach``, or surely beyond."""
    near2 = F.lit(0.0)
    far2 = F.lit(0.0)
    for a in AXES:
        step = F.abs(F.col(f"a{a}") - F.col(f"b{a}")).cast("double")
        near2 = near2 + F.pow(F.greatest(step - 1.0, F.lit(0.0)), 2)
        far2 = far2 + F.pow(step + 1.0, 2)
    limit = reach * 2.0**level
    surely_within = far2 <= F.lit((limit * (1.0 - SLACK)) ** 2)
    surely_beyond = near2 > F.lit((limit * (1.0 + SLACK)) ** 2)
    return surely_within, surely_beyond


def _cell_links(points: DataFrame, d_km: float, reach: float, max_pairs: int) -> DataFrame:
    """Pairs of linked cells ``(src, dst)``; ``points`` has ux, uy, uz, lat, lon, cell."""
    cells = points.groupBy("cell", *_box(0, "c")).agg(F.count(F.lit(1)).alias("n"))
    offsets = F.array(
        *[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
          for dx, dy, dz in _offsets()]
    )
    near = cells.select(
        F.col("cell").alias("src"),
        *[F.col(f"c{a}").alias(f"a{a}") for a in AXES],
        F.col("n").alias("na"),
        F.explode(offsets).alias("_o"),
    ).select(
        "src", "ax", "ay", "az", "na",
        *[(F.col(f"a{a}") + F.col(f"_o.d{a}")).alias(f"b{a}") for a in AXES],
    )
    other = cells.select(
        F.col("cell").alias("dst"), *[F.col(f"c{a}").alias(f"b{a}") for a in AXES], F.col("n").alias("nb")
    )
    pending = near.join(other, ["bx", "by", "bz"])

    found = []
    for level in range(MAX_LEVEL + 1):
        few = (F.col("na") * F.col("nb") <= F.lit(max_pairs)) | F.lit(level == MAX_LEVEL)
        pa = points.select(*_box(level, "a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"))
        pb = points.select(*_box(level, "b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"))
        by_points = (
            pending.where(few)
            .select("src", "dst", "ax", "ay", "az", "bx", "by", "bz")
            .join(pa, ["ax", "ay", "az"])
            .join(pb, ["bx", "by", "bz"])
            .where(great_circle_km("lat_a", "lon_a", "lat_b", "lon_b") <= F.lit(float(d_km)))
            .select("src", "dst")
        )
        busy = pending.where(~few).select("src", "dst", "ax", "ay", "az", "bx", "by", "bz")
        if level == MAX_LEVEL or busy.isEmpty():
            found.append(by_points)
            break
        # Occupied halves of each busy box, with their point counts.
        halves = points.groupBy(*_box(level, "p"), *_box(level + 1, "h")).agg(F.count(F.lit(1)).alias("n"))
        side_a = halves.select(
            *[F.col(f"p{a}").alias(f"ax{a}") for a in AXES],
            *[F.col(f"h{a}").alias(f"a{a}") for a in AXES],
            F.col("n").alias("na"),
        )
        side_b = halves.select(
            *[F.col(f"p{a}").alias(f"bx{a}") for a in AXES],
            *[F.col(f"h{a}").alias(f"b{a}") for a in AXES],
            F.col("n").alias("nb"),
        )
        split = (
            busy.select("src", "dst", *[F.col(f"a{a}").alias(f"ax{a}") for a in AXES],
                        *[F.col(f"b{a}").alias(f"bx{a}") for a in AXES])
            .join(side_a, [f"ax{a}" for a in AXES])
            .join(side_b, [f"bx{a}" for a in AXES])
            .select("src", "dst", "ax", "ay", "az", "na", "bx", "by", "bz", "nb")
        )
        surely_within, surely_beyond = _gaps(reach, level + 1)
        # Cell pairs linked so far; their remaining boxes need no further look.
        settled = checkpointed(
            by_points.unionByName(split.where(surely_within).select("src", "dst")).distinct()
        )
        found.append(settled)
        pending = checkpointed(
            split.where(~surely_within & ~surely_beyond).join(settled, ["src", "dst"], "left_anti")
        )
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links.distinct()


def site_proximity_clusters(birds: DataFrame, d_km: float = 1.0, max_pairs: int = 1024) -> DataFrame:
    """One row per site: the least LOC_ID of its cluster and the cluster's size.

    ``max_pairs`` bounds the point comparisons made for one pair of boxes; busier pairs
    are split into smaller boxes first.  It changes the work, never the result.
    """
    if d_km <= 0:
        raise ValueError("distance must be positive")
    if max_pairs < 1:
        raise ValueError("max_pairs must be at least 1")
    chord = 2.0 * math.sin(min(math.pi, d_km / EARTH_RADIUS_KM) / 2.0)
    # Cell side in unit-sphere coordinates, a little under chord/sqrt(3) so that any two
    # points of one cell are surely within the distance.
    side = chord / math.sqrt(3.0) * (1.0 - SLACK)
    reach = chord / side
    lat, lon = F.radians("lat"), F.radians("lon")
    # One row per site, kept in the checkpoint folder: the rounds below read it often.
    sites = checkpointed(
        site_positions(birds)
        .select(
            "loc_id",
            "lat",
            "lon",
            (F.cos(lat) * F.cos(lon) / F.lit(side)).alias("ux"),
            (F.cos(lat) * F.sin(lon) / F.lit(side)).alias("uy"),
            (F.sin(lat) / F.lit(side)).alias("uz"),
        )
        .withColumn("cell", F.concat_ws(":", *_box(0, "c")))
    )
    placed = sites.where(F.col("lat").isNotNull())
    points = placed.select("ux", "uy", "uz", "lat", "lon", "cell").distinct()

    links = _cell_links(points, d_km, reach, max_pairs)
    nodes = points.select(F.col("cell").alias("node")).distinct()
    comps = connected_components(nodes, links)

    site_group = placed.select("loc_id", F.col("cell").alias("node")).join(comps, "node").select(
        "loc_id", F.concat(F.lit("c:"), F.col("component")).alias("_group")
    )
    unplaced = sites.where(F.col("lat").isNull()).select(
        "loc_id", F.concat(F.lit("s:"), F.coalesce(F.col("loc_id"), F.lit(""))).alias("_group")
    )
    grouped = site_group.unionByName(unplaced)
    summary = grouped.groupBy("_group").agg(
        F.min("loc_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    )
    return grouped.join(summary, "_group").select("loc_id", "cluster_id", "cluster_size")


def run_site_proximity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site_proximity_clusters(read_birds(spark, tables_dir))
