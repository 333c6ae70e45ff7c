"""Land that overlapping protected sites and polluters' zones cover, counted once.

The map is cut into square tiles. Each tile gets the outlines that reach it and
adds up its covered ground on its own (:mod:`ecoframe.functions.areas`), so a task
holds one tile, however large a site or a zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoframe.functions import areas
from ecoframe.functions.numbers import safe_ratio
from ecoframe.plans.overlay import SITE_KEY, overlay_inputs, rings_df, zones_df
from ecoframe.sources.tables import read_input

#: Width of a tile.
TILE_METRES = 5_000.0
SQUARE_METRES_PER_HA = 10_000.0
ALL_DATASETS = "ALL"


def drawn_areas_df(boundaries: DataFrame) -> DataFrame:
    """:data:`SITE_KEY` and ``SITE_HA``, the outlines less the holes, of every site; 0 where nothing can be drawn."""
    drawn = rings_df(boundaries).groupBy(*SITE_KEY).agg((F.sum("m2") / SQUARE_METRES_PER_HA).alias("SITE_HA"))
    sites = boundaries.select(*SITE_KEY).distinct()
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"d.{c}")) for c in SITE_KEY]
    return sites.alias("s").join(drawn.alias("d"), same, "left").select("s.*", F.greatest(F.coalesce("SITE_HA", F.lit(0.0)), F.lit(0.0)).alias("SITE_HA"))


def _tiles(low: Column, high: Column) -> Column:
    return F.explode(F.sequence(F.floor(low / TILE_METRES), F.floor(high / TILE_METRES)))


def tiled_edges_df(rings: DataFrame) -> DataFrame:
    """Each ring's edges on every tile that they reach, and on those east of them within the ring's box.

    ``edge`` is (x1, y1, x2, y2) and runs so that the site is on its left-hand side.
    """
    edges = rings.where("sign <> 0").select(*SITE_KEY, "sign", F.col("x1").alias("east"), F.inline("edges")).where("ay <> by")
    edge = F.when(F.col("sign") > 0, F.array("ax", "ay", "bx", "by")).otherwise(F.array("bx", "by", "ax", "ay")).alias("edge")
    across = edges.select(*SITE_KEY, "ay", "by", edge, _tiles(F.least("ax", "bx"), F.col("east")).alias("tx"))
    return across.select(*SITE_KEY, "edge", "tx", _tiles(F.least("ay", "by"), F.greatest("ay", "by")).alias("ty"))


def tiled_zones_df(zones: DataFrame) -> DataFrame:
    """The zones (``circles``, a list of x, y and radius) that reach each tile.

    Of zones around one point only the largest counts, as it covers the others.
    On a tile that lies wholly in one zone, that zone stands for all.
    """
    discs = zones.groupBy("zx", "zy").agg(F.max("radius_m").alias("r"))
    across = discs.select("*", _tiles(F.col("zx") - F.col("r"), F.col("zx") + F.col("r")).alias("tx"))
    placed = across.select("*", _tiles(F.col("zy") - F.col("r"), F.col("zy") + F.col("r")).alias("ty"))
    far = [F.greatest(F.col(z) - F.col(t) * TILE_METRES, (F.col(t) + 1) * TILE_METRES - F.col(z)) for z, t in (("zx", "tx"), ("zy", "ty"))]
    circle = F.array("zx", "zy", "r")
    whole = F.min(F.when(F.hypot(*far) <= F.col("r"), F.struct("zx", "zy", "r")))
    found = placed.groupBy("tx", "ty").agg(whole.alias("w"), F.flatten(F.collect_list(circle)).alias("all"))
    return found.select("tx", "ty", F.when(F.col("w").isNotNull(), F.array("w.zx", "w.zy", "w.r")).otherwise(F.col("all")).alias("circles"))


def _hectares(tiles: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Covered ground per ``keys``, of rows with the ``edges`` and ``circles`` of one tile."""
    corner = [F.col(c) * TILE_METRES for c in ("tx", "ty")]
    m2 = areas.covered_in_square("edges", "circles", *corner, F.lit(TILE_METRES))
    return tiles.select(*keys, m2.alias("m2")).groupBy(*keys).agg((F.sum("m2") / SQUARE_METRES_PER_HA).alias(name))


def site_zone_coverage_df(boundaries: DataFrame, zones: DataFrame) -> DataFrame:
    """Drawn area of each site, the part under at least one zone, and its share."""
    edges = tiled_edges_df(rings_df(boundaries)).groupBy(*SITE_KEY, "tx", "ty").agg(F.flatten(F.collect_list("edge")).alias("edges"))
    covered = _hectares(edges.join(tiled_zones_df(zones), ["tx", "ty"]), SITE_KEY, "ZONE_HA")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"c.{c}")) for c in SITE_KEY]
    found = drawn_areas_df(boundaries).alias("s").join(covered.alias("c"), same, "left").select("s.*", F.coalesce("ZONE_HA", F.lit(0.0)).alias("ZONE_HA"))
    # Both areas are rounded sums; a site wholly under zones must not exceed itself.
    return found.withColumn("ZONE_HA", F.least("ZONE_HA", "SITE_HA")).withColumn("SHARE", safe_ratio("ZONE_HA", "SITE_HA"))


def protected_land_total_df(boundaries: DataFrame) -> DataFrame:
    """Number of sites, their summed areas and the land under them, per dataset and for all together."""
    groups = F.explode(F.array("dataset", F.lit(ALL_DATASETS))).alias("group")
    sites = drawn_areas_df(boundaries).select("SITE_HA", groups).groupBy("group").agg(F.count(F.lit(1)).alias("N_SITES"), F.sum("SITE_HA").alias("SITES_HA"))
    tiles = (
        tiled_edges_df(rings_df(boundaries))
        .select("edge", "tx", "ty", groups)
        .groupBy("group", "tx", "ty")
        .agg(F.flatten(F.collect_list("edge")).alias("edges"))
        .withColumn("circles", F.array().cast("array<double>"))
    )
    found = sites.join(_hectares(tiles, ["group"], "LAND_HA"), "group", "left")
    return found.select(F.col("group").alias("dataset"), "N_SITES", "SITES_HA", F.least("SITES_HA", F.coalesce("LAND_HA", F.lit(0.0))).alias("LAND_HA"))


# ---------------------------------------------------------------- jobs


def site_zone_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each protected site under at least one polluter's zone."""
    zones, facilities, boundaries = overlay_inputs(spark, root)
    return site_zone_coverage_df(boundaries, zones_df(zones, facilities))


def protected_land_total(spark: SparkSession, root: str) -> DataFrame:
    """Land that the protected sites cover together, overlaps counted once."""
    return protected_land_total_df(read_input(spark, root, "site_boundaries"))
