"""What the surroundings of a business tell: excess and risk of low ratings, repeated entries, chains
that settle together, and the distance from promising sites to existing stores."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hygeo.functions.geometry import haversine_m, mercator_lat, mercator_lon
from hygeo.functions.text import name_starts_with
from hygeo.operators.proximity import cells_in_reach, groups_within, in_cells, nearest_join
from hygeo.operators.scoring import model_rules, site_band
from hygeo.plans.catchment import chain_anchors
from hygeo.plans.hexsites import cell_features, score_cells, snapped_cells
from hygeo.schema import SPHERE_RADIUS_M
from hygeo.session import broadcast_if_small, checkpoint
from hygeo.sources import tables

LOW_RATING = 3
#: Cell heights in degrees, from a district to a street, whose shares of low ratings make up a risk.
#: Cells are WIDER times as wide, about square on the ground at the latitudes of the feeds.
RISK_CELLS = (0.01, 0.002)
WIDER = 1.6
#: The wider surroundings count as much as so many businesses of the narrower ones.
SOURCE_WEIGHT = 10
CELL_WEIGHT = 4
#: Height of the cells in which chains meet, in radii. Higher cells copy fewer places and compare more.
CELL_RADII = 2


def site_store_gap(establishments: DataFrame, viewports: DataFrame, models: DataFrame, viewport: str = "whole_region",
                   radius: int = 150, model: str = "v1", prefix: str = "pret ", threshold: float = 0.1) -> DataFrame:
    """For every hexagon that scores as a site: the nearest store of the chain and its distance.

    Stores count wherever they are, also outside the viewport and in the site's own hexagon. Distances
    start at the hexagon's centre. Without any store both columns are null.
    """
    cells = snapped_cells(establishments, viewports, viewport, radius)
    scored = score_cells(cell_features(cells), model_rules(models, model)).filter(F.col("raw_score") > threshold)
    sites = checkpoint(scored.select(F.col("cell_id").alias("id"), site_band(F.col("raw_score")).alias("site_score"),
                                     mercator_lon(F.col("cx")).alias("lon"), mercator_lat(F.col("cy")).alias("lat")))
    stores = chain_anchors(establishments, prefix).select(F.col("a_id").alias("id"), F.col("a_pt.x").alias("lon"), F.col("a_pt.y").alias("lat"))
    return sites.join(nearest_join(sites, stores), "id").select(
        "id", "site_score", F.col("nearest_id").alias("nearest_store_id"), "distance_m")


def low_rating_excess(establishments: DataFrame, viewports: DataFrame, viewport: str = "whole_region", radius: int = 150,
                      min_points: int = 6) -> DataFrame:
    """How far each busy hexagon and its six neighbours exceed the expected number of low ratings.

    z is the difference in standard deviations, if every rated business were low with the same
    probability. Neighbours are found by row and column, so the end of one row doesn't touch the start
    of the next.
    """
    rated, low = F.col("rating_value").isNotNull(), F.col("rating_value") <= LOW_RATING
    cells = checkpoint(snapped_cells(establishments, viewports, viewport, radius).groupBy("r", "c", "cell_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(rated).alias("rated"), F.count_if(low).alias("low")))
    total = cells.agg(F.sum("rated").alias("rated"), F.sum("low").alias("low")).first()
    share = total.low / total.rated if total.rated else 0.0
    # Odd rows are shifted to the right by half a cell.
    lean = F.when(F.col("r") % 2 == 0, -1).otherwise(0)
    around = [(0, F.lit(0)), (0, F.lit(-1)), (0, F.lit(1))] + [(up, lean + side) for up in (-1, 1) for side in (0, 1)]
    spread = cells.select("rated", "low", F.inline(F.array(*[F.struct(
        (F.col("r") + up).alias("r"), (F.col("c") + side).alias("c"),
        *([F.col("cell_id"), F.col("n")] if i == 0 else [F.lit(None).cast("long").alias("cell_id"), F.lit(0).cast("long").alias("n")]))
        for i, (up, side) in enumerate(around)])))
    near = spread.groupBy("r", "c").agg(F.max("cell_id").alias("cell_id"), F.max("n").alias("n"), F.sum("rated").alias("n_rated"),
                                        F.sum("low").alias("n_low")).filter(F.col("n") >= min_points)
    deviation = F.sqrt(F.col("n_rated") * share * (1 - share))
    return near.select("cell_id", "n_rated", "n_low",
                       F.when(deviation > 0, (F.col("n_low") - F.col("n_rated") * share) / deviation).alias("z"))


def _plain_name() -> Column:
    """Business names without differences of case and white space."""
    return F.trim(F.regexp_replace(F.lower("business_name"), r"\s+", " "))


def chain_neighbours(establishments: DataFrame, radius_m: float = 150.0, prefix: str = "pret ", least: int = 5) -> DataFrame:
    """Chains that settle next to each other: one row per two chains with businesses at most ``radius_m`` apart.

    Businesses with the same name form a chain, as do all whose name starts with ``prefix``; chains with
    fewer than ``least`` located businesses are left out. near_a counts the businesses of chain_a with one
    of chain_b nearby, near_b the reverse; affinity is the smaller of their shares of n_a and n_b.
    """
    chain = F.when(name_starts_with(F.col("business_name"), prefix), F.lit(prefix)).otherwise(_plain_name())
    # Businesses of a chain at the same spot are one place.
    spots = checkpoint(establishments.select(chain.alias("name"), F.col("pt.x").alias("lon"), F.col("pt.y").alias("lat"))
                       .filter("name <> '' and lon is not null and lat is not null")
                       .groupBy("name", "lon", "lat").agg(F.count(F.lit(1)).alias("here")))
    chains = checkpoint(spots.groupBy("name").agg(F.sum("here").alias("n")).filter(F.col("n") >= least)
                        .withColumn("chain", F.monotonically_increasing_id()))
    places = checkpoint(spots.join(chains, "name").select("chain", "lon", "lat", "here"))
    height = math.degrees(CELL_RADII * radius_m / SPHERE_RADIUS_M)
    others = cells_in_reach(places.select(F.col("chain").alias("other"), "lon", "lat"), radius_m, height) \
        .withColumnsRenamed({"lon": "other_lon", "lat": "other_lat"})
    # The first test is cheaper and spares most of the second.
    close = (F.abs(F.col("lat") - F.col("other_lat")) <= math.degrees(radius_m / SPHERE_RADIUS_M) * (1 + 1e-9) + 1e-12) & (
        haversine_m(F.col("lon"), F.col("lat"), F.col("other_lon"), F.col("other_lat")) <= radius_m)
    # A place meets all its neighbours in its own cell. With the cell among the keys they are told apart
    # where they meet, and only counts of chains are shuffled.
    met = in_cells(places, height).hint("shuffle_hash").join(others, ["row", "column"]).filter((F.col("chain") != F.col("other")) & close) \
        .select("row", "column", "chain", "lon", "lat", "here", "other").distinct()
    first = F.col("chain") < F.col("other")
    near = met.groupBy(F.least("chain", "other").alias("one"), F.greatest("chain", "other").alias("two")).agg(
        F.sum(F.when(first, F.col("here"))).alias("near_one"), F.sum(F.when(~first, F.col("here"))).alias("near_two"))
    named = near
    for side in ("one", "two"):
        of = chains.select(F.col("chain").alias(side), F.struct("name", "n").alias(f"of_{side}"))
        named = named.join(broadcast_if_small(of), side)
    a, b = (F.struct(f"of_{side}.name", f"of_{side}.n", F.col(f"near_{side}").alias("near")) for side in ("one", "two"))
    pairs = named.filter("near_one > 0 and near_two > 0").select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    return pairs.select(
        F.col("a.name").alias("chain_a"), F.col("b.name").alias("chain_b"), F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"),
        F.col("a.near").alias("near_a"), F.col("b.near").alias("near_b"),
        F.least(F.col("a.near") / F.col("a.n"), F.col("b.near") / F.col("b.n")).alias("affinity"))


def duplicate_businesses(establishments: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """Businesses stored under several ids: the same name, but for case and white space, at most
    ``radius_m`` from each other or from one between them. Returns id, group_id (the smallest id), n."""
    name = _plain_name()
    named = establishments.select("id", F.col("pt.x").alias("lon"), F.col("pt.y").alias("lat"), name.alias("name"))
    return groups_within(named.filter("lon is not null and lat is not null and name <> ''"), radius_m, ["name"])


def _without_itself(rows: DataFrame, keys: list[str], before: Column, weight: int) -> DataFrame:
    """``risk`` of each row from the other rows with its keys, drawn towards ``before``."""
    sums = rows.groupBy(*keys).agg(F.sum("rated").alias("all_rated"), F.sum("low").alias("all_low"))
    share = (F.col("all_low") - F.col("low") + weight * before) / (F.col("all_rated") - F.col("rated") + weight)
    return rows.join(sums, keys).withColumn("risk", share).drop("all_rated", "all_low")


def low_rating_risk(establishments: DataFrame) -> DataFrame:
    """Estimated probability that a business is rated LOW_RATING or lower, also for unrated ones.

    Low ratings gather in places, so the risk is the share of low ratings nearby: in the street, drawn
    towards the district's share, the source's and the whole table's, the more so the fewer rated
    neighbours there are. At every step the business itself is left out, so its own rating never affects
    its risk. A business without a point has its source's risk. All shares come from whole counts: the
    order of rows doesn't matter.
    """
    place = [F.concat_ws(":", F.floor(F.col("pt.y") / size).cast("long"), F.floor(F.col("pt.x") / (WIDER * size)).cast("long")) for size in RISK_CELLS]
    located = F.col("pt.x").isNotNull() & F.col("pt.y").isNotNull()
    rated = F.col("rating_value").isNotNull()
    rows = establishments.select(
        "id", F.coalesce("url", F.lit("")).alias("source"), rated.cast("long").alias("rated"),
        F.coalesce((F.col("rating_value") <= LOW_RATING).cast("long"), F.lit(0)).alias("low"),
        *[F.when(located, p).alias(f"cell{i}") for i, p in enumerate(place)])
    total = rows.agg(F.coalesce(F.sum("rated"), F.lit(0)).alias("rated"), F.coalesce(F.sum("low"), F.lit(0)).alias("low")).first()
    # One low and one other rating are added, so that the share is defined for a single business.
    overall = (F.lit(total.low) - F.col("low") + 1) / (F.lit(total.rated) - F.col("rated") + 2)
    risk = _without_itself(rows, ["source"], overall, SOURCE_WEIGHT)
    nowhere = risk.filter("cell0 is null")
    risk = risk.filter("cell0 is not null")
    for i in range(len(RISK_CELLS)):
        risk = _without_itself(risk, [f"cell{i}"], F.col("risk"), CELL_WEIGHT)
    return risk.unionByName(nowhere).select("id", (F.col("rated") == 1).alias("rated"), "risk")


# Jobs over one data folder.

def site_store_gap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_store_gap(tables.establishments(spark, base_dir), tables.viewports(spark, base_dir), tables.score_models(spark, base_dir))


def low_rating_excess_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return low_rating_excess(tables.establishments(spark, base_dir), tables.viewports(spark, base_dir))


def duplicate_businesses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_businesses(tables.establishments(spark, base_dir))


def low_rating_risk_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return low_rating_risk(tables.establishments(spark, base_dir))


def chain_neighbours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return chain_neighbours(tables.establishments(spark, base_dir))
