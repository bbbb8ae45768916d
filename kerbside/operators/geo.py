"""Square site boxes: which sites' boxes contain a reported position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.joins import bounded_broadcast
from kerbside.presets import BOX_TOLERANCE


def in_box(lat, lon, centre_lat, centre_lon, tolerance: float = BOX_TOLERANCE):
    """Inclusive box test on doubles: |lat - centre| <= tol and |lon - centre| <= tol."""
    return (F.abs(lat - centre_lat) <= F.lit(tolerance)) & (F.abs(lon - centre_lon) <= F.lit(tolerance))


def site_cells(sites: DataFrame, tolerance: float = BOX_TOLERANCE, cell: float | None = None) -> DataFrame:
    """One row per (site, grid cell) its box overlaps; a box spans at most 2 x 2 cells.

    The cell edge is ``4 * tolerance``. Box edges are widened by a tiny margin so a point that
    passes the exact test in floating point is never in a cell the box was not listed under.
    """
    cell = cell or 4 * tolerance
    margin = cell * 1e-6

    def lo(c: str):
        return F.floor((F.col(c) - F.lit(tolerance + margin)) / F.lit(cell))

    def hi(c: str):
        return F.floor((F.col(c) + F.lit(tolerance + margin)) / F.lit(cell))

    return (
        sites.select("site_id", F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon"),
                     F.explode(F.sequence(lo("lat"), hi("lat"))).alias("cell_lat"),
                     lo("lon").alias("_lon_lo"), hi("lon").alias("_lon_hi"))
        .select("site_id", "site_lat", "site_lon", "cell_lat",
                F.explode(F.sequence("_lon_lo", "_lon_hi")).alias("cell_lon"))
    )


def assign_sites(readings: DataFrame, sites: DataFrame, tolerance: float = BOX_TOLERANCE,
                 cell: float | None = None) -> DataFrame:
    """Readings joined to every site whose box contains them (a reading may hit several).

    An equi-join on the grid cell of the reading replaces a cross join with all sites; the
    exact inclusive box test runs after it. Null or NaN coordinates belong to no site.
    """
    cell = cell or 4 * tolerance
    located = (
        readings.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                       & ~F.isnan("lat") & ~F.isnan("lon"))
        .withColumn("cell_lat", F.floor(F.col("lat") / F.lit(cell)))
        .withColumn("cell_lon", F.floor(F.col("lon") / F.lit(cell)))
    )
    cells = bounded_broadcast(site_cells(sites, tolerance, cell))
    return (
        located.join(cells, ["cell_lat", "cell_lon"])
        .where(in_box(F.col("lat"), F.col("lon"), F.col("site_lat"), F.col("site_lon"), tolerance))
        .drop("cell_lat", "cell_lon", "site_lat", "site_lon")
    )


def with_site_ids(readings: DataFrame, sites: DataFrame, tolerance: float = BOX_TOLERANCE) -> DataFrame:
    """Add ``site_ids``, the sites whose boxes contain a reading (empty where none does).

    Unlike ``assign_sites`` this keeps one row per reading: each grid cell carries its sites as an array.
    """
    cell = 4 * tolerance
    cells = bounded_broadcast(site_cells(sites, tolerance, cell).groupBy("cell_lat", "cell_lon").agg(
        F.collect_set(F.struct("site_id", "site_lat", "site_lon")).alias("_near")))
    hit = F.filter("_near", lambda s: in_box(F.col("lat"), F.col("lon"), s["site_lat"], s["site_lon"], tolerance))
    return (
        readings.withColumn("cell_lat", F.floor(F.col("lat") / F.lit(cell)))
        .withColumn("cell_lon", F.floor(F.col("lon") / F.lit(cell)))
        .join(cells, ["cell_lat", "cell_lon"], "left")
        .withColumn("site_ids", F.coalesce(F.transform(hit, lambda s: s["site_id"]), F.array().cast("array<bigint>")))
        .drop("cell_lat", "cell_lon", "_near")
    )


def site_box_bounds(lat: float, lon: float, tolerance: float = BOX_TOLERANCE):
    """A range predicate slightly wider than one site's box; it reaches the Parquet scan.

    Combine it with ``in_box`` for the exact test; the range only lets row groups be skipped.
    """
    pad = tolerance + 1e-9
    return (F.col("lat").between(lat - pad, lat + pad) & F.col("lon").between(lon - pad, lon + pad))
