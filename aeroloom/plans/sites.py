"""Jobs over the site registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroloom.operators import profiling, stores
from aeroloom.plans.inputs import Inputs
from aeroloom.schemas import SITE_COLUMNS
from aeroloom.session import run_dir

AUTHORITY = "Ashbury"


def _site_table(df: DataFrame) -> DataFrame:
    return df.select(*SITE_COLUMNS)


def write_site_table(spark: SparkSession, sites: DataFrame, name: str) -> DataFrame:
    """Write the site table to a fresh folder and read it back."""
    path = f"{run_dir(spark, name)}/sites"
    sites.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def site_batch_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the site table from registry arrivals: last arrival per site
    code wins, then co-located pruning; written as a table."""
    inp = Inputs(spark, tables_dir)
    return write_site_table(spark, _site_table(inp.sites), "site_batch_upsert")


def prune_colocated_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sites without those shadowed by a later active co-located site."""
    return _site_table(Inputs(spark, tables_dir).sites)


def prune_colocated_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The literal pruning rule: drop every site that has a different active
    site at identical coordinates, applied once."""
    inp = Inputs(spark, tables_dir)
    return _site_table(stores.prune_colocated(inp.current_sites, mode="literal"))


def authority_sites(spark: SparkSession, tables_dir: str,
                    name: str = AUTHORITY) -> DataFrame:
    """Current sites of one local authority, matched exactly."""
    inp = Inputs(spark, tables_dir)
    return _site_table(stores.sites_in_authority(inp.current_sites, name))


def site_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One site per monitored location: active first, else earliest closed."""
    return stores.site_per_location(Inputs(spark, tables_dir).current_sites)


def display_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map site list: per location the closed sites if any, otherwise all."""
    return _site_table(stores.display_sites(Inputs(spark, tables_dir).current_sites))


def distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-NULL coordinate pairs of the current sites."""
    return stores.distinct_locations(Inputs(spark, tables_dir).current_sites)


def site_map_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geographic midpoint of current sites with coordinates."""
    return profiling.geographic_midpoint(Inputs(spark, tables_dir).current_sites)


def default_scenario(spark: SparkSession, tables_dir: str,
                     density: str = "moderate_low") -> DataFrame:
    """One default what-if point per current site."""
    cur = Inputs(spark, tables_dir).current_sites
    return cur.select("site_code",
                      F.coalesce("latitude", F.lit(0.0)).alias("latitude"),
                      F.coalesce("longitude", F.lit(0.0)).alias("longitude"),
                      F.lit(density).alias("traffic_density"))
