"""Shared inputs of the jobs: the landed tables and the stored views of them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aeroloom.operators import history as hist
from aeroloom.operators import stores
from aeroloom.sources.tables import Tables

# Default "now" of the gap plans and dashboards: the end of the event span.
DEFAULT_NOW = "2025-01-01 00:00:00"


class Inputs:
    """Lazy stored tables of one tables folder.

    Every property is a lazy DataFrame; nothing runs until an action.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, raw=None):
        """``raw`` has the landed tables as attributes; without it they are
        read from ``tables_dir``."""
        self.spark = spark
        self.dir = tables_dir
        self.raw = raw or Tables(spark, tables_dir)

    @cached_property
    def current_sites(self) -> DataFrame:
        return stores.current_sites(self.raw.monitor_sites)

    @cached_property
    def sites(self) -> DataFrame:
        """Pruned current sites."""
        return stores.prune_colocated(self.current_sites)

    @cached_property
    def air(self) -> DataFrame:
        return stores.stored_air(self.raw.air_readings)

    @cached_property
    def weather(self) -> DataFrame:
        return stores.stored_weather(self.raw.weather_readings)

    @cached_property
    def traffic(self) -> DataFrame:
        return stores.stored_traffic(self.raw.traffic_readings)

    @property
    def weather_arrivals(self) -> DataFrame:
        return self.raw.weather_readings

    @property
    def traffic_arrivals(self) -> DataFrame:
        return self.raw.traffic_readings

    @cached_property
    def history(self) -> DataFrame:
        """The wide history; weather and traffic are stored inside it by one
        aggregation keyed like its joins."""
        return hist.site_history(self.sites, self.air, self.weather_arrivals,
                                 self.traffic_arrivals, raw_place_keyed=True)
