"""The standard folder layout of the source tables used by the predefined queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waymarts.operators.gazetteer import Gazetteer
from waymarts.plans.inputs import MartInputs
from waymarts.sources.cities import get_valid_cities
from waymarts.sources.events import read_log
from waymarts.sources.positions import read_positions


@dataclass(frozen=True)
class Tables:
    """Reader for a folder with one ``<name>.parquet`` file or directory per table.

    The tables are ``geo_events``, ``geo_events_delta``, ``geo_cities``, ``geo_localities``,
    ``city_timezones`` and ``user_positions``. Each query reads only the tables it needs.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table without any transformations."""
        return self.spark.read.parquet(self.path(table))

    def inputs(self, timezones: bool = False) -> MartInputs:
        """Return the paths of the event log, the city list and, optionally, the time zones."""
        timezones_path = self.path("city_timezones") if timezones else None
        return MartInputs(
            self.path("geo_events"), self.path("geo_cities"), timezones_path
        )

    def open(self, timezones: bool = False) -> tuple[DataFrame, Gazetteer]:
        """Load the event log and the city centres, optionally with their time zones."""
        return self.inputs(timezones).open(self.spark)

    def log(self) -> DataFrame:
        """Read the event log."""
        return read_log(self.spark, self.path("geo_events"))

    def delivery(self) -> DataFrame:
        """Read the next incremental batch of events."""
        return read_log(self.spark, self.path("geo_events_delta"))

    def cities(self, timezones: bool = False) -> Gazetteer:
        """Load the city centres, optionally with their time zones."""
        return self.inputs(timezones).gazetteer(self.spark)

    def localities(self) -> Gazetteer:
        """Load the finer-grained gazetteer of suburb and village centres."""
        return Gazetteer(get_valid_cities(self.read("geo_localities")))

    def positions(self) -> DataFrame:
        """Read the users' declared positions."""
        return read_positions(self.spark, self.path("user_positions"))
