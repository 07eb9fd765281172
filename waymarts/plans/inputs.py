"""Input paths, filters and sampling options for mart jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waymarts.concurrency import run_concurrently
from waymarts.operators.gazetteer import Gazetteer
from waymarts.operators.sampling import sample_log
from waymarts.sources.cities import (
    log_rejected_cities,
    read_city_list,
    get_valid_cities,
)
from waymarts.sources.events import read_log
from waymarts.sources.files import require_disjoint_paths


@dataclass(frozen=True)
class MartInputs:
    """Input configuration for a mart. By default a job uses every day, user and city.

    Attributes:
        events: One or more Parquet paths, read as a single log.
        cities: The path to the city list, either CSV or ``.parquet``.
        timezones: The path to a ``city, timezone`` Parquet table, or an equivalent mapping.
        first_day: The first log date to include.
        last_day: The last log date to include.
        allowed_cities: An allow-list of city names that events may be assigned to.
        sample: The fraction of users to sample for a trial run.
        separator: The field separator of the city CSV.
        time_field: The payload field that holds an event's UTC timestamp.
    """

    events: str | Sequence[str]
    cities: str
    timezones: str | Mapping[str, str] | None = None
    first_day: date | None = None
    last_day: date | None = None
    allowed_cities: Sequence[str] | None = None
    sample: float | None = None
    separator: str = ","
    time_field: str = "datetime"

    @property
    def locations(self) -> list[str]:
        """All input paths."""
        events = [self.events] if isinstance(self.events, str) else self.events
        return [
            path
            for path in (*events, self.cities, self.timezones)
            if isinstance(path, str)
        ]

    def open(
        self, spark: SparkSession, output_path: str | None = None
    ) -> tuple[DataFrame, Gazetteer]:
        """Load the log and the gazetteer. Raises if ``output_path`` overlaps an input path."""
        if output_path is not None:
            require_disjoint_paths(spark, output_path, self.locations)
        log, cities = run_concurrently(
            spark, lambda: self.log(spark), lambda: self.gazetteer(spark)
        )
        return log, cities

    def log(self, spark: SparkSession) -> DataFrame:
        """Read the nested event log, applying any date range and sampling."""
        log = read_log(
            spark, self.events, self.first_day, self.last_day, self.time_field
        )
        return log if self.sample is None else sample_log(log, self.sample)

    def gazetteer(self, spark: SparkSession) -> Gazetteer:
        """Build a gazetteer of valid cities. Warns about rejected rows and raises if it is empty."""
        timezones = self.timezones
        if isinstance(timezones, str):
            timezones = spark.read.parquet(timezones)
        city_list = read_city_list(spark, self.cities, self.separator)
        cities = get_valid_cities(city_list, timezones)
        if self.allowed_cities is not None:
            cities = cities.filter(col("city").isin(list(self.allowed_cities)))
        gazetteer, _ = run_concurrently(
            spark,
            lambda: Gazetteer(cities),
            lambda: log_rejected_cities(city_list, self.cities),
        )
        return gazetteer
