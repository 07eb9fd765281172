"""Read, write and validate the manually maintained city list, and look up city time zones."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    try_element_at,
    when,
)

from waymarts.errors import NoUsableCity
from waymarts.functions.geo import is_valid_position
from waymarts.functions.parsing import parse_decimal, parse_integer, parse_timezone
from waymarts.sources.schema import require_columns
from waymarts.sources.sinks import replace_table

logger = logging.getLogger(__name__)

# The columns of a city file, in order. All four are strings.
CITY_LIST_COLUMNS = ("id", "city", "lat", "lng")

# Names are matched exactly, so a CSV round trip must preserve spaces, quotes and line breaks.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

Timezones = DataFrame | Mapping[str, str] | None


def read_city_csv(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read the four city list columns from a CSV file as strings."""
    df = spark.read.csv(
        path, sep=separator, inferSchema=False, multiLine=True, **_CSV_OPTIONS
    )
    require_columns(
        df, CITY_LIST_COLUMNS, f"the header of {path} when split at {separator!r}"
    )
    return df.select(*CITY_LIST_COLUMNS)


def write_city_csv(city_list: DataFrame, path: str, separator: str = ",") -> None:
    """Write a city list in the format that :func:`read_city_csv` expects."""
    df = city_list.select(*CITY_LIST_COLUMNS)
    df.write.csv(path, mode="overwrite", sep=separator, **_CSV_OPTIONS)


def read_city_list(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read a city list from Parquet if the path ends in ``.parquet``, and from CSV otherwise."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_city_csv(spark, path, separator)


def get_valid_cities(city_list: DataFrame, timezones: Timezones = None) -> DataFrame:
    """Return valid rows as ``city_id, city, city_lat, city_lng, city_timezone``, keeping duplicates.

    ``timezones`` is a ``city, timezone`` DataFrame or a mapping. The time zone is null if the city
    is missing from the lookup or its value is not a valid IANA time zone.
    """
    parsed = _parse_city_list(city_list).filter(isnull("problem"))
    cities = parsed.select("city_id", "city", "city_lat", "city_lng")
    if isinstance(timezones, DataFrame):
        require_columns(timezones, ["city", "timezone"], "the time zone table")
        enriched = cities.join(timezones.select("city", "timezone"), "city", "left")
    else:
        entries = [lit(text) for entry in (timezones or {}).items() for text in entry]
        lookup = create_map(*entries).cast("map<string, string>")
        enriched = cities.withColumn("timezone", try_element_at(lookup, "city"))
    return enriched.select(
        *cities.columns, parse_timezone(col("timezone")).alias("city_timezone")
    )


def get_rejected_cities(city_list: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`get_valid_cities` rejects, with the reason in ``problem``."""
    return (
        _parse_city_list(city_list)
        .filter(isnotnull("problem"))
        .select(*CITY_LIST_COLUMNS, "problem")
    )


def load_cities(
    spark: SparkSession,
    path: str,
    timezones: Timezones = None,
    separator: str = ",",
    rejects_path: str | None = None,
) -> DataFrame:
    """Load the distinct valid cities from a file, or raise :class:`NoUsableCity` if it has none.

    Logs rejected row counts and writes the full rejected rows to ``rejects_path`` if given.
    """
    city_list = read_city_list(spark, path, separator)
    if rejects_path is not None:
        replace_table(get_rejected_cities(city_list), rejects_path)
    log_rejected_cities(city_list, path)
    if get_valid_cities(city_list).isEmpty():
        raise NoUsableCity(f"no usable city in {path}")
    return get_valid_cities(city_list, timezones).distinct()


def log_rejected_cities(city_list: DataFrame, path: str) -> None:
    """Log a warning per rejection reason, since a rejected city's events map to other zones."""
    example = F.min(struct(*CITY_LIST_COLUMNS))
    summary = (
        get_rejected_cities(city_list).groupBy("problem").agg(F.count("*"), example)
    )
    for reason, count, row in summary.collect():
        logger.warning(
            "%s: rejected %d rows for %s, such as %s", path, count, reason, row
        )


def _parse_city_list(city_list: DataFrame) -> DataFrame:
    require_columns(city_list, CITY_LIST_COLUMNS, "the city list")
    raw = city_list.selectExpr(
        *[f"string({name}) AS {name}" for name in CITY_LIST_COLUMNS]
    )
    parsed = raw.withColumns(
        {
            "city_id": parse_integer(col("id")),
            "city_lat": parse_decimal(col("lat")),
            "city_lng": parse_decimal(col("lng")),
        }
    )
    rejection_reason = (
        when(isnull("city_id"), "an unreadable id")
        .when(expr("city IS NULL OR city = ''"), "a missing name")
        .when(isnull("city_lat") | isnull("city_lng"), "an unreadable coordinate")
        .when(~is_valid_position("city_lat", "city_lng"), "a coordinate out of range")
    )
    return parsed.withColumn("problem", rejection_reason)
