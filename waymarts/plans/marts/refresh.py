"""The daily refresh, which rebuilds all three marts in one run."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from waymarts.concurrency import run_concurrently
from waymarts.errors import RefreshError
from waymarts.functions.clock import utc_now
from waymarts.operators.events import (
    LOG_FIELDS,
    get_countable_events,
    get_weighted_messages,
)
from waymarts.plans.inputs import MartInputs
from waymarts.plans.marts import friends, users, zones
from waymarts.sources.files import FilePath
from waymarts.sources.schema import require_columns
from waymarts.sources.scratch import kept_for_block, materialize, short_lived
from waymarts.sources.sinks import replace_table

logger = logging.getLogger(__name__)

MartBuilders = dict[str, Callable[[], DataFrame]]


@dataclass(frozen=True)
class MartRefresh:
    """A full refresh of the marts.

    Attributes:
        inputs: The input configuration.
        output_root: The output directory, with one subdirectory per mart.
        as_of: The UTC processing timestamp for recommendations. Defaults to the time of the run.
        run_id: Identifies this refresh. A retry with the same id and parameters skips the marts
            that the failed attempt completed. Without an id, every run rebuilds everything.
        separate_history: Write user histories to a separate ``travel_history`` table instead of
            arrays in the user mart. This removes the limit on messages per user.
    """

    inputs: MartInputs
    output_root: str
    as_of: datetime | None = None
    run_id: str | None = None
    separate_history: bool = False

    def run(
        self,
        spark: SparkSession,
        before_mart: Callable[[str], None] = lambda mart: None,
        prepared: MartBuilders | None = None,
    ) -> DataFrame:
        """Write the user mart, then the others concurrently, and return :func:`describe_marts`.

        ``before_mart`` is called with each mart's name before it is built, and may raise to abort
        the run, for example at a deadline. Any mart failure raises :class:`RefreshError`.
        The run reads the inputs unless ``prepared`` supplies the builders from :meth:`prepare`.
        """
        completed: list[str] = []

        def write_mart(mart: str, build: Callable[[], DataFrame]) -> None:
            success_marker = self._receipt(spark, mart)
            if success_marker and success_marker.exists():
                logger.info(
                    "keeping %s from an earlier attempt of run %s", mart, self.run_id
                )
            else:
                try:
                    before_mart(mart)
                    replace_table(build(), f"{self.output_root}/{mart}")
                except Exception as error:
                    raise RefreshError(mart, list(completed)) from error
                if success_marker:
                    success_marker.create()
            completed.append(mart)

        with short_lived(spark):
            builders = prepared or self._builders(spark)
            first_task, *other_tasks = [
                partial(write_mart, *entry) for entry in builders.items()
            ]
            first_task()
            run_concurrently(spark, *other_tasks)
        return describe_marts(spark, self.output_root)

    def prepare(self, spark: SparkSession) -> AbstractContextManager[MartBuilders]:
        """Materialize the cleaned messages once for all :meth:`run` attempts in a ``with`` block.

        Every attempt sees the input files that existed on entry. The materialized messages are
        released on exit.
        """
        return kept_for_block(spark, lambda: self._builders(spark))

    def _builders(self, spark: SparkSession) -> MartBuilders:
        """Return a builder per mart, user mart first. Messages are cleaned once and shared."""
        log, cities = self.inputs.open(spark, self.output_root)
        require_columns(log, LOG_FIELDS, "the event log")
        messages = materialize(get_weighted_messages(log))

        def build_friend_mart() -> DataFrame:
            pairs = friends.recommended_pairs(log, users.get_latest_positions(messages))
            return friends.friend_mart(pairs, cities, self.as_of or utc_now())

        builders = {
            "user_mart": lambda: users.user_mart(messages, cities),
            "zone_mart": lambda: zones.zone_mart(
                get_countable_events(log, messages=messages), cities
            ),
            "friend_mart": build_friend_mart,
        }
        if self.separate_history:
            builders["user_mart"] = lambda: users.build_user_profiles(messages, cities)
            builders["travel_history"] = lambda: users.travel_history(messages, cities)
        return builders

    def _receipt(self, spark: SparkSession, mart: str) -> FilePath | None:
        """Return the path of this run's success marker for a mart, or None without a ``run_id``.

        Overwriting the mart deletes the marker.
        """
        if self.run_id is None:
            return None
        config_hash = hashlib.sha256(repr(self).encode()).hexdigest()
        return FilePath(spark, f"{self.output_root}/{mart}/_refresh-{config_hash}")


def describe_marts(spark: SparkSession, output_root: str) -> DataFrame:
    """Return ``mart, row_count, zone_count, control_total`` for the three currently stored marts.

    The control total is the message count for the user mart, the event count for the zone mart, and
    the distinct user count for the friend mart.
    """

    def read_mart(mart: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{output_root}/{mart}")

    def summarize(
        mart: str, df: DataFrame, count_expr: str, zone_col: str, total_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{mart}' AS mart",
            f"{count_expr} AS row_count",
            f"count(DISTINCT {zone_col}) AS zone_count",
            f"coalesce({total_expr}, 0) AS control_total",
        )

    profiles = read_mart("user_mart", users.USER_MART_SCHEMA)
    weekly_counts = read_mart("zone_mart", zones.ZONE_MART_SCHEMA)
    pair_users = read_mart("friend_mart", friends.FRIEND_MART_SCHEMA).selectExpr(
        "zone_id", "explode(array(user_left, user_right)) AS user_id"
    )
    event_count_expr = " + ".join(zones.COUNTER_COLUMNS.values())
    summaries = [
        summarize("user_mart", profiles, "count(*)", "act_city", "sum(travel_count)"),
        summarize(
            "zone_mart",
            weekly_counts,
            "count(*)",
            "zone_id",
            f"sum({event_count_expr})",
        ),
        summarize(
            "friend_mart",
            pair_users,
            "count(*) DIV 2",
            "zone_id",
            "count(DISTINCT user_id)",
        ),
    ]
    return materialize(reduce(DataFrame.union, summaries))
