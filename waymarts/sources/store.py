"""Plain Parquet tables with exactly-once updates from incremental loads and micro-batches.

Every table is partitioned by date or by a hash of its key, and an update reads and writes only the
affected partitions. Parquet has no transactions, so an update first stages the new data, then
records it in a write-ahead journal, and only then overwrites the partitions. On recovery, an update
without a journal entry is recomputed from the unchanged tables, and one with an entry is committed
again from staging. A store supports one writer at a time. Its layout is::

    <table>/                    a table, readable by any Parquet reader
    _history/<name>/<level>/    sorted history files for lookups by later updates
    _staged/<table>/            data staged by the most recent update
    _journal/notes/<number>     journal entry listing what that update replaces
    _journal/applied/<id>       commit marker, written once the update is applied
"""

from __future__ import annotations

import bisect
import json
import logging
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, when
from pyspark.sql.types import StructType

from waymarts.errors import InputError
from waymarts.sources.files import FilePath
from waymarts.sources.scratch import materialize, materialize_with_metrics, short_lived
from waymarts.sources.sinks import (
    empty_dataframe,
    overwrite_table,
    read_table,
    replace_partitions,
)

logger = logging.getLogger(__name__)

Partitions = Collection[date | int | str] | None

# Push down up to this many lookup ids as an IN filter. Above that, push down only their range.
MAX_PUSHDOWN_IDS = 1_000


@dataclass(frozen=True)
class Table:
    """The schema and partitioning of a table in a store.

    Attributes:
        name: The table's folder name.
        columns: The schema as a DDL string.
        partition_by: The partition column, either a bucket or a date.
        partition_date: SQL expression for the partition date, if it is not a table column.
        bucket_by: The id column that is hashed to assign a row to a bucket.
        buckets: The number of buckets, set by the store.
    """

    name: str
    columns: str
    partition_by: str = "bucket"
    partition_date: str | None = None
    bucket_by: str | None = None
    buckets: int = 1

    @property
    def schema(self) -> StructType:
        """The schema parsed from ``columns``."""
        return StructType.fromDDL(self.columns)

    def partition(self) -> Column:
        """Return the expression that computes a row's partition value."""
        if self.bucket_by is None:
            return expr(self.partition_date or self.partition_by)
        return expr(f"int(pmod(xxhash64(bigint({self.bucket_by})), {self.buckets}))")

    def read(
        self, spark: SparkSession, folder: str, partitions: Partitions = None
    ) -> DataFrame:
        """Read the table in ``folder``, or only the given partitions."""
        stored_schema = self.schema
        column_names = self.schema.names
        if self.partition_by not in column_names:
            stored_schema.add(
                self.partition_by, "integer" if self.bucket_by else "date"
            )
        df = read_table(spark, folder, stored_schema)
        if partitions is not None:
            df = df.filter(col(self.partition_by).isin(list(partitions)))
        return df.select(*column_names)

    def write(
        self, rows: DataFrame, folder: str, partitions: Partitions = None
    ) -> None:
        """Overwrite the table in ``folder``, or only the given partitions."""
        rows = rows.withColumn(self.partition_by, self.partition())
        if partitions is None:
            overwrite_table(rows, folder, self.partition_by)
        else:
            replace_partitions(rows, folder, self.partition_by, map(str, partitions))


class Store:
    """A collection of tables under one root folder.

    The first update fixes the number of ``buckets``, which defaults to the shuffle partition count.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._journal = FilePath(spark, f"{self.root}/_journal")
        if set(self._journal.names()) - {"notes", "applied"}:
            raise InputError(
                f"the store {root} has an older layout; build it anew elsewhere"
            )
        self._first_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )

    def folder(self, table: Table) -> str:
        """Return the table's data path."""
        return f"{self.root}/{table.name}"

    def staging_folder(self, table: Table) -> str:
        """Return the table's staging path."""
        return f"{self.root}/_staged/{table.name}"

    def laid_out(self, table: Table) -> Table:
        """Return a copy of the table definition with this store's bucket count."""
        buckets = (
            self._read_note(0)["buckets"]
            if self._note(0).exists()
            else self._first_buckets
        )
        return replace(table, buckets=buckets)

    def read(self, table: Table, partitions: Partitions = None) -> DataFrame:
        """Read a table or the given partitions. The result is empty before the first update."""
        if not self._note(0).exists():
            return empty_dataframe(self.spark, table.schema)
        return table.read(self.spark, self.folder(table), partitions)

    def matching(self, table: Table, lookup_df: DataFrame) -> DataFrame:
        """Return rows whose ``bucket_by`` value is in ``lookup_df``, reading only their buckets."""
        ids, metrics = materialize_with_metrics(
            lookup_df.select(table.bucket_by).distinct(),
            buckets=collect_set(self.laid_out(table).partition()),
        )
        return self.read(table, metrics["buckets"]).join(
            ids, table.bucket_by, "left_semi"
        )

    def apply(self, update_id: str, update_fn: Callable[[StoreUpdate], object]) -> bool:
        """Run ``update_fn`` and commit its changes. Return False if the id was already applied."""
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", update_id):
            raise ValueError(
                f"an update id must be usable as a folder name: {update_id!r}"
            )
        number = self._note_count()
        if number:
            self._put_in_place(number - 1)
        if self._receipt(update_id).exists():
            logger.info("%s already holds update %s", self.root, update_id)
            return False
        update = StoreUpdate(self, number)
        with short_lived(self.spark):
            update_fn(update)
        journal_entry = {
            "id": update_id,
            "buckets": self._first_buckets,
            "staged": update.staged,
        }
        self._note(number).create(json.dumps(journal_entry))
        self._put_in_place(number)
        return True

    def _note(self, number: int) -> FilePath:
        return self._journal / f"notes/{number}"

    def _read_note(self, number: int) -> dict:
        return json.loads(self._note(number).read_text())

    def _receipt(self, update_id: str) -> FilePath:
        return self._journal / f"applied/{update_id}"

    def _note_count(self) -> int:
        """Count journal entries. Gapless numbering allows a binary search instead of a listing."""
        upper_bound = 1
        while self._note(upper_bound - 1).exists():
            upper_bound *= 2
        return bisect.bisect(
            range(upper_bound), False, key=lambda n: not self._note(n).exists()
        )

    def _put_in_place(self, number: int) -> None:
        journal_entry = self._read_note(number)
        if self._receipt(journal_entry["id"]).exists():
            return
        for table_entry in journal_entry["staged"]:
            table = Table(**table_entry["table"])
            staged_df = read_table(self.spark, self.staging_folder(table), table.schema)
            if table_entry.get("has_unchanged"):
                staged_df = staged_df.filter(
                    table.partition().isin(table_entry["partitions"])
                )
            table.write(staged_df, self.folder(table), table_entry["partitions"])
        self._receipt(journal_entry["id"]).create()


class StoreUpdate:
    """A single update to a ``store``. Reads see the previous state until the update commits."""

    def __init__(self, store: Store, number: int):
        self.store = store
        self._number = number
        self.staged: list[dict] = []

    @property
    def is_first(self) -> bool:
        """Whether the store is still empty."""
        return self._number == 0

    def remember(
        self, name: str, rows: DataFrame, *sort_cols: str, is_stored: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Append ``rows`` to a history and return the previous rows and the new rows.

        Every update must append to the history. Each file is sorted by ``sort_cols`` for
        :func:`lookup_by_key`. Rows from the first update are never rewritten. Later ones are
        compacted like carries in a binary counter, so ``n`` updates leave ``log2(n)`` levels, and
        the level being written is never one that is in use. ``is_stored`` means that ``rows`` is
        a stored table and does not need to be materialized before compaction.
        """
        spark = self.store.spark
        folder = f"{self.store.root}/_history/{name}"
        reader = spark.read.schema(rows.schema)
        if self.is_first:
            _write_sorted(rows, sort_cols, f"{folder}/first")
            return empty_dataframe(spark, rows.schema), reader.parquet(
                f"{folder}/first"
            )
        mask = self._number - 1
        in_use = [
            f"{folder}/{level}"
            for level in range(mask.bit_length())
            if mask >> level & 1
        ]
        target = (self._number ^ mask).bit_length() - 1
        previous_df = reader.parquet(f"{folder}/first", *in_use)
        target_path = f"{folder}/{target}"
        if not target:
            # With nothing to compact, the target level contains only the new rows.
            _write_sorted(rows, sort_cols, target_path)
            return previous_df, reader.parquet(target_path)
        new_df = rows if is_stored else materialize(rows)
        _write_sorted(
            new_df.union(reader.parquet(*in_use[:target])), sort_cols, target_path
        )
        return previous_df, new_df

    def replace(
        self, table: Table, rows: DataFrame, partitions: Partitions = None
    ) -> None:
        """Overwrite a table, or only the given partitions, as part of this update."""
        table, rows = self.store.laid_out(table), rows.select(*table.schema.names)
        if self.is_first:
            # Skip staging: there is no data to lose yet, and a retry ignores any partial output.
            table.write(rows, self.store.folder(table))
        elif partitions is None or partitions:
            overwrite_table(rows, self.store.staging_folder(table))
            partition_values = (
                None if partitions is None else sorted(map(str, partitions))
            )
            self.staged.append({"table": asdict(table), "partitions": partition_values})

    def written(self, table: Table) -> DataFrame:
        """Read back the rows that :meth:`replace` wrote for a table, without recomputing them."""
        if self.is_first:
            return table.read(self.store.spark, self.store.folder(table))
        return read_table(
            self.store.spark, self.store.staging_folder(table), table.schema
        )

    def replace_changed(
        self, table: Table, rows: DataFrame, is_changed: Column
    ) -> DataFrame:
        """Overwrite the partitions that contain a row matching ``is_changed``.

        ``rows`` must be the full new contents of the table. Returns the staged rows, including any
        extra columns, so the caller does not need to materialize them.
        """
        table, folder = self.store.laid_out(table), self.store.staging_folder(table)
        observation = Observation()
        affected = collect_set(when(is_changed, table.partition()))
        overwrite_table(rows.observe(observation, affected.alias("touched")), folder)
        staged_df = read_table(self.store.spark, folder, rows.schema)
        if self.is_first:
            self.replace(table, staged_df)
        elif partition_values := sorted(map(str, observation.get["touched"])):
            entry = {
                "table": asdict(table),
                "partitions": partition_values,
                "has_unchanged": True,
            }
            self.staged.append(entry)
        return staged_df

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
    ) -> None:
        """Delete existing rows whose key is in ``removed``, then upsert ``rows``.

        The key must determine the partition. Only partitions with an affected key are rewritten.
        """
        if self.is_first:
            self.replace(table, rows)
            return
        changes = rows.select(*table.schema.names, lit(True).alias("stays"))
        if removed is not None:
            changes = changes.unionByName(
                removed.select(*key), allowMissingColumns=True
            )
        partition = self.store.laid_out(table).partition()
        changes, metrics = materialize_with_metrics(
            changes, touched=collect_set(partition)
        )
        unchanged = self.store.read(table, metrics["touched"]).join(
            changes, list(key), "left_anti"
        )
        merged = unchanged.unionByName(changes.filter("stays").drop("stays"))
        self.replace(table, merged, metrics["touched"])


def lookup_by_key(history: DataFrame, lookup_df: DataFrame, *key: str) -> DataFrame:
    """Return the rows of a sorted history whose ``key`` is in ``lookup_df``.

    A filter on the first key column, an id, is pushed down to the scan so Parquet skips most pages.
    """
    keys, metrics = materialize_with_metrics(
        lookup_df.select(*key).dropna().distinct(),
        count=count("*"),
        lowest=F.min(key[0]),
        highest=F.max(key[0]),
    )
    id_filter = col(key[0]).between(metrics["lowest"], metrics["highest"])
    if 0 < metrics["count"] <= MAX_PUSHDOWN_IDS:
        id_filter = expr(
            f"{key[0]} IN ({', '.join(str(row[0]) for row in keys.collect())})"
        )
    return (
        history.filter(id_filter)
        .join(keys, list(key), "left_semi")
        .select(*history.columns)
    )


def _write_sorted(rows: DataFrame, sort_cols: Sequence[str], folder: str) -> None:
    """Distribute rows across files by the first sort column, an id, and sort within each file.

    A global sort would compute the rows twice, once just to sample them. Rebalancing spreads a
    skewed id over several files.
    """
    overwrite_table(
        rows.hint("rebalance", sort_cols[0]).sortWithinPartitions(*sort_cols), folder
    )
