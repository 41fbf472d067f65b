"""Versioned Parquet tables with atomic overwrites and upserts.

Spark cannot merge into a Parquet table, and an interrupted overwrite leaves it corrupt. Jobs therefore
write new directories, then commit a small manifest that lists the directories making up the table::

    <root>/core/feat_equity_daily/data-<id>/stored_month=202411/part-*.parquet
    <root>/core/feat_equity_daily/versions/000000007.json

Readers use the latest manifest and always see a consistent version of the table. Data is never modified in
place or deleted. Writers use optimistic concurrency control: a change based on version N commits N + 1, so
when two writes conflict, one fails instead of overwriting the other.
"""

import datetime
import json
import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.errors import MissingInputError, ConcurrentWriteError
from quotemill.operators.keys import latest_per_key
from quotemill.session import create_scratch_dir, task_count
from quotemill.sources.files import Folder, Location
from quotemill.sources.tables import empty_table

# After this many appends, their directories are compacted into one.
APPENDS_PER_FOLDER = 64

# Partition column for merged tables.
MONTH_COLUMN = "stored_month"

_DAY_COLUMN = "stored_day"
_ROW_ID_SQL = "shiftleft(bigint(hash(_metadata.file_name)), 32) | _metadata.row_index"

# A merge deduplicates and sorts each file in a single task, using a few hundred bytes of memory per row.
_ROWS_PER_FILE = 1_000_000


def partition_month(date: str) -> Column:
    """Return a row's month partition value as YYYYMM."""
    return F.expr(f"100 * year({date}) + month({date})")


def rows_by_month(rows: DataFrame, date: str) -> Counter[int]:
    return Counter(dict(rows.groupBy(partition_month(date)).count().collect()))


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a ``row_id`` that distinguishes duplicate rows. ``df`` must be read directly from Parquet files."""
    return df.withColumn("row_id", F.expr(_ROW_ID_SQL))


def _may_contain_months(folder: str, months: Collection[int]) -> bool:
    partition_col, _, month = folder.rpartition("/")[2].partition("=")
    return partition_col != MONTH_COLUMN or int(month) in months


def _month_sizes_in_folders(
    folders: Sequence[str], row_counts: Counter[int]
) -> Counter[int]:
    """Return the row counts of the months that ``folders`` may contain."""
    return Counter(
        {
            month: count
            for month, count in row_counts.items()
            if any(_may_contain_months(folder, [month]) for folder in folders)
        }
    )


def _list_partitions(staged_dir: Location) -> list[Location]:
    return [staged_dir / child for child in staged_dir.names() if "=" in child]


def _in_file_groups(
    rows: DataFrame, key: Sequence[str], date: str, row_counts: Counter[int]
) -> DataFrame:
    """Hash-partition each month by key into a number of files based on its row count, with one task per file.

    A single shuffle both co-locates equal keys and partitions the rows for writing.
    """
    rows_per_file = min(
        _ROWS_PER_FILE,
        row_counts.total() // (2 * task_count(rows.sparkSession)) + 50_000,
    )
    file_ranges, total_files = [], 0
    for month, row_count in row_counts.items():
        num_files = math.ceil(row_count / rows_per_file)
        file_ranges.append(
            f"{month}, struct({total_files} AS start, {num_files} AS count)"
        )
        total_files += num_files
    range_sql = f"map({', '.join(file_ranges)})[{MONTH_COLUMN}]"
    file_id = (
        F.expr(f"{range_sql}.start + pmod(hash({', '.join(key)}), {range_sql}.count)")
        if total_files
        else F.lit(0)
    )
    return (
        rows.withColumn(MONTH_COLUMN, partition_month(date))
        .withColumn("_file", file_id)
        .repartitionById(max(total_files, 1), "_file")
    )


@dataclass(frozen=True)
class _TableVersion:
    """The contents of a manifest. Version 0 means the table does not exist."""

    number: int
    folders: list[str]
    schema: StructType
    token: str | None = None


class Warehouse:
    """The tables under ``root``, named ``namespace.table``.

    Publishing a table also registers a view in the session's catalog, so that it can be queried in SQL.
    ``catalog_prefix`` is prepended to namespaces to avoid collisions between warehouses that share a catalog;
    ``None`` disables catalog registration.
    """

    def __init__(
        self, spark: SparkSession, root: Folder, catalog_prefix: str | None = ""
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.catalog_prefix = catalog_prefix
        self._last_seen: dict[str, int] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space that lasts until the application exits."""
        return cls(spark, create_scratch_dir(spark), catalog_prefix=None)

    def exists(self, name: str) -> bool:
        return self.version(name) > 0

    def version(self, name: str) -> int:
        """Return the current version, which is the number of times the table has been published."""
        return self._current(name).number

    def folders(self, name: str) -> list[str]:
        return self._current(name).folders

    def table_names(self) -> list[str]:
        namespaces = [
            namespace
            for namespace in self.root.names()
            if (self.root / namespace).is_folder()
        ]
        candidates = [
            f"{namespace}.{table}"
            for namespace in namespaces
            for table in (self.root / namespace).names()
        ]
        return [name for name in candidates if self.exists(name)]

    def read(
        self, name: str, row_ids: bool = False, months: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current version of the table.

        ``row_ids`` adds a ``row_id`` that distinguishes duplicate rows. ``months`` prunes other month partitions.
        """
        current = self._current(name)
        if not current.number:
            raise MissingInputError(f"table {name} does not exist in {self.root}")
        folders = [
            folder
            for folder in current.folders
            if months is None or _may_contain_months(folder, months)
        ]
        rows = self._scan(folders, current.schema)
        return with_row_ids(rows) if row_ids and folders else rows

    def stage(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> Location:
        """Write rows to a new directory that is not visible to readers until it is published."""
        folder = self._new_folder(name)
        rows.write.partitionBy(*partition_by).parquet(str(folder))
        return folder

    def stage_by_month(self, name: str, rows: DataFrame) -> list[Location]:
        """Like :meth:`stage`, but partition by ``stored_month`` and return the partition directories."""
        return _list_partitions(self.stage(name, rows, [MONTH_COLUMN]))

    def stage_month(self, name: str, rows: DataFrame, month: int) -> Location:
        """Like :meth:`stage_by_month`, but write a single month partition and preserve row order."""
        folder = self._new_folder(name) / f"{MONTH_COLUMN}={month}"
        rows.write.parquet(str(folder))
        return folder

    def publish(
        self,
        name: str,
        folders: Iterable[Folder],
        schema: StructType,
        based_on: int | None = None,
        token: str | None = None,
    ) -> None:
        """Commit existing Parquet files or directories as a new table version, without modifying them.

        If they were derived from the table itself, pass that :meth:`version` as ``based_on`` to detect conflicts.
        """
        manifest = {
            "folders": [str(folder) for folder in folders],
            "schema": schema.jsonValue(),
            "token": token,
        }
        next_version = (self.version(name) if based_on is None else based_on) + 1
        try:
            self._pointer(name, next_version).write_new(json.dumps(manifest))
        except FileExistsError:
            raise ConcurrentWriteError(
                f"another job published version {next_version} of {name} meanwhile"
            ) from None
        self.register(name)

    def replace(self, name: str, rows: DataFrame) -> None:
        self.publish(name, [self.stage(name, rows)], rows.schema)

    def replace_days(
        self, name: str, rows: DataFrame, day: str, days: Collection[datetime.date]
    ) -> None:
        """Overwrite the partitions for ``days`` in a table partitioned by the date column ``day``."""
        current = self._current(name)
        replaced_suffixes = tuple(f"/{_DAY_COLUMN}={date}" for date in days)
        staged_dir = self.stage(
            name,
            rows.withColumn(_DAY_COLUMN, F.col(day)).hint("rebalance", _DAY_COLUMN),
            [_DAY_COLUMN],
        )
        retained_folders = [
            folder
            for folder in current.folders
            if not folder.endswith(replaced_suffixes)
        ]
        self.publish(
            name,
            retained_folders + _list_partitions(staged_dir),
            rows.schema,
            current.number,
        )

    def append_once(self, name: str, rows: DataFrame, token: str) -> None:
        """Append rows, unless the table's latest commit has the same idempotency token."""
        current = self._current(name)
        if current.token == token:
            return
        retained_folders = current.folders
        if (current.number + 1) % APPENDS_PER_FOLDER == 0:
            retained_folders, folders_to_compact = (
                retained_folders[: 1 - APPENDS_PER_FOLDER],
                retained_folders[1 - APPENDS_PER_FOLDER :],
            )
            rows = rows.unionByName(self._scan(folders_to_compact, current.schema))
        self.publish(
            name,
            [*retained_folders, self.stage(name, rows)],
            rows.schema,
            current.number,
            token,
        )

    def merge(
        self,
        name: str,
        updates: DataFrame,
        key: Sequence[str],
        resolve: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
        date: str = "date",
        update_months: Counter[int] | None = None,
        stored_months: Counter[int] | None = None,
    ) -> None:
        """Upsert rows by ``key``, creating the table if it does not exist.

        ``updates`` must be unique by ``key``, which includes the non-null column ``date``. An update replaces
        the existing row, unless ``resolve(rows, key)`` is given to reduce the two to one. Only the affected month
        partitions are read and rewritten. Files are sized from the :func:`rows_by_month` counts of the updates and
        the existing table; pass these as ``update_months`` and ``stored_months`` if already known. Each file is
        sorted by the other key columns and then by ``date``.
        """
        row_counts = (
            rows_by_month(updates, date) if update_months is None else update_months
        )
        current = self._current(name)
        # Adding a column requires rewriting every partition, or SQL readers would not see it.
        adds_column = not set(updates.columns) <= set(current.schema.names)
        affected_folders = [
            folder
            for folder in current.folders
            if adds_column or _may_contain_months(folder, row_counts)
        ]
        retained_folders = [
            folder for folder in current.folders if folder not in affected_folders
        ]
        existing_rows = self._scan(affected_folders, current.schema)
        if stored_months is not None:
            row_counts = row_counts + _month_sizes_in_folders(
                affected_folders, stored_months
            )
        elif affected_folders:
            row_counts = row_counts + rows_by_month(existing_rows, date)

        rows = existing_rows.unionByName(
            updates.withColumn("_update", F.lit(1)), allowMissingColumns=True
        )
        schema = rows.drop("_update").schema
        rows = _in_file_groups(rows, key, date, row_counts)
        file_group_cols = [MONTH_COLUMN, "_file"]
        sort_cols = [
            *file_group_cols,
            *[column for column in key if column != date],
            date,
        ]
        if affected_folders:
            rows = (
                resolve(rows, sort_cols)
                if resolve
                else latest_per_key(rows, sort_cols, "_update")
            )
        staged_folders = self.stage_by_month(
            name,
            rows.sortWithinPartitions(*sort_cols).select(*schema.names, MONTH_COLUMN),
        )
        self.publish(name, retained_folders + staged_folders, schema, current.number)

    def register(self, name: str) -> None:
        """Create or replace the catalog view over the current table version, creating its namespace if needed."""
        if self.catalog_prefix is not None:
            view = f"{self.catalog_prefix}{name}"
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {view.partition('.')[0]}")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS {_view_sql(self._current(name))}"
            )

    def _home(self, name: str) -> Location:
        return self.root / name.replace(".", "/")

    def _new_folder(self, name: str) -> Location:
        return self._home(name) / f"data-{uuid.uuid4().hex}"

    def _pointer(self, name: str, version: int) -> Location:
        return self._home(name) / f"versions/{version:09d}.json"

    def _current(self, name: str) -> _TableVersion:
        """Load the table's latest manifest.

        Streams publish thousands of versions, so list the manifests once and then only probe for newer ones.
        """
        if name not in self._last_seen:
            manifest_names = [
                child
                for child in (self._home(name) / "versions").names()
                if child.endswith(".json")
            ]
            self._last_seen[name] = (
                int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
            )
        version = self._last_seen[name]
        while self._pointer(name, version + 1).exists():
            version += 1
        self._last_seen[name] = version
        if not version:
            return _TableVersion(0, [], StructType())
        manifest = json.loads(self._pointer(name, version).read_text())
        return _TableVersion(
            version,
            manifest["folders"],
            StructType.fromJson(manifest["schema"]),
            manifest["token"],
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else empty_table(self.spark, schema)
        )


def _view_sql(version: _TableVersion) -> str:
    if not version.folders:
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in version.schema
        ]
        return f"SELECT {', '.join(null_exprs)} LIMIT 0"
    path_glob = version.folders[0]
    if len(version.folders) > 1:
        common_prefix = os.path.commonprefix(version.folders).rpartition("/")[0] + "/"
        path_glob = (
            common_prefix
            + "{"
            + ",".join(folder.removeprefix(common_prefix) for folder in version.folders)
            + "}"
        )
    return f"SELECT {', '.join(f'`{name}`' for name in version.schema.names)} FROM parquet.`{path_glob}`"
