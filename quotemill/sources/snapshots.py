"""Read and write dated CSV snapshots in the landing zone.

An external snapshot is a file, or a directory of files, whose name ends in ``.csv``. A snapshot written by this
package is a directory of numbered revisions, of which only the latest is read::

    equity_prices_20241223.csv
    equity_prices_20241223/revision-000002/part-*.csv

These are separate snapshots for the same date, as is ``equity_prices_20241223_desk``. A rerun replaces its own
snapshot by atomically adding a revision, without deleting anything. Each row must occupy one line, so revisions
percent-encode line breaks and percent signs in field values.
"""

import datetime
import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.errors import MissingInputError
from quotemill.schemas import SNAPSHOT_COLUMNS
from quotemill.sources.csv_lines import group_files_by_header, read_csv_lines
from quotemill.sources.files import Folder, Location, TemporaryFolder

SNAPSHOT_PREFIX = "equity_prices_"

_REVISION_PREFIX = "revision-"
_SUCCESS_MARKER = "_SUCCESS"

# Use standard CSV quoting, and preserve whitespace because it is significant in symbols.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_PERCENT_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))


def _list_revisions(snapshot: Location) -> list[str]:
    return [name for name in snapshot.names() if name.startswith(_REVISION_PREFIX)]


def _add_revision(snapshot: Location, staged_dir: Location) -> None:
    latest = max(
        (
            int(name.removeprefix(_REVISION_PREFIX))
            for name in _list_revisions(snapshot)
        ),
        default=0,
    )
    revision = snapshot / f"{_REVISION_PREFIX}{latest + 1:06d}"
    staged_dir.move_to(revision)
    # Directory renames are not atomic on object stores, so readers require this marker.
    (revision / _SUCCESS_MARKER).write_new("")


def publish_snapshots(
    df: DataFrame, landing_dir: Folder, suffix: str = ""
) -> list[datetime.date]:
    """Write one snapshot per ``snapshot_date`` in a single job, and return the dates written."""
    landing = Location(df.sparkSession, landing_dir)
    dtypes = dict(df.dtypes)
    df = df.withColumns(
        {
            name: expr
            for name, expr in _replacement_exprs(_PERCENT_ESCAPES).items()
            if dtypes[name] == "string"
        }
    )
    with TemporaryFolder(df.sparkSession, landing / "_drafts") as temp_dir:
        staging_dir = temp_dir / "days"
        df.select(*SNAPSHOT_COLUMNS, "snapshot_date").write.partitionBy(
            "snapshot_date"
        ).csv(str(staging_dir), **_CSV_OPTIONS)
        days = [
            datetime.date.fromisoformat(name.partition("=")[2])
            for name in staging_dir.names()
            if "=" in name
        ]
        for day in days:
            _add_revision(
                landing / f"{SNAPSHOT_PREFIX}{day.year:04}{day:%m%d}{suffix}",
                staging_dir / f"snapshot_date={day}",
            )
    return days


def write_snapshots(
    bars: DataFrame, landing_dir: Folder, suffix: str = ""
) -> list[datetime.date]:
    """Publish typed bars sorted by symbol and date.

    Extra columns in ``bars`` are not written, but act as partitioning keys so that Spark can spread duplicates of
    one bar across tasks.
    """
    sort_cols = ["snapshot_date", "symbol", "date"]
    extra_cols = [
        name for name in bars.columns if name not in (*SNAPSHOT_COLUMNS, *sort_cols)
    ]
    return publish_snapshots(
        bars.repartitionByRange(*sort_cols, *extra_cols).sortWithinPartitions(
            *sort_cols
        ),
        landing_dir,
        suffix,
    )


def current_snapshots(
    spark: SparkSession, landing_dir: Folder
) -> tuple[list[Location], list[Location]]:
    """Return the external snapshots and the latest complete revision of each snapshot written by this package."""
    landing = Location(spark, landing_dir)
    external = []
    managed = []
    for name in (name for name in landing.names() if name.startswith(SNAPSHOT_PREFIX)):
        if name.endswith(".csv"):
            external.append(landing / name)
            continue
        revisions = (
            landing / name / revision
            for revision in reversed(_list_revisions(landing / name))
        )
        managed += itertools.islice(
            (
                revision
                for revision in revisions
                if (revision / _SUCCESS_MARKER).exists()
            ),
            1,
        )
    return external, managed


def read_snapshots(spark: SparkSession, landing_dir: Folder) -> DataFrame:
    """Read all snapshots with :func:`read_csv_lines`, adding a ``snapshot_date`` parsed from each snapshot's name."""
    external, managed = current_snapshots(spark, landing_dir)
    if not external and not managed:
        raise MissingInputError(
            f"there is no {SNAPSHOT_PREFIX}* snapshot in {landing_dir}; ingest some feeds first"
        )
    dfs = []
    if external:
        files = [file for snapshot in external for file in snapshot.data_files()]
        dfs.append(
            read_csv_lines(spark, group_files_by_header(files), SNAPSHOT_COLUMNS)
        )
    if managed:
        decode_exprs = _replacement_exprs(
            [pair[::-1] for pair in reversed(_PERCENT_ESCAPES)],
            only_if="contains(raw_line, '%')",
        )
        dfs.append(
            read_csv_lines(
                spark, {SNAPSHOT_COLUMNS: managed}, SNAPSHOT_COLUMNS
            ).withColumns(decode_exprs)
        )
    date_digits_sql = f"left(substring_index(file, '/{SNAPSHOT_PREFIX}', -1), 8)"
    iso_date_sql = f"overlay(overlay({date_digits_sql}, '-', 7, 0), '-', 5, 0)"
    return reduce(DataFrame.union, dfs).withColumn(
        "snapshot_date", F.expr(f"try_cast({iso_date_sql} AS date)")
    )


def is_published_for_days(days: Sequence[datetime.date]) -> Column:
    """Return a predicate matching :func:`read_snapshots` rows from unsuffixed snapshots published for ``days``."""
    return F.regexp_extract("file", rf"/([^/]*)/{_REVISION_PREFIX}\d+/[^/]*$", 1).isin(
        [_snapshot_name(day) for day in days]
    )


def _snapshot_name(day: datetime.date) -> str:
    return f"{SNAPSHOT_PREFIX}{day.year:04}{day:%m%d}"


def _replacement_exprs(
    replacements: Sequence[tuple[str, str]], only_if: str = "true"
) -> dict[str, Column]:
    def build_replace_sql(name: str) -> str:
        return reduce(
            lambda sql, pair: f"replace({sql}, {pair[0]!r}, {pair[1]!r})",
            replacements,
            name,
        )

    return {
        name: F.expr(f"if({only_if}, {build_replace_sql(name)}, {name})")
        for name in SNAPSHOT_COLUMNS
    }
