"""CSV export, typed CSV reads and versioned table snapshots.

CSV files are UTF-8 with a header line and RFC 4180 quoting: values holding the
separator, quotes or line breaks are quoted, and quotes inside are doubled.
Leading and trailing spaces are kept, NULL is an empty field and an empty string
is ``""``.

A snapshot is a set of named tables written together.  Each write goes to a new
version folder and becomes visible only when a commit marker is written after
every table is complete, so a reader never sees a half-written snapshot and a
failed run leaves the previous one in place.  Superseded versions are left on
disk for the storage's own retention policy; this library never deletes data it
did not create in the same run.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.runtime import run_id

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

COMMIT_MARKER = "_committed"

# On read, only an unquoted empty field is NULL; a quoted empty field ("") is the
# empty string.  The reader's own null marker is set to a value no field holds.
_READ_NULL_MARKER = "\u0000"


def export_csv(df: DataFrame, path: str, sep: str = ",", single_file: bool = False) -> str:
    """Write ``df`` as a CSV folder with a header line; returns ``path``.

    ``single_file`` writes one part file, for small results whose row order
    matters; leave it off for large tables so every task writes its own part.
    The target folder must not exist yet.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**_CSV_OPTIONS).option("sep", sep).csv(path)
    return path


def read_result_csv(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", multiline: bool = True
) -> DataFrame:
    """Read a delimited file with header and declared column types, never inferred.

    ``multiline`` allows quoted values with line breaks; it makes each file one
    split, so turn it off for very large files known to have none.
    """
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("sep", sep)
        .option("multiLine", "true" if multiline else "false")
        .option("mode", "FAILFAST")
        .option("nullValue", _READ_NULL_MARKER)
        .csv(path)
    )


class SnapshotWriter:
    """A snapshot under ``root`` that is written table by table and shown when complete.

    Each stored table can be read at once, so tables derived from it need not compute it again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.version = spark, run_id()
        self._base = f"{root.rstrip('/')}/{self.version}"
        self._tables: list[str] = []

    def store(self, name: str, df: DataFrame, partition_by: Iterable[str] = ()) -> DataFrame:
        """Write a table under its name, partitioned by some columns, and return it as stored."""
        columns = list(partition_by)
        writer = (df.hint("rebalance", *map(F.col, columns)) if columns else df).write.mode("errorifexists")
        if columns:
            writer = writer.partitionBy(*columns)
        writer.parquet(f"{self._base}/{name}")
        self._tables.append(name)
        return self.spark.read.schema(df.schema).parquet(f"{self._base}/{name}").select(*df.columns)

    def commit(self) -> str:
        """Let readers see all stored tables instead of those before; returns the version's name."""
        schema = T.StructType(
            [T.StructField("version", T.StringType()), T.StructField("tables", T.ArrayType(T.StringType()))]
        )
        marker = self.spark.createDataFrame([(self.version, sorted(self._tables))], schema)
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{self._base}/{COMMIT_MARKER}")
        return self.version


def write_snapshot(tables: Mapping[str, DataFrame], root: str) -> str:
    """Store a full copy of each table under ``root``, replacing the visible snapshot.

    Returns the new version name.  Tables are written as Parquet, each under its own name.
    """
    if not tables:
        raise ValueError("a snapshot needs at least one table")
    writer = SnapshotWriter(next(iter(tables.values())).sparkSession, root)
    for name, df in tables.items():
        writer.store(name, df)
    return writer.commit()


def latest_snapshot_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed snapshot version under ``root``, or None."""
    try:
        markers = spark.read.parquet(f"{root.rstrip('/')}/*/{COMMIT_MARKER}")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    row = markers.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def read_snapshot(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """Read one table of a committed snapshot under ``root``, the newest unless ``version`` is given."""
    version = version or latest_snapshot_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    path = f"{root.rstrip('/')}/{version}/{name}"
    return spark.read.parquet(path)


def snapshot_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All tables of the newest committed snapshot under ``root`` by name."""
    version = latest_snapshot_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    base = f"{root.rstrip('/')}/{version}"
    names = spark.read.parquet(f"{base}/{COMMIT_MARKER}").first()["tables"]
    return {name: spark.read.parquet(f"{base}/{name}") for name in names}
