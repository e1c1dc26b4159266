"""A job's output directory: Parquet or CSV tables with atomic multi-table commits.

Spark's overwrite mode deletes a table before its replacement exists and cannot update two tables
atomically. Instead, every write goes to a new directory, and a small manifest, committed last by
rename, lists the directories that make up each table::

    <store>/<table>/<write id>/...      data files written by Spark
    <store>/_manifests/00000007.json    the highest version is current

Keyed tables are merge-on-read: an upsert appends rows for the changed keys only, and readers take each key's
latest write. Recent writes are compacted periodically, so an upsert's cost is roughly proportional to its size.

A job that fails midway leaves the previous tables readable. Files are never deleted;
``Store.unused_folders`` lists what a retention job may remove. Only one writer at a time is supported.
"""

import copy
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from formline.operators.sieve import apply_bloom_filter
from formline.session import run_in_parallel
from formline.sources.filesystem import FileSystem
from formline.sources.scratch import new_work_folder

# CSV follows RFC 4180 to preserve commas, quotes, line breaks and leading or trailing whitespace.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "encoding": "UTF-8",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Multiline CSV files are not splittable on read, so keep them small.
        "maxRecordsPerFile": 1_000_000,
    },
}

_PARTITION = "part"
_UNPARTITIONED = "all"
# Keyed table metadata columns: the write sequence number, and a tombstone that deletes a key's earlier rows.
_WRITE, _GONE = "_write", "_gone"
MAX_KEYED_FOLDERS = 8


class Snapshot:
    """A point-in-time view of a store's tables, isolated from later loads."""

    def __init__(self, spark: SparkSession, root_dir: str, manifest: dict):
        self._spark = spark
        self._folder = root_dir
        self._manifest = manifest

    @property
    def version(self) -> int:
        return self._manifest["version"]

    @property
    def marks(self) -> dict:
        """Metadata stored in the manifest, such as which loads have completed."""
        return self._manifest["marks"]

    def has(self, table: str) -> bool:
        return table in self._manifest["tables"]

    def folders(self, table: str, partitions: Iterable[int] | None = None) -> list[str]:
        """Return a table's data directories, optionally limited to the given partitions."""
        partition_dirs = self._layout(table)["parts"]
        selected = partition_dirs if partitions is None else map(str, partitions)
        return [
            f"{self._folder}/{table}/{name}"
            for part in selected
            for name in partition_dirs.get(part, [])
        ]

    def read(self, table: str, partitions: Iterable[int] | None = None) -> DataFrame:
        if self._layout(table).get("key"):
            return (
                self._latest_writes(table, self.folders(table))
                .filter(col(_GONE).isNull())
                .drop(_WRITE, _GONE)
            )
        return self._scan(table, self.folders(table, partitions))

    def read_around(self, table: str, keys_df: DataFrame, key: list[str]) -> DataFrame:
        """Read the rows that may match ``keys_df``, using ``apply_bloom_filter``.

        If ``key`` is a subset of the table's key, the filter is applied before resolving the latest writes.
        """
        if not set(key) <= set(self._layout(table).get("key", [])):
            return apply_bloom_filter(self.read(table), keys_df, key)
        latest = self._latest_writes(
            table, self.folders(table), lambda df: apply_bloom_filter(df, keys_df, key)
        )
        return latest.filter(col(_GONE).isNull()).drop(_WRITE, _GONE)

    def _layout(self, table: str) -> dict:
        if not self.has(table):
            raise LookupError(
                f"{self._folder} has no table {table!r}, only {sorted(self._manifest['tables'])}."
            )
        return self._manifest["tables"][table]

    def _scan(
        self, table: str, paths: list[str], *extra_fields: StructField
    ) -> DataFrame:
        layout = self._layout(table)
        reader = self._spark.read.format(layout["format"]).options(
            **FORMAT_OPTIONS[layout["format"]]
        )
        return reader.schema(
            StructType([*StructType.fromJson(layout["schema"]), *extra_fields])
        ).load(paths)

    def _latest_writes(
        self, table: str, paths: list[str], prefilter: Callable = lambda df: df
    ) -> DataFrame:
        """Return the rows of each key's latest write in ``paths``. Only the paths after the first are aggregated."""
        key = self._layout(table)["key"]
        metadata = (StructField(_WRITE, LongType()), StructField(_GONE, BooleanType()))
        df = prefilter(self._scan(table, paths, *metadata))
        if len(paths) < 2:
            return df
        latest = (
            prefilter(self._scan(table, paths[1:], *metadata))
            .groupBy(*key)
            .agg(F.max(_WRITE).alias("_latest"))
        )
        return (
            df.join(latest, key, "left")
            .filter(f"_latest IS NULL OR {_WRITE} = _latest")
            .select(*df.columns)
        )


class Load(Snapshot):
    """A transaction whose writes are committed atomically. Reads see its own uncommitted writes."""

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Overwrite the table with ``df``. ``partition_by`` is an integer SQL expression."""
        self.declare(table, df.schema, partition_by, file_format)
        self.append(table, df)

    def declare(
        self,
        table: str,
        schema: StructType,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Create or replace the table as an empty table with no data files."""
        self._manifest["tables"][table] = {
            "format": file_format,
            "schema": schema.jsonValue(),
            "partition_by": partition_by,
            "parts": {},
        }

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df``, projected to the table's columns. A missing table is created as unpartitioned Parquet."""
        if not self.has(table):
            self.declare(table, df.schema)
        self._write(table, df.select(*self._columns(table)))

    def replace_keys(
        self, table: str, key: list[str], df: DataFrame, clear: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by ``key``, replacing all rows of each matching key. Create the table on first use.

        Keys in ``clear`` that are absent from ``df`` are deleted. ``clear`` should be cheap to evaluate,
        and so should ``df`` when ``clear`` is empty or omitted.
        """
        if not self.has(table):
            self.declare(table, df.schema)
        layout = self._layout(table)
        if (
            layout.setdefault("key", key) != key
            or layout["partition_by"]
            or layout["format"] != "parquet"
        ):
            raise ValueError(f"{table} is not a Parquet table with the key {key}.")
        if (clear is None or clear.isEmpty()) and df.isEmpty():
            return
        df, layout["writes"] = (
            df.select(*self._columns(table)),
            layout.get("writes", 0) + 1,
        )
        if clear is not None and self.folders(table):
            tombstones = clear.select(*key).distinct().withColumn(_GONE, lit(True))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self._write(table, df.withColumn(_WRITE, lit(layout["writes"]).cast("long")))
        if len(self.folders(table)) > MAX_KEYED_FOLDERS:
            self._merge_newer_writes(table)

    def _merge_newer_writes(self, table: str) -> None:
        """Compact the newest directories, stopping at one larger than their total to limit write amplification."""
        paths = self.folders(table)
        sizes = [FileSystem(self._spark, path).size(path) for path in paths]
        start = len(paths) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        compacted = self._latest_writes(table, paths[start:])
        del self._layout(table)["parts"][_UNPARTITIONED][start:]
        self._write(
            table,
            (compacted if start else compacted.filter(col(_GONE).isNull())).hint(
                "rebalance"
            ),
        )

    def _columns(self, table: str) -> list[str]:
        return [field["name"] for field in self._layout(table)["schema"]["fields"]]

    def _write(self, table: str, df: DataFrame) -> None:
        layout = self._layout(table)
        write_id = f"{self.version:08d}-{uuid.uuid4().hex[:8]}"
        path = f"{self._folder}/{table}/{write_id}"
        options = {"format": layout["format"], **FORMAT_OPTIONS[layout["format"]]}
        if layout["partition_by"] is None:
            df.write.save(path, **options)
            layout["parts"].setdefault(_UNPARTITIONED, []).append(write_id)
            return
        # Rebalance to write few files for small partitions and split large ones across many tasks.
        df = df.withColumn(_PARTITION, expr(layout["partition_by"])).hint(
            "rebalance", _PARTITION
        )
        df.write.save(path, partitionBy=_PARTITION, **options)
        for child in FileSystem(self._spark, path).names(path):
            column, _, value = child.partition("=")
            if column == _PARTITION:
                layout["parts"].setdefault(value, []).append(f"{write_id}/{child}")

    def replace_partitions(
        self, table: str, df: DataFrame, partitions: Iterable[int]
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the files of other partitions unchanged."""
        for part in self._parts_holding(table, partitions):
            self._layout(table)["parts"].pop(part, None)
        self.append(table, df)


class Store:
    """A versioned collection of tables under one output directory."""

    def __init__(self, spark: SparkSession, root_dir: str):
        self.spark, self.folder = spark, str(root_dir)
        self._files = FileSystem(spark, self.folder)
        self._manifests = f"{self.folder}/_manifests"
        manifest_names = (
            name
            for name in self._files.names(self._manifests)
            if name.endswith(".json")
        )
        self._version = max(
            (int(name.removesuffix(".json")) for name in manifest_names), default=0
        )

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> "Store":
        """Create an empty store in shared scratch space, for runs that specify no output directory."""
        return cls(spark, new_work_folder(spark, prefix))

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.folder, self._current_manifest())

    def read(self, table: str, partitions: Iterable[int] | None = None) -> DataFrame:
        return self.snapshot().read(table, partitions)

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Open a transaction and commit its writes on exit, unless the block raises."""
        current = self._current_manifest()
        base_manifest = current | {"version": current["version"] + 1}
        manifest = copy.deepcopy(base_manifest)
        yield Load(self.spark, self.folder, manifest)
        if manifest != base_manifest:
            self._files.publish(
                self._manifest_file(manifest["version"]), json.dumps(manifest).encode()
            )

    def publish(self, **tables: DataFrame) -> Snapshot:
        """Overwrite the named tables in a single transaction."""
        with self.load() as load:
            run_in_parallel(
                self.spark,
                (partial(load.replace, table, df) for table, df in tables.items()),
            )
        return self.snapshot()

    def unused_folders(self) -> list[str]:
        """List directories orphaned by superseded or uncommitted writes. Call only while no job is writing."""
        orphaned_paths = []
        for table, layout in self._current_manifest()["tables"].items():
            live = {
                name.split("/")[0]
                for names in layout["parts"].values()
                for name in names
            }
            stale = set(self._files.names(f"{self.folder}/{table}")) - live
            orphaned_paths += [
                f"{self.folder}/{table}/{name}" for name in sorted(stale)
            ]
        return orphaned_paths

    def _manifest_file(self, version: int) -> str:
        return f"{self._manifests}/{version:08d}.json"

    def _current_manifest(self) -> dict:
        """Read the latest manifest, probing forward from the cached version to avoid listing the full history."""
        version = self._version
        while self._files.exists(self._manifest_file(version + 1)):
            version += 1
        self._version = version
        if not version:
            return {"version": 0, "marks": {}, "tables": {}}
        return json.loads(self._files.read(self._manifest_file(version)))
