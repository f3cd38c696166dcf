"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before writing the new ones, so a failed job loses both. Here each write
goes to a new directory under ``data/`` and becomes visible once a numbered manifest under ``commits/`` references it.
Readers use the highest version. Writes never delete files, so running queries and old versions remain valid.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from itertools import chain
from math import ceil
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit, xxhash64
from pyspark.sql.types import StructType

from spendsieve.errors import ConcurrentCommit
from spendsieve.runtime import create_local_dataframe
from spendsieve.sources.files import HadoopFileSystem, escape_glob

CommitMetadata = dict[str, Any]
PartitionFolders = dict[str, list[str]]

TARGET_FILE_BYTES = 256 * 1024 * 1024

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Snapshot:
    """One table version: its data directories by partition, its schema, and the writer's commit metadata (``note``)."""

    version: int = 0
    folders: PartitionFolders = field(default_factory=dict)
    schema: dict | None = None
    note: CommitMetadata = field(default_factory=dict)

    def followed_by(self, staged: "Snapshot", keep: Collection[str] = ()) -> "Snapshot":
        """Return the next snapshot, combining the staged data with this snapshot's ``keep`` partitions."""
        folders = {partition: list(self.folders[partition]) for partition in keep}
        for partition, new_folders in staged.folders.items():
            folders.setdefault(partition, []).extend(new_folders)
        schema = _merge_schemas(staged.schema, self.schema) if keep else staged.schema
        return Snapshot(self.version + 1, folders, schema, staged.note)


def _merge_schemas(schema: dict, old_schema: dict) -> dict:
    """Extend ``schema`` with the columns found only in ``old_schema``. Columns missing from a file are read as null."""
    names = {column["name"] for column in schema["fields"]}
    return schema | {
        "fields": schema["fields"]
        + [column for column in old_schema["fields"] if column["name"] not in names]
    }


class SnapshotTable:
    """A versioned table at ``root`` that supports a single writer and concurrent readers.

    ``partition_by`` is a SQL expression that yields simple values, such as a month. Partitions can be read and replaced
    individually, and are sorted by ``sort_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._partition_by = partition_by
        self._sort_by = sort_by
        self._files = HadoopFileSystem(spark)

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so commits need not be listed."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot for ``version`` (default: latest). Version 0 means the table does not exist yet."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Snapshot()
        with self._files.lines(self._commit_path(version)) as lines:
            return Snapshot(**json.loads(next(lines)))

    def read(
        self,
        snapshot: Snapshot | None = None,
        partitions: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        """Read a snapshot (default: latest), scanning only partitions that match the ``partitions`` predicate."""
        snapshot = snapshot or self.snapshot()
        if snapshot.schema is None:
            raise FileNotFoundError(f"no table at {self.root}")
        paths = [
            escape_glob(f"{self.root}/{folder}")
            for partition, folders in snapshot.folders.items()
            if partitions is None or partitions(partition)
            for folder in folders
        ]
        schema = StructType.fromJson(snapshot.schema).toNullable()
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )

    def create(self, schema: StructType | str) -> Snapshot:
        """Create an empty table if it does not exist."""
        latest = self.snapshot()
        return latest if latest.version else self.reset(schema)

    def reset(self, schema: StructType | str) -> Snapshot:
        """Truncate the table by committing an empty snapshot with the given schema."""
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return self.commit(Snapshot(schema=struct.jsonValue()))

    def stage(self, df: DataFrame, note: CommitMetadata | None = None) -> Snapshot:
        """Write data files that stay invisible to readers until committed.

        Rows are rebalanced by partition first; otherwise every task would write a small file to every partition.
        """
        return self._write(
            (
                self._keyed(df).hint("rebalance", _PARTITION_COLUMN)
                if self._partition_by
                else df
            ),
            note,
        )

    def _keyed(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(_PARTITION_COLUMN, expr(self._partition_by))
            if self._partition_by
            else df
        )

    def _write(self, df: DataFrame, note: CommitMetadata | None) -> Snapshot:
        folder = f"data/{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        self._files.claim_folder(path)
        if self._partition_by is None:
            df.write.parquet(path, "append")
            folders = {"": [folder]}
        else:
            df.sortWithinPartitions(_PARTITION_COLUMN, *self._sort_by).write.parquet(
                path, "append", _PARTITION_COLUMN
            )
            partitions = (
                child.rpartition("=")[2] for child in self._files.children(path)
            )
            folders = {
                partition: [f"{folder}/{_PARTITION_COLUMN}={partition}"]
                for partition in partitions
            }
        return Snapshot(
            folders=folders,
            schema=df.drop(_PARTITION_COLUMN).schema.jsonValue(),
            note=note or {},
        )

    def commit(
        self, staged: Snapshot, base: Snapshot | None = None, keep: Collection[str] = ()
    ) -> Snapshot:
        """Commit the staged data as the version after ``base``, retaining the ``keep`` partitions of ``base``."""
        next_snapshot = (base or self.snapshot()).followed_by(staged, keep)
        if not self._files.publish(
            self._commit_path(next_snapshot.version), json.dumps(asdict(next_snapshot))
        ):
            raise ConcurrentCommit(
                f"another writer has made version {next_snapshot.version} of {self.root}"
            )
        return next_snapshot

    def replace(self, df: DataFrame, note: CommitMetadata | None = None) -> Snapshot:
        """Overwrite all rows."""
        return self.commit(self.stage(df, note))

    def append(self, df: DataFrame, note: CommitMetadata | None = None) -> Snapshot:
        """Append rows without rewriting existing files."""
        staged = self.stage(df, note)
        base = self.snapshot()
        return self.commit(staged, base, keep=base.folders)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        base: Snapshot,
        note: CommitMetadata | None = None,
    ) -> Snapshot:
        """Overwrite the given partitions of ``base`` with ``df``. Other partitions keep their files."""
        retained_partitions = [
            partition for partition in base.folders if partition not in partitions
        ]
        return self.commit(self.stage(df, note), base, keep=retained_partitions)

    def file_count(self, snapshot: Snapshot | None = None) -> int:
        """Return the number of data files in a snapshot (default: latest)."""
        return len(self.read(snapshot).inputFiles())

    def _dealt_by_file(
        self, base: Snapshot, sizes: dict[str, int], file_bytes: int
    ) -> Iterator[DataFrame]:
        """Yield DataFrames covering all rows, repartitioned to about one output file per task to bound the sort size.

        A partition that fits in one file gets its own task. Larger ones are range-partitioned by the table's sort order.
        """
        small_partitions = [
            partition
            for partition, size in sizes.items()
            if self._partition_by and size <= file_bytes
        ]
        if small_partitions:
            partition_id = (
                array_position(
                    lit(small_partitions), col(_PARTITION_COLUMN).cast("string")
                ).cast("int")
                - 1
            )
            yield self._keyed(
                self.read(base, lambda name: name in small_partitions)
            ).repartitionById(len(small_partitions), partition_id)
        if large_partitions := sizes.keys() - small_partitions:
            df = self._keyed(self.read(base, lambda name: name in large_partitions))
            num_files = ceil(
                sum(sizes[partition] for partition in large_partitions) / file_bytes
            )
            sort_columns = (
                [_PARTITION_COLUMN, *self._sort_by] if self._partition_by else []
            )
            yield df.repartitionByRange(num_files, *sort_columns, xxhash64(*df.columns))

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> Snapshot:
        """Compact small files left by appends into files of about ``file_bytes``, if that reduces the file count.

        Rows and commit metadata are preserved, so streams keep their progress. An interrupted run commits nothing.
        """
        base = self.snapshot()
        sizes = {
            partition: sum(
                self._files.size(f"{self.root}/{folder}") for folder in folders
            )
            for partition, folders in base.folders.items()
        }
        base_file_count = self.file_count(base)
        if base_file_count <= max(ceil(sum(sizes.values()) / file_bytes), len(sizes)):
            return base
        staged = self._write(
            reduce(DataFrame.union, self._dealt_by_file(base, sizes, file_bytes)),
            base.note,
        )
        return (
            self.commit(staged, base)
            if self.file_count(staged) < base_file_count
            else base
        )

    def unused_folders(self, versions_kept: int = 1) -> list[str]:
        """List data directories that no retained version references. Expire them only while no job is writing."""
        latest = self._latest_version()
        data_dir = f"{self.root}/data"
        retained = (
            self.snapshot(version)
            for version in range(max(latest - versions_kept, 0) + 1, latest + 1)
        )
        referenced = {
            folder.split("/")[1]
            for snapshot in retained
            for folder in chain(*snapshot.folders.values())
        }
        existing_paths = (
            self._files.children(data_dir) if self._files.exists(data_dir) else []
        )
        return [
            path for path in existing_paths if path.rpartition("/")[2] not in referenced
        ]

    def remove_own_unused(self, versions_kept: int = 1) -> list[str]:
        """Delete the ``unused_folders`` written by this instance and return those that remain."""
        return [
            path
            for path in self.unused_folders(versions_kept)
            if not self._files.release_folder(path)
        ]
