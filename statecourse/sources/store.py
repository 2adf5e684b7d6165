"""Output tables with atomic commits, whose data files are never deleted by a write.

Spark's overwrite mode deletes before it writes, so a job that fails in between loses data, and
a job cannot overwrite a table that it reads. A ``Store`` sends each write to new directories and then
records the current directories in a small commit file::

    archive/year=2024/month=7/write=w1a2b/part-00000.parquet
    archive/year=2024/month=8/write=w1a2b/part-00000.parquet      superseded
    archive/year=2024/month=8/write=w9c8d/part-00000.parquet
    archive/_commits/00000002.json

Readers never see a partial write. Read a store through this class rather than by its path, and
use only one writer at a time. ``superseded_folders`` lists what a retention job may remove.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from statecourse.sources import csv_files
from statecourse.sources.folders import Folder
from statecourse.sources.scratch import cached
from statecourse.sources.tables import empty_table

_WRITE = "write"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_TYPES = ("int", "bigint", "date")


@dataclass(frozen=True)
class Commit:
    """A snapshot of a store's metadata after a write. Version 0 means nothing has been committed yet."""

    version: int = 0
    tag: str | None = None
    file_format: str | None = None
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)


def _commit_path(version: int) -> str:
    return f"_commits/{version:08d}.json"


class Store:
    """A versioned Parquet or CSV table, optionally partitioned by integer or date columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = tuple(partition_by)
        self.file_format = file_format
        self._root = Folder(spark, self.path)
        self._known = Commit()

    def latest(self) -> Commit:
        """Return the latest commit."""
        # Versions are contiguous, so an exponential search finds the latest in few probes, even for a long history.
        version, stride = self._known.version, 1
        while stride:
            if self._root.exists(_commit_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version > self._known.version:
            self._known = Commit(
                **json.loads(self._root.read_text(_commit_path(version)))
            )
        return self._known

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.latest().version > 0

    def read(self, partitions: Iterable[Sequence] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally pruned to partitions matching the given leading partition values."""
        commit = self.latest()
        if not commit.version:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        folders = (
            commit.folders
            if partitions is None
            else self._inside(commit.folders, partitions)
        )
        return self._load(commit, folders)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Sequence] | None = None,
        tag: str | None = None,
        rebalance: bool = True,
    ) -> None:
        """Atomically overwrite the whole table, or only the given partitions, with ``df``.

        A listed partition with no rows in ``df`` becomes empty. ``tag`` is stored with the commit so that
        a rerun can identify the last write. Disable ``rebalance`` to avoid a shuffle when all rows belong
        to one partition.
        """
        base_commit = self.latest()
        new_folders = self._write_folders(df, rebalance)
        retained_folders = set()
        if partitions is not None:
            partitions = list(partitions)
            if len(self._inside(new_folders, partitions)) < len(new_folders):
                raise ValueError("some rows lie outside the partitions to replace")
            retained_folders = set(base_commit.folders) - set(
                self._inside(base_commit.folders, partitions)
            )
        self._commit(base_commit, df.schema, retained_folders.union(new_folders), tag)

    def append(
        self, df: DataFrame, tag: str | None = None, rebalance: bool = True
    ) -> None:
        """Append rows atomically."""
        base_commit = self.latest()
        self._commit(
            base_commit,
            df.schema,
            [*base_commit.folders, *self._write_folders(df, rebalance)],
            tag,
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        tag: str | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``changes_df`` with ``merge_fn(existing rows, changes_df)``.

        No other partition is read or written. A store with no commits is treated as an empty table
        with the schema of ``changes_df``.
        """
        if not self.exists():
            self.replace(
                merge_fn(empty_table(self.spark, changes_df.schema), changes_df),
                tag=tag,
            )
            return
        with cached(changes_df):
            affected_partitions = self.partitions_of(changes_df)
            if affected_partitions:
                self.replace(
                    merge_fn(self.read(affected_partitions), changes_df),
                    affected_partitions,
                    tag,
                )

    def compact(
        self,
        max_folders: int = 1,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> bool:
        """Compact partitions with more than ``max_folders`` write directories, and return whether there were any."""
        base_commit = self.latest()
        folder_counts = Counter(map(dirname, base_commit.folders))
        folders_to_compact = [
            folder
            for folder in base_commit.folders
            if folder_counts[dirname(folder)] > max_folders
        ]
        if folders_to_compact:
            compacted_df = transform(self._load(base_commit, folders_to_compact))
            folders = (
                set(base_commit.folders)
                .difference(folders_to_compact)
                .union(self._write_folders(compacted_df))
            )
            self._commit(base_commit, compacted_df.schema, folders, base_commit.tag)
        return bool(folders_to_compact)

    def partitions_of(self, df: DataFrame) -> list[tuple]:
        """Return the distinct partition values in ``df``."""
        return [
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        ]

    def current_folders(self) -> list[str]:
        """List the latest snapshot's directories of plain Parquet or CSV files, for external tools to read."""
        return [f"{self.path}/{folder}" for folder in self.latest().folders]

    def superseded_folders(self) -> list[str]:
        """List directories of replaced or uncommitted writes. They can be deleted once no job is using the store."""
        active_folders = set(self.latest().folders)
        return [
            f"{self.path}/{folder}"
            for folder in self._folders_of("*")
            if folder not in active_folders
        ]

    def _load(self, commit: Commit, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not folders:
            return empty_table(self.spark, schema)
        options = csv_files.READ_OPTIONS if commit.file_format == "csv" else {}
        reader = self.spark.read.format(commit.file_format).options(
            basePath=self.path, **options
        )
        return (
            reader.schema(schema)
            .load([f"{self.path}/{folder}" for folder in folders])
            .to(schema)
        )

    def _commit(
        self,
        base_commit: Commit,
        schema: StructType,
        folders: Iterable[str],
        tag: str | None,
    ) -> None:
        schema_json = schema.toNullable().jsonValue()
        commit = Commit(
            base_commit.version + 1, tag, self.file_format, schema_json, sorted(folders)
        )
        self._root.create_text(_commit_path(commit.version), json.dumps(asdict(commit)))
        self._known = commit

    def _write_folders(self, df: DataFrame, rebalance: bool = True) -> list[str]:
        write_id = f"w{uuid.uuid4().hex}"
        options = csv_files.WRITE_OPTIONS if self.file_format == "csv" else {}
        if not self.partition_by:
            df.write.save(
                f"{self.path}/{_WRITE}={write_id}", self.file_format, **options
            )
            return [f"{_WRITE}={write_id}"]
        dtypes = dict(df.dtypes)
        if any(
            dtypes.get(column) not in _PARTITION_TYPES for column in self.partition_by
        ):
            raise TypeError(
                f"partition columns {self.partition_by} must be integers or dates"
            )
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        rebalanced_df = df.hint("rebalance", *self.partition_by) if rebalance else df
        output_df = rebalanced_df.withColumn(_WRITE, lit(write_id))
        output_df.write.save(
            self.path,
            self.file_format,
            "append",
            [*self.partition_by, _WRITE],
            **options,
        )
        return self._folders_of(write_id)

    def _folders_of(self, write_id: str) -> list[str]:
        partition_globs = [f"{column}=*" for column in self.partition_by]
        return self._root.glob("/".join([*partition_globs, f"{_WRITE}={write_id}"]))

    def _inside(self, folders: list[str], partitions: Iterable[Sequence]) -> list[str]:
        prefixes = tuple(
            "".join(
                f"{column}={_NULL_PARTITION if value is None else value}/"
                for column, value in zip(
                    self.partition_by[: len(values)], values, strict=True
                )
            )
            for values in partitions
        )
        return [folder for folder in folders if folder.startswith(prefixes)]


def save_table(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite an unpartitioned store with ``df`` and return the data read back from it."""
    store = Store(df.sparkSession, path, file_format=file_format)
    store.replace(df)
    return store.read()
