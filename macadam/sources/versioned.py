"""A versioned Parquet table that stays readable during overwrites and updates.

Each commit writes new data files, then publishes a manifest of current files with one rename::

    data/change=<id>/dep=01/part-....parquet
    versions/0000000001.json

A job that stops before the rename leaves the table unchanged. Concurrent writers are unsupported.
Files written by other runs are never deleted: ``unused_files`` lists those that a retention job
can remove.
"""

import json
import time
from collections import defaultdict, deque
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.types import StructType

from macadam.functions.text import decode_uri
from macadam.sources.storage import Location

Files = dict[str, int]
"""File sizes in bytes, keyed by path relative to ``data``."""

PartitionValues = Collection[str | int | date | None]

# Limits how much data a single-row update has to rewrite.
ROWS_PER_FILE = 8_000_000
SMALL_FILE_BYTES = 8 * 1024 * 1024

URI = "_uri"
POSITION = "_position"

# The partition value that Spark writes for nulls and empty strings.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """A manifest of the table's data files and the last committed micro-batch ID."""

    number: int = 0
    files: Files = field(default_factory=dict)
    batch_id: int = -1


def partition_of(file: str) -> str:
    """Return a file's partition path, such as ``an=2024/mois=1``."""
    return "/".join(file.split("/")[1:-1])


class VersionedTable:
    """A table at ``path``, with one directory level for each column in ``partition_by``.

    With ``cluster_by``, files are range-partitioned and sorted by those columns. Otherwise, with
    ``few_partitions``, each task writes its rows directly, without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *partition_by: str,
        cluster_by: Sequence[str] = (),
        few_partitions: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.cluster_by = cluster_by
        self.few_partitions = few_partitions
        self._folder = Location(spark, path)
        self._newest = 0
        self._written: set[str] = set()
        self._superseded: deque[tuple[float, str]] = deque()

    @property
    def stream_checkpoint(self) -> str:
        return f"{self._folder.path}/stream"

    def current(self) -> Version:
        """Return the latest version. Fails if the table directory contains unrelated entries."""
        if (
            not self._newest
            or not (self._folder / _version_file_name(self._newest)).exists()
        ):
            if unexpected := set(self._folder.names()) - {"data", "versions", "stream"}:
                raise FileExistsError(
                    f"{self.path} is not an earlier output: {min(unexpected)}"
                )
            numbers = (
                name.removesuffix(".json")
                for name in (self._folder / "versions").names()
            )
            self._newest = max(map(int, filter(str.isdigit, numbers)), default=0)
        while (self._folder / _version_file_name(self._newest + 1)).exists():
            self._newest += 1
        if self._newest == 0:
            return Version()
        return Version(
            **json.loads((self._folder / _version_file_name(self._newest)).read_text())
        )

    def check_published(self) -> None:
        """Fail if no version exists, so that a mistyped path is not read as an empty table."""
        if self.current().number == 0:
            raise FileNotFoundError(f"there is no table at {self.path}")

    def files(self, partitions: PartitionValues | None = None) -> list[str]:
        """List the current files, optionally filtered by values of the first partition column."""
        files = list(self.current().files)
        if partitions is None:
            return files
        values = {
            _NULL_PARTITION if value in (None, "") else str(value)
            for value in partitions
        }
        return [
            file
            for file in files
            if unquote(file.split("/")[1].partition("=")[2]) in values
        ]

    def read(self, partitions: PartitionValues | None = None) -> DataFrame:
        """Read a snapshot of the given partitions or the whole table, isolated from later writes."""
        return self.read_files(self.files(partitions))

    def read_files(
        self,
        files: Collection[str],
        file_column: str | None = None,
        located: bool = False,
    ) -> DataFrame:
        """Read files with the table schema, optionally adding the source file as ``file_column``.

        If ``located`` is set, also add each row's file ``URI`` and zero-based ``POSITION`` in it.
        """
        data_dir = f"{self._folder.path}/data"
        if files:
            reader = self.spark.read.schema(self.schema).option("basePath", data_dir)
            df = reader.parquet(*(f"{data_dir}/{file}" for file in files))
            uri = col("_metadata.file_path")
            position = col("_metadata.row_index")
        else:
            null_cols = {f.name: lit(None).cast(f.dataType) for f in self.schema}
            df = self.spark.range(0).withColumns(null_cols)
            uri = lit("")
            position = lit(0)
        file_cols = [self.file_at(uri).alias(file_column)] if file_column else []
        location_cols = [uri.alias(URI), position.alias(POSITION)] if located else []
        return df.select(*self.schema.names, *file_cols, *location_cols)

    def file_at(self, uri: Column) -> Column:
        """Convert a file URI to the relative path format returned by ``files``."""
        return substring_index(decode_uri(uri), "/", -len(self.partition_by) - 2)

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition for writing, to limit small files and split skewed partitions across tasks."""
        if self.cluster_by:
            return rows.repartitionByRange(*self.partition_by, *self.cluster_by)
        return (
            rows if self.few_partitions else rows.hint("rebalance", *self.partition_by)
        )

    def stage(self, rows: DataFrame, arranged: bool = False) -> Files:
        """Write rows to new data files that are not visible to readers until published."""
        rows = (rows if arranged else self.arrange(rows)).to(self.schema)
        if self.cluster_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.cluster_by)
        change_dir = f"change=c{self.current().number + 1}-{uuid4().hex}"
        writer = rows.write.option("maxRecordsPerFile", ROWS_PER_FILE)
        writer.parquet(
            f"{self._folder.path}/data/{change_dir}",
            partitionBy=list(self.partition_by),
        )
        files = self._files_of(change_dir)
        self._written.update(f"data/{file}" for file in files)
        return files

    def publish(
        self, added: Files, removed: Iterable[str], batch_id: int | None = None
    ) -> None:
        """Atomically commit a version that adds the staged files and drops the ``removed`` ones."""
        base, removed = self.current(), set(removed)
        files = {
            file: size for file, size in base.files.items() if file not in removed
        } | added
        version = Version(
            base.number + 1, files, base.batch_id if batch_id is None else batch_id
        )
        temp_manifest = self._folder / f"versions/draft-{uuid4().hex}"
        temp_manifest.write_text(json.dumps(asdict(version)))
        temp_manifest.move_to(self._folder / _version_file_name(version.number))

        superseded = self._written & {
            _version_file_name(base.number),
            *(f"data/{file}" for file in removed),
        }
        self._superseded.extend((time.monotonic(), name) for name in superseded)
        self._written = self._written - superseded | {
            _version_file_name(version.number)
        }

    def replace(
        self,
        rows: DataFrame,
        partitions: PartitionValues | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically overwrite the given partitions, or the whole table, with ``rows``.

        Rows that belong to other partitions are appended without rewriting those partitions.
        """
        self.publish(self.stage(rows), self.files(partitions), batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self.publish(self.stage(rows), [], batch_id)

    def compact(self, max_small_files: int = 8) -> None:
        """Compact small files in partitions that have too many. Large files are not rewritten."""
        small_files = defaultdict(list)
        for file, size in self.current().files.items():
            if size < SMALL_FILE_BYTES:
                small_files[partition_of(file)].append(file)
        files = [
            file
            for group in small_files.values()
            if len(group) > max_small_files
            for file in group
        ]
        if files:
            df = self.read_files(files).withColumn("_together", lit(0))
            df = df.hint("rebalance", "_together", *self.partition_by)
            self.publish(self.stage(df, arranged=True), files)

    def remove_superseded(self, grace_seconds: float) -> None:
        """Delete files that this instance wrote and superseded at least ``grace_seconds`` ago."""
        while (
            self._superseded
            and self._superseded[0][0] + grace_seconds <= time.monotonic()
        ):
            (self._folder / self._superseded.popleft()[1]).remove()

    def unused_files(self) -> list[str]:
        """List unreferenced data files left by earlier versions and interrupted jobs.

        Call only while no writer is running.
        """
        data_dir = self._folder / "data"
        live_files = self.current().files
        return [
            f"{data_dir.path}/{file}"
            for file in self._files_of("*")
            if file not in live_files
        ]

    def _files_of(self, change_dir: str) -> Files:
        segments = [change_dir, *(f"{name}=*" for name in self.partition_by), "part-*"]
        return (self._folder / "data").sizes("/".join(segments))


def _version_file_name(number: int) -> str:
    return f"versions/{number:010d}.json"
