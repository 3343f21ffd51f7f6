"""Copy-on-write table updates that rewrite only the affected files."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    isnotnull,
    isnull,
    pmod,
    struct,
    when,
    xxhash64,
)

from macadam.operators.bitmaps import bitmap_bytes, bitmap_filter
from macadam.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    lookup_join,
    key_range_filter,
    size_in_bytes,
)
from macadam.runtime import cached, settings
from macadam.sources.versioned import POSITION, URI, Files, VersionedTable

# Affected files below this size are compacted with the changes so small files do not accumulate.
STANDALONE_FILE_BYTES = 1024 * 1024

# A bitmap of this many hash values takes 16 MB at most.
_KEY_HASHES = 2**27

# An open cost above the maximum partition size stops Spark from packing files into the same task.
_ONE_FILE_PER_TASK_CONF = {"spark.sql.files.openCostInBytes": "1t"}


def get_affected_partitions(rows: DataFrame, table: VersionedTable) -> list | None:
    """Return the partition values in ``rows``, or None if ``table`` is unpartitioned.

    This collects one value per partition directory, no more than listing the table would.
    """
    if not table.partition_by:
        return None
    return [row[0] for row in rows.select(table.partition_by[0]).distinct().collect()]


def upsert(
    table: VersionedTable,
    changes: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    batch_id: int | None = None,
) -> None:
    """Upsert ``changes``, replacing all rows with a matching key and inserting new keys.

    ``changes`` must have one row per key, and the first key column must be an integer. An update
    applies only if its ``version`` exceeds the stored one (null sorts lowest), so call order does
    not matter. If the table has a ``status`` column, it is set to ``updated`` or ``inserted``.

    Only key ranges around the changes are scanned, and only files with outdated rows are
    rewritten. Rows retained from large files are not shuffled.
    """
    keys = list(keys)
    with cached(changes), ExitStack() as caches:
        source = changes.select(*keys, struct(*version).alias("offered"))
        source_bytes = size_in_bytes(source)
        file_sizes = table.current().files
        target = table.read_files(file_sizes, located=True).filter(
            key_range_filter(changes, keys[0])
        )
        target = target.select(*keys, *version, URI, POSITION)
        if source_bytes > BROADCAST_LIMIT_BYTES:
            # The join will shuffle, so first filter out rows whose key hash matches no change.
            key_hash = xxhash64(
                *(col(key).cast(table.schema[key].dataType) for key in keys)
            )
            candidates = bitmap_filter(target, source, pmod(key_hash, _KEY_HASHES))
            target = caches.enter_context(cached(candidates))
        matched = lookup_join(target, source, keys, "inner", size=source_bytes)
        is_outdated = (struct(*version) < col("offered")).alias("is_outdated")
        row_location = table.file_at(col(URI)).alias("file"), URI, POSITION
        matched = caches.enter_context(
            cached(matched.select(*keys, *row_location, is_outdated))
        )

        outdated = matched.filter("is_outdated")
        max_positions = dict(outdated.groupBy("file").agg(F.max(POSITION)).collect())
        large_files = {
            file: pos
            for file, pos in max_positions.items()
            if file_sizes[file] >= STANDALONE_FILE_BYTES
        }
        retained = table.read_files(
            [file for file in max_positions if file not in large_files]
        )
        outdated_keys = outdated.select(*keys).distinct()
        retained = lookup_join(
            retained, outdated_keys, keys, "left_anti", size=source_bytes
        )

        update_flags = matched.groupBy(*keys).agg(
            bool_and("is_outdated").alias("replaces")
        )
        status = when(isnull("replaces"), "inserted").when(col("replaces"), "updated")
        incoming = changes.join(update_flags, keys, "left").withColumn("status", status)
        incoming = incoming.filter(isnotnull("status")).select(*retained.columns)
        added_files = table.stage(retained.union(incoming)) | _stage_files_without_rows(
            table, outdated, large_files
        )
        table.publish(added_files, max_positions, batch_id)


def _stage_files_without_rows(
    table: VersionedTable, outdated: DataFrame, max_positions: Mapping[str, int]
) -> Files:
    """Stage copies of the files with the ``outdated`` rows removed.

    ``max_positions`` maps each file to its highest outdated row position. Each file is rewritten
    separately to preserve its key range. Files are batched so that each job's deletion bitmaps
    fit in a broadcast.
    """
    batches, added_files = defaultdict(list), {}
    for file, cumulative_bytes in zip(
        max_positions, accumulate(map(bitmap_bytes, max_positions.values()))
    ):
        batches[cumulative_bytes // BROADCAST_LIMIT_BYTES].append(file)
    for files in batches.values():
        rows = table.read_files(files, located=True)
        deletes = outdated.filter(col("file").isin(files))
        retained = bitmap_filter(
            rows, deletes, col(POSITION), [URI], keep_members=False
        )
        with settings(table.spark, _ONE_FILE_PER_TASK_CONF):
            added_files |= table.stage(retained, arranged=True)
    return added_files


def rename_partitions(table: VersionedTable, renames: Mapping[str, str]) -> DataFrame:
    """Rename values of the first partition column and return the updated rows.

    Only the source partitions are read. New files are appended to the destination partitions.
    """
    renamed = table.read(renames.keys()).replace(
        dict(renames), subset=[table.partition_by[0]]
    )
    if table.files(renames.keys()):
        table.replace(renamed, renames.keys())
    return renamed
