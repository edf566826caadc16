"""Select files with joins and read them without collecting their names to the driver."""

import math
from collections.abc import Iterator
from functools import cached_property
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.operators.bloom import BloomFilter
from barvault.session import bind_to_session, create_isolated_session
from barvault.sources import files

FILTER_BYTES = 128 << 10
# List up to this many folders (about five years of daily partitions) by name. Above this limit,
# list their root recursively.
MAX_FOLDERS = 2000
# File names are joined on 8-byte hashes, so broadcasting this many takes about 200 MB.
MAX_BROADCAST_FILES = 4_000_000
# A listing reads no file contents, so a task can handle files of any size.
_ONE_TASK_PER_CORE = {"spark.sql.files.maxPartitionBytes": 1 << 60}


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files under `folder` recursively, without opening them.

    The result has the columns `path`, `length`, `modificationTime` and `_metadata`.
    """
    reader = create_isolated_session(spark, _ONE_TASK_PER_CORE).read.format(
        "binaryFile"
    )
    return bind_to_session(reader.load(folder, recursiveFileLookup=True), spark).drop(
        "content"
    )


class FileSet:
    """The set of files named in the `file` column of a materialized DataFrame.

    `name` is the expression that derives the same file name from a scan's `_metadata`.

    Spark applies file name filters when planning a scan and never opens the pruned files. Using a
    Bloom filter keeps the plan size constant regardless of the number of files. Spark also
    evaluates the filter on every row, so it is skipped when a scan contains no other files.
    """

    def __init__(self, files_df: DataFrame, name: Column):
        self.names = files_df.select("file")
        self._name = name
        by_folder = self.names.rollup(
            F.regexp_extract("file", "^([^/]*)/", 1).alias("folder")
        )
        counts_df = by_folder.agg(F.count_distinct("file")).orderBy(
            F.asc_nulls_first("folder")
        )
        # Take the grand total plus MAX_FOLDERS + 1 folders, enough to detect exceeding the limit.
        file_counts = dict(counts_df.take(MAX_FOLDERS + 2))
        self._n_files = file_counts.pop(None, 0)
        self._folders = [unquote(folder) for folder in file_counts]

    def __bool__(self) -> bool:
        return self._n_files > 0

    def folders_in(self, root: str) -> list[str]:
        """Return the paths or globs that cover these files, whose names are relative to `root`."""
        if len(self._folders) > MAX_FOLDERS or "" in self._folders:
            return [root]
        return files.build_child_globs(
            self.names.sparkSession, root, self._folders
        ) or [root]

    def narrow(self, scan_df: DataFrame) -> DataFrame:
        """Prune a scan to these files, plus any Bloom filter false positives.

        The scan must include every file in the set.
        """
        return scan_df if self._fills(scan_df) else scan_df.filter(self._may_be_chosen)

    def read(self, scan_df: DataFrame) -> DataFrame:
        """Filter a scan with `rows_of`, skipping the filter if it contains no other files.

        The scan must include every file in the set.
        """
        return scan_df if self._fills(scan_df) else self.rows_of(scan_df)

    def rows_of(self, scan_df: DataFrame) -> DataFrame:
        """Filter a scan to exactly these files. Shuffles only above `MAX_BROADCAST_FILES`."""
        file_hashes_df = self.names.select(F.xxhash64("file").alias("_file"))
        if self._n_files <= MAX_BROADCAST_FILES:
            file_hashes_df = F.broadcast(file_hashes_df)
        candidates_df = scan_df.filter(self._may_be_chosen).withColumn(
            "_file", F.xxhash64(self._name)
        )
        return candidates_df.join(file_hashes_df, "_file", "semi").drop("_file")

    @cached_property
    def _may_be_chosen(self) -> Column:
        return BloomFilter(self.names, F.col("file"), FILTER_BYTES).may_hold(self._name)

    def _fills(self, scan_df: DataFrame) -> bool:
        return files.count_input_files(scan_df) == self._n_files


def iter_path_batches(files_df: DataFrame, size: int) -> Iterator[tuple[str, ...]]:
    """Iterate over the `path` values of a materialized DataFrame in batches of at most `size`.

    Intended for readers that need an explicit list of paths.
    """
    paths_df = files_df.select("path").repartition(
        max(math.ceil(files_df.count() / size), 1)
    )
    return batched((row.path for row in paths_df.toLocalIterator()), size)
