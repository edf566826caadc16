"""File operations on any Spark-accessible file system, using the Hadoop FileSystem API."""

import re
import secrets
import uuid
from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

_MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
# Readers treat files and folders whose names start with one of these characters as hidden.
_HIDING_MARKS = "_."


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_small_file(spark: SparkSession, path: str, max_bytes: int) -> bool:
    """Check whether `path` is a single file of at most `max_bytes`. The path must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.isFile() and status.getLen() <= max_bytes


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern without fetching them from the JVM."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Check whether any path matches a glob pattern."""
    return count_matches(spark, pattern) > 0


def build_child_globs(
    spark: SparkSession, parent: str, names: Iterable[str]
) -> list[str]:
    """Return a list with one glob for `names` under `parent`, or an empty list if none exist."""
    pattern = _build_literal_glob(parent, names)
    return [pattern] if any_match(spark, pattern) else []


def build_batched_globs(
    spark: SparkSession, parent: str, prefix: str, size: int
) -> list[str]:
    """Build glob patterns that together cover each non-hidden entry of `parent` exactly once.

    Folders whose names start with the literal `prefix` are sorted and split into batches of at
    most `size`. If there are several batches, a final pattern matches any remaining entries
    without fetching their names.
    """
    if count_matches(spark, f"{parent}/{prefix}*") <= size:
        return [parent] if exists(spark, parent) else []
    names = [path.rpartition("/")[2] for path in matching(spark, f"{parent}/{prefix}*")]
    batch_globs = [_build_literal_glob(parent, batch) for batch in batched(names, size)]
    # Any other name either differs from the prefix at some position or is a truncation of it.
    mismatch_patterns = [
        f"{prefix[:n]}{{,[!{prefix[n]}]*}}" for n in range(1, len(prefix))
    ]
    remainder_glob = _build_alternation_glob(
        parent, [f"[!{prefix[0]}{_HIDING_MARKS}]*", *mismatch_patterns]
    )
    return (
        [*batch_globs, remainder_glob]
        if any_match(spark, remainder_glob)
        else batch_globs
    )


def count_input_files(scan_df: DataFrame) -> int:
    """Count the input files of a scan without fetching their names from the JVM."""
    return len(scan_df._jdf.inputFiles())


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, for clients unaware of Spark's default file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def literally(path: str) -> str:
    """Escape glob metacharacters so that `path` matches only itself."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def append(writer: DataFrameWriter, path: str) -> None:
    """Append Parquet files to a folder and write a `_SUCCESS` marker.

    A killed application leaves uncommitted files behind, which Hadoop would commit along with the
    next write that has the same attempt ID. Each write therefore uses a random attempt ID.
    """
    options = {
        "mapreduce.job.application.attempt.id": secrets.randbits(31),
        **_MARK_SUCCESS,
    }
    writer.options(**options).mode("append").parquet(path)


def write_new_parquet(writer: DataFrameWriter, path: str) -> None:
    """Write Parquet files and a `_SUCCESS` marker to a new folder. Fail if it already exists."""
    writer.options(**_MARK_SUCCESS).mode("error").parquet(path)


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted folders that match a glob pattern and contain a `_SUCCESS` marker."""
    return [
        path.removesuffix("/_SUCCESS")
        for path in matching(spark, f"{pattern}/_SUCCESS")
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parents, unless the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


class OwnedFolder:
    """A new folder created by this instance, which can therefore safely delete it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _resolve_hadoop_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)

    def remove(self, child: str | None = None) -> None:
        """Recursively delete the folder, or only its entry `child` if given."""
        hadoop_path = self._location.suffix(f"/{child}") if child else self._location
        self._system.delete(hadoop_path, True)
        self._system.cancelDeleteOnExit(hadoop_path)


class TemporaryFolder(OwnedFolder):
    """A uniquely named folder under `parent`, deleted when Spark exits unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._system.deleteOnExit(self._location)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that Spark knows is empty, so joins with it are optimized away."""
    return spark.sql(
        f"SELECT fields.* FROM (SELECT NULL::STRUCT<{schema}> AS fields) WHERE false"
    )


def create_string_df(
    spark: SparkSession, column_name: str, values: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame from a small number of strings, such as CLI arguments."""
    array_col = F.lit([str(value) for value in values]).cast("array<string>")
    return spark.range(1, numPartitions=1).select(
        F.explode(array_col).alias(column_name)
    )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if it does not exist."""
    return read_all(spark, [path] if exists(spark, path) else [], schema)


def read_all(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet files or folders, or return an empty DataFrame if `paths` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


def _build_alternation_glob(parent: str, patterns: Iterable[str]) -> str:
    return f"{parent}/{{{','.join(patterns)}}}"


def _build_literal_glob(parent: str, names: Iterable[str]) -> str:
    return _build_alternation_glob(
        parent, [literally(name).replace(",", r"\,") for name in names]
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
