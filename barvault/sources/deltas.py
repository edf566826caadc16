"""A merge-on-read Parquet table in which each update is appended as a delta."""

import re
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from barvault.sources import files

_PARTITION_PATH_PATTERN = re.compile(
    r"(?P<commit>.*/(?P<kind>merge|fold)-(?P<number>\d+))/part=(?P<part>-?\d+)"
)


class DeltaFolder:
    """Deltas partitioned by the integer expression `part`, which readers merge with `resolve`.

    Each update is committed atomically as a numbered folder. A partition that reaches `MAX_PIECES`
    deltas is compacted into one (a `fold` commit), so reads do not degrade over time and inactive
    partitions are never rewritten. Deltas superseded by a compaction are retained until the next
    update, for in-flight readers. Those written by this instance are then deleted; `superseded`
    lists any left by earlier runs.
    """

    MAX_PIECES = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        part: Column,
        resolve: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.part = part
        self.resolve = resolve
        self._written: dict[str, files.OwnedFolder] = {}

    def append(self, df: DataFrame) -> None:
        """Commit `df` as a delta. Existing rows are read only if a partition needs compaction."""
        self._retire()
        self._commit("merge", df)
        active_paths = _get_active_paths(self._pieces())
        parts_to_compact = {
            part
            for part, paths in active_paths.items()
            if len(paths) >= self.MAX_PIECES
        }
        if parts_to_compact:
            self._commit("fold", self.resolve(self.read(parts_to_compact.__contains__)))

    def read(
        self, partition_filter: Callable[[int], bool] = lambda part: True
    ) -> DataFrame:
        """Read unmerged rows, opening only the partitions that match `partition_filter`."""
        active_paths = _get_active_paths(self._pieces())
        paths = [
            path
            for part, paths in active_paths.items()
            if partition_filter(part)
            for path in paths
        ]
        return files.read_all(self.spark, paths, self.schema)

    def superseded(self) -> list[str]:
        """List the partition folders that compaction has superseded."""
        return _get_superseded_paths(self._pieces())

    def _commit(self, commit_type: str, df: DataFrame) -> None:
        attempt_paths = files.matching(self.spark, f"{self.path}/{{merge,fold}}-*")
        commit_name = f"{commit_type}-{max((int(x.rsplit('-', 1)[1]) for x in attempt_paths), default=0) + 1:08d}"
        folder = self._written[commit_name] = files.OwnedFolder(
            self.spark, f"{self.path}/{commit_name}"
        )
        partitioned_df = df.withColumn("part", self.part).hint("rebalance", "part")
        files.append(partitioned_df.write.partitionBy("part"), folder.path)

    def _pieces(self) -> list[re.Match]:
        committed_folders = set(
            files.list_committed_folders(self.spark, f"{self.path}/*")
        )
        matches = map(
            _PARTITION_PATH_PATTERN.fullmatch,
            files.matching(self.spark, f"{self.path}/*/part=*"),
        )
        deltas = [
            delta for delta in matches if delta and delta["commit"] in committed_folders
        ]
        return sorted(deltas, key=lambda delta: int(delta["number"]))

    def _retire(self) -> None:
        if not self._written:
            return
        deltas = self._pieces()
        active_commits = {
            path.split("/")[-2]
            for paths in _get_active_paths(deltas).values()
            for path in paths
        }
        for commit_name in self._written.keys() - active_commits:
            self._written.pop(commit_name).remove()
        for *_, commit_name, partition_folder in (
            path.split("/") for path in _get_superseded_paths(deltas)
        ):
            if commit_name in self._written:
                self._written[commit_name].remove(partition_folder)


def _get_active_paths(deltas: list[re.Match]) -> dict[int, list[str]]:
    """Map each partition to its folders from the latest compaction onward."""
    active_paths = defaultdict(list)
    for delta in deltas:
        if delta["kind"] == "fold":
            active_paths[int(delta["part"])].clear()
        active_paths[int(delta["part"])].append(delta[0])
    return active_paths


def _get_superseded_paths(deltas: list[re.Match]) -> list[str]:
    active_paths = {
        path for paths in _get_active_paths(deltas).values() for path in paths
    }
    return [delta[0] for delta in deltas if delta[0] not in active_paths]
