"""Repair the structure of logged conversations with minimum-cost edits.

Chat templates need an optional system turn followed by alternating user and assistant turns. Logs
have missing, duplicate, blank and mislabelled turns. The minimum-cost repair is a path through the
`edit_lattice`, found by bidirectional search.

The search uses a two-letter code per turn instead of the text, and handles one block of turns at a
time. If a conversation spans several blocks, each is searched for every pair of entry and exit
states. A second search over those few paths gives the same result as searching it all at once.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barvault.llm import edit_lattice as lattice
from barvault.llm.documents import WHITESPACE, digest, text_or_empty
from barvault.llm.workspace import workspace
from barvault.operators.joins import splittable_join
from barvault.operators.ranking import first_per_key, with_rank

TURNS_PER_BLOCK = 2048
_SORT_PREFIX_CHARS = 32
_ROWS_PER_BATCH = 4096
_SEARCH_CACHE_SIZE = 4096
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_FAULT_CODES = {
    "blank": lattice.BLANK,
    "duplicate": lattice.DUPLICATE,
    "truncated": lattice.TRUNCATED,
}
_BLOCK_KEY = ["first", "block"]
_PATH_SCHEMA = "first long, block long, entry int, outcome int"


class ConversationRepair:
    """The minimum-cost repair of each conversation in `turns` (`conv_id`, `turn`, `role`, `text`).

    A turn gets the first fault that applies: *blank* if it has no words, *duplicate* if its role and
    text appeared earlier, and *truncated* unless its last word ends in `.`, `!` or `?`. Keeping a
    turn (K) costs 0, changing its role (R) 1, deleting it (D) 2, and inserting an empty one (I) 5.
    Blank and duplicate turns must be deleted, and retaining a truncated one costs 5 more. Roles are
    identified by their first letter. Cost ties go to the lexicographically smallest edit sequence.

    Turns are ordered by number (nulls first), then by role and text prefix, so a repeated row is a
    duplicate. A null role or text is treated as empty, and long texts are not truncated. Rows with
    a null `conv_id` form one conversation. Other columns are ignored, and empty input produces
    empty results. `block_turns` bounds the work per search and does not affect the results.
    """

    def __init__(self, turns: DataFrame, block_turns: int = TURNS_PER_BLOCK):
        if block_turns < 1:
            raise ValueError("block_turns must be positive")
        self._turns = _clean_turns(turns)
        with workspace(turns.sparkSession) as scratch:
            self._ranked = _ranked(scratch.table(_extract_turn_metadata(self._turns)))
            self._conversations = scratch.result(_conversations(self._ranked))
            self._blocks = scratch.result(
                _blocks(self._ranked, self._conversations, block_turns)
            )
            search_input = self._blocks.select(*_BLOCK_KEY, "is_last", "turns")
            schema = (
                f"{_PATH_SCHEMA}, cost long, rank int, audit string, n_repaired long"
            )
            block_paths = scratch.table(
                _map_partitions(search_input, _compute_block_paths, schema)
            )
            self._chosen = scratch.result(_chosen(block_paths))

    def report(self) -> DataFrame:
        """Return one row per conversation summarizing its faults and its repair.

        Columns are `conv_id`; `gaps`, the count of missing numbers between the first and last turn;
        the `blank`, `duplicate` and `truncated` counts; `illegal`, the count of invalid role
        transitions between adjacent turns; the `cost`; and `audit`, the edit codes in order.
        """
        sum_columns = [*_FAULT_CODES, "illegal", "cost", "n_numbers"]
        sorted_blocks = F.sort_array(
            F.collect_list(F.struct("block", "audit", "opening", "closing"))
        )
        totals = (
            self._chosen.join(self._blocks, _BLOCK_KEY)
            .groupBy("first")
            .agg(
                *[F.sum(name).alias(name) for name in sum_columns],
                sorted_blocks.alias("pieces"),
            )
        )
        n_shared_numbers = _count_at_boundaries(lambda a, b: a["turn"] == b["turn"])
        n_invalid_pairs = _count_at_boundaries(
            lambda a, b: ~F.concat(a["initial"], b["initial"]).isin(*_VALID_ROLE_PAIRS)
        )
        gaps = F.coalesce(
            F.col("span") - F.col("n_numbers") + n_shared_numbers, F.lit(0)
        )
        return totals.join(self._conversations, "first").select(
            "key.*",
            gaps.try_cast("long").alias("gaps"),
            *_FAULT_CODES,
            (F.col("illegal") + n_invalid_pairs).alias("illegal"),
            "cost",
            F.concat_ws("", "pieces.audit").alias("audit"),
        )

    def turns(self) -> DataFrame:
        """Return the repaired turns: `conv_id`, zero-based `turn`, `role`, `text` and `edit`."""
        edits = _map_partitions(
            self._chosen.join(
                self._blocks.select(*_BLOCK_KEY, "start", "turns"), _BLOCK_KEY
            ),
            _apply_repairs,
            "rank long, new_turn long, new_role string, edit string",
        )
        keyed_edits = edits.join(
            self._ranked.select("rank", "conv_id", "content"), "rank"
        ).hint("merge")
        contents = self._turns.select("content", "role", "text")
        contents = first_per_key(contents, "content", F.col("content"))
        return keyed_edits.join(contents, "content").select(
            "conv_id",
            F.col("new_turn").alias("turn"),
            F.coalesce("new_role", "role").alias("role"),
            F.when(F.col("edit") == lattice.INSERT, "")
            .otherwise(F.col("text"))
            .alias("text"),
            "edit",
        )


def _clean_turns(turns: DataFrame) -> DataFrame:
    """Normalize the turns and add `content`, a digest of the conversation id, role and text."""
    role = F.coalesce("role", F.lit("")).alias("role")
    text = text_or_empty().alias("text")
    speaker = F.to_json(F.struct("conv_id", role))
    content = digest(F.concat(speaker, text)).alias("content")
    return turns.select("conv_id", F.col("turn").cast("long"), role, text, content)


def _extract_turn_metadata(turns: DataFrame) -> DataFrame:
    """Select the metadata needed to sort and classify the turns, omitting the full text."""
    initial = F.substring("role", 1, 1)
    text = F.col("text")
    fault = (
        F.when(~text.rlike(f"[^{WHITESPACE}]"), lattice.BLANK)
        .when(~text.rlike(rf"[.!?][{WHITESPACE}]*+\z"), lattice.TRUNCATED)
        .otherwise(lattice.SOUND)
    )
    prefixes = [
        F.substring(name, 1, _SORT_PREFIX_CHARS).alias(name)
        for name in ("role", "text")
    ]
    return turns.select(
        "conv_id",
        "turn",
        F.struct(*prefixes, F.octet_length(text).alias("length")).alias("tie_break"),
        "content",
        # Salt with the input partition id to avoid skew from many identical rows.
        F.spark_partition_id().alias("part"),
        F.when(initial.isin("s", "u", "a"), initial)
        .otherwise(lattice.OTHER_ROLE)
        .alias("initial"),
        fault.alias("fault"),
    )


def _ranked(turn_metadata: DataFrame) -> DataFrame:
    """Rank turns globally with range partitioning, so no task has to sort a whole conversation."""
    sort_columns = ["conv_id", "turn", "tie_break", "content", "part"]
    return with_rank(turn_metadata, [F.col(name) for name in sort_columns], "rank")


def _key() -> Column:
    """Wrap `conv_id` in a struct to make a null-safe join key."""
    return F.struct("conv_id").alias("key")


def _conversations(ranked: DataFrame) -> DataFrame:
    """Return each conversation's `first` and `last` rank and the `span` of its turn numbers."""
    span = F.max("turn").cast("decimal(20, 0)") - F.min("turn") + 1
    return ranked.groupBy(_key()).agg(
        F.min("rank").alias("first"), F.max("rank").alias("last"), span.alias("span")
    )


def _blocks(ranked: DataFrame, conversations: DataFrame, block_turns: int) -> DataFrame:
    """Return each block's `start` rank, its `turns` encoded for the lattice, and its counts.

    Adjacent turns are compared within a block. `opening` and `closing` allow checks across blocks.
    """
    duplicate_aggs = [F.min("rank").alias("original"), F.count("*").alias("n_copies")]
    duplicates = (
        ranked.groupBy("content")
        .agg(*duplicate_aggs)
        .where("n_copies > 1")
        .drop("n_copies")
    )
    turns = ranked.select(_key(), "rank", "turn", "initial", "fault", "content")
    turns = splittable_join(turns, duplicates, ["content"], "left")
    turns = splittable_join(turns, conversations.drop("span"), ["key"])
    is_duplicate = (F.col("rank") > F.col("original")) & (
        F.col("fault") != lattice.BLANK
    )
    fault = F.when(is_duplicate, lattice.DUPLICATE).otherwise(F.col("fault"))
    encoded_turn = F.struct("rank", F.concat("initial", fault).alias("letters"))
    turn_summary = F.struct("rank", "turn", "initial")
    blocks = turns.groupBy(
        "first", F.expr(f"(rank - first) div {block_turns} AS block")
    ).agg(
        F.min("rank").alias("start"),
        F.bool_or(F.col("rank") == F.col("last")).alias("is_last"),
        F.concat_ws(" ", F.sort_array(F.collect_list(encoded_turn))["letters"]).alias(
            "turns"
        ),
        *[F.count_if(fault == code).alias(name) for name, code in _FAULT_CODES.items()],
        F.size(F.collect_set("turn")).alias("n_numbers"),
        (F.count("*") - 1).alias("n_neighbours"),
        F.min(turn_summary).alias("opening"),
        F.max(turn_summary).alias("closing"),
    )
    valid_pair_pattern = "|".join(
        f"{role}. (?={next_role})" for role, next_role in _VALID_ROLE_PAIRS
    )
    n_valid_pairs = F.regexp_count("turns", F.lit(valid_pair_pattern))
    return blocks.withColumn("illegal", F.col("n_neighbours") - n_valid_pairs).drop(
        "n_neighbours"
    )


def _count_at_boundaries(predicate: Callable[[Column, Column], Column]) -> Column:
    """Count the boundaries in `pieces` where `predicate(last turn, next first turn)` is true."""
    next_first_turns = F.slice("pieces.opening", 2, F.size("pieces"))
    matches = F.zip_with("pieces.closing", next_first_turns, predicate)
    return F.size(F.filter(matches, lambda is_match: is_match))


def _chosen(block_paths: DataFrame) -> DataFrame:
    """Return the selected path for each block and the `offset` of its first repaired turn."""
    is_single_block = (F.col("block") == 0) & (F.col("outcome") == lattice.FINISHED)
    multi_block = block_paths.where(~is_single_block)
    partitioned = (
        multi_block.drop("audit").repartition("first").sortWithinPartitions("first")
    )
    selected = _map_partitions(
        partitioned, _select_block_paths, f"{_PATH_SCHEMA}, offset long"
    )
    single_block = block_paths.where(is_single_block).withColumn(
        "offset", F.lit(0).cast("long")
    )
    return single_block.unionByName(
        multi_block.join(selected, [*_BLOCK_KEY, "entry", "outcome"])
    )


def _compute_block_paths(blocks: Iterable[dict]) -> Iterator[dict]:
    """Yield each block's minimum-cost edits for every feasible pair of entry and exit states."""

    # Cache the searches, since short conversations have few distinct patterns.
    @lru_cache(_SEARCH_CACHE_SIZE)
    def search(turns: str, entry: int, outcome: int) -> tuple[int, str] | None:
        return lattice.find_min_cost_edits(turns.split(), entry, outcome)

    for block in blocks:
        outcomes = [lattice.FINISHED] if block["is_last"] else lattice.OPEN_STATES
        for entry in lattice.OPEN_STATES if block["block"] else [lattice.START]:
            results = {
                outcome: search(block["turns"], entry, outcome) for outcome in outcomes
            }
            paths = sorted(
                (path[1], path[0], outcome) for outcome, path in results.items() if path
            )
            for rank, (audit, cost, outcome) in enumerate(paths):
                path = {"entry": entry, "outcome": outcome, "cost": cost, "rank": rank}
                n_repaired = len(audit) - audit.count(lattice.DELETE)
                yield block | path | {"audit": audit, "n_repaired": n_repaired}


def _select_block_paths(block_paths: Iterable[dict]) -> Iterator[dict]:
    for _, paths in groupby(block_paths, itemgetter("first")):
        offset = 0
        for path in lattice.find_min_cost_path(list(paths)):
            yield path | {"offset": offset}
            offset += path["n_repaired"]


def _apply_repairs(blocks: Iterable[dict]) -> Iterator[dict]:
    """Yield repaired turns. An inserted turn reuses an adjacent rank to join to its conversation."""
    for block in blocks:
        turns = block["turns"].split()
        edits = lattice.replay(turns, block["entry"], block["audit"])
        for new_turn, (position, edit, role) in enumerate(edits, block["offset"]):
            rank = block["start"] + min(position, len(turns) - 1)
            yield {"rank": rank, "new_turn": new_turn, "new_role": role, "edit": edit}


def _map_partitions(
    df: DataFrame, transform: Callable[[Iterable[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition through `transform`. Fields that are not in `schema` are dropped."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(row for batch in batches for row in batch.to_pylist())
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return df.mapInArrow(transform_batches, schema)
