"""Convert chat logs to training texts using only DataFrame functions.

A chat service logs the full history with every request, so one conversation appears as a series
of growing snapshots. Training on all of them would repeat the early turns many times. A rolling
hash over each conversation's turns identifies the snapshots that are a prefix of a longer one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barvault.llm.documents import digest, text_or_empty
from barvault.llm.workspace import workspace
from barvault.operators.joins import splittable_join
from barvault.operators.ranking import with_rank

TURNS_PER_PART = 10_000
_MAX_LONG = (1 << 63) - 1
_HASH_HALVES = ["low", "high"]
_TURN_COLUMNS = ["conv_id", "turn", "content"]
_PART_KEY = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as `opening`, role, `middle`, text, `closing`. The default is ChatML.

    Any `marker` in a role or text is replaced with `defused` to prevent injection of fake turns.
    """

    opening: str = "<|im_start|>"
    middle: str = "\n"
    closing: str = "<|im_end|>\n"
    marker: str = "<|im_"
    defused: str = "<| im_"

    def render(self, turn: Column) -> Column:
        """Render one turn, a struct with `role` and `text`, as a string."""
        marker = F.lit(self.marker)
        escaped = F.lit(self.defused)
        role, text = (
            F.replace(turn[name], marker, escaped) for name in ("role", "text")
        )
        return F.concat(
            F.lit(self.opening), role, F.lit(self.middle), text, F.lit(self.closing)
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations that are not a prefix of a longer one.

    `turns` has `conv_id`, `turn`, `role` and `text`. Conversations are compared by their ordered
    roles and texts, regardless of turn numbers, and deduplicated to the smallest id. Returns
    `conv_id`, `part`, `n_turns`, `n_logged` (the number of identical conversations), `text` and
    `n_parts`. Conversations are split into parts of `part_turns` turns to bound the row size. A row
    holds a full transcript when `n_parts` is 1, as it is for any typical conversation.

    Rows with a null `conv_id` are dropped. A null turn number sorts last, a null role becomes
    `unknown` and a null text becomes empty; long texts are not truncated.
    Duplicate rows count once, and distinct rows with the same turn number are ordered by hash.
    Other columns are ignored, and empty input produces an empty result.
    """
    cleaned = _clean_turns(turns)
    with workspace(turns.sparkSession) as scratch:
        numbered = scratch.table(_number_turns(cleaned, part_turns))
        maximal = _drop_prefix_conversations(scratch.table(_prefix_hashes(numbered)))
        part_counts = numbered.filter("is_last").select(
            "conv_id", (F.col("part") + 1).alias("n_parts")
        )
        retained_parts = (
            numbered.select(_PART_KEY)
            .distinct()
            .join(maximal.join(part_counts, "conv_id"), "conv_id")
        )
        retained_parts = scratch.result(retained_parts)
        # This is usually empty, so the texts are shuffled only for the aggregation.
        overflow_turns = scratch.result(
            numbered.filter("part > 0").select(*_TURN_COLUMNS, "part")
        )
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", "content", "role", "text"))
    )
    with_part = splittable_join(cleaned, overflow_turns, _TURN_COLUMNS, "left").fillna(
        {"part": 0}
    )
    parts = (
        with_part.groupBy(_PART_KEY)
        .agg(sorted_turns.alias("turns"))
        .join(retained_parts, _PART_KEY)
    )
    return parts.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        "n_logged",
        F.concat_ws("", F.transform("turns", template.render)).alias("text"),
        "n_parts",
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    cleaned = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_LONG)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    )
    content = F.concat_ws(":", F.length("role"), "role", "text")
    return cleaned.withColumn("content", F.hex(digest(content)))


def _number_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    """Compute each distinct turn's `position` in its conversation, `part` and `is_last` flag.

    Turns are ranked globally with range partitioning, so no task has to sort a whole conversation.
    """
    ranked = with_rank(
        turns.select(_TURN_COLUMNS).distinct(),
        [F.col(name) for name in _TURN_COLUMNS],
        "rank",
    )
    rank_bounds = ranked.groupBy("conv_id").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    return splittable_join(ranked, rank_bounds, ["conv_id"]).selectExpr(
        *_TURN_COLUMNS,
        "rank - first AS position",
        f"(rank - first) div {part_turns} AS part",
        "rank = last AS is_last",
    )


def _prefix_hashes(numbered: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of the conversation up to and including each turn.

    The hash is a cumulative XOR of (position, content) hashes, so it can be combined across parts.
    """
    hashed = numbered.withColumns(
        {half: F.xxhash64(F.lit(half), "position", "content") for half in _HASH_HALVES}
    )
    part_hashes = hashed.groupBy(_PART_KEY).agg(
        *[F.bit_xor(half).alias(half) for half in _HASH_HALVES]
    )
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_hashes = part_hashes.select(
        *_PART_KEY,
        *[
            F.bit_xor(half).over(preceding_window).alias(f"{half}_before")
            for half in _HASH_HALVES
        ],
    )
    running_window = Window.partitionBy(_PART_KEY).orderBy("position")
    rolling_hashes = [
        F.bit_xor(half)
        .over(running_window)
        .bitwiseXOR(F.coalesce(f"{half}_before", F.lit(0)))
        .alias(half)
        for half in _HASH_HALVES
    ]
    return hashed.join(preceding_hashes, _PART_KEY).select(
        "conv_id", "is_last", *rolling_hashes
    )


def _drop_prefix_conversations(prefixes: DataFrame) -> DataFrame:
    """Drop prefix conversations. Both join sides are deduplicated to avoid skew on common prefixes."""
    by_full_hash = prefixes.filter("is_last").groupBy(*_HASH_HALVES)
    deduplicated = by_full_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged")
    )
    proper_prefixes = (
        prefixes.filter(~F.col("is_last")).select(*_HASH_HALVES).distinct()
    )
    return deduplicated.join(proper_prefixes, _HASH_HALVES, "left_anti").select(
        "conv_id", "n_logged"
    )
