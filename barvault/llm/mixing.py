"""Mix sources to target weights using capped water-filling.

Sources stay in a distributed table throughout, so this scales to one source per website.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.llm.documents import text_or_empty, words
from barvault.llm.prefix_sums import with_prefix_sums
from barvault.llm.workspace import workspace
from barvault.operators.joins import splittable_join
from barvault.scratch import ScratchTables


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select("source").distinct().withColumn("size", F.lit(1))
    ranked = with_prefix_sums(sources, [F.asc_nulls_last("source")])
    weights = F.lit([float(weight) for weight in cycle])
    weight_index = (F.col("rows_before") % len(cycle)).cast("int")
    return ranked.select("source", F.get(weights, weight_index).alias("weight"))


class SourceMix:
    """Computes how often each document is sampled for training, given `source` and `weight` rows.

    The word budget is `share` times the word count of `docs`. It is allocated to sources by weight,
    capped at `max_epochs` times each source's size. Any excess is redistributed by weight until no
    source exceeds its cap. Each source is repeated for as many full epochs as fit, and the
    remainder is sampled in seeded random order to within half a document of the target. The result
    is deterministic for the same rows and seed, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. Null or blank texts have size 0, and long texts are
    not truncated. Rows with the same ID and text are counted separately but sampled together. Empty
    input gives empty results. Columns other than `doc_id`, `text` and `source` do not affect the
    mix, regardless of their names.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        share: float = 1.0,
        max_epochs: float = 3,
        seed: int = 0,
    ):
        self._docs = docs
        self._draw = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
        size = F.size(words(text_or_empty())).cast("long").alias("size")
        with workspace(docs.sparkSession) as scratch:
            self._sizes = scratch.result(
                docs.select("doc_id", _source_join_key(), self._draw, size)
            )
            sources = scratch.table(_join_source_weights(self._sizes, weights))
            targets = _with_targets(sources, share, max_epochs)
            self._plans = scratch.result(_with_cutoffs(targets, self._sizes, scratch))

    def report(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, words `taken` and `copies` per row."""
        with_copies = self._with_copies(self._sizes)
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        return with_copies.select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with all columns, repeating each row once per sampled copy."""
        keyed = self._docs.select(
            _source_join_key(), self._draw, F.struct("*").alias("row")
        )
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return self._with_copies(keyed).select("row", repeats).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        extra_copy = F.when(F.col("draw") <= F.col("cutoff"), 1).otherwise(0)
        joined = splittable_join(df, self._plans, ["origin"])
        return joined.withColumn("copies", F.col("whole_epochs") + extra_copy)


def _source_join_key() -> Column:
    """Return a null-safe join key for `source`."""
    return F.coalesce(F.concat(F.lit(":"), F.col("source")), F.lit("")).alias("origin")


def _join_source_weights(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = source_sizes.join(source_weights, "origin", "left")
    return weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Compute targets by raising the words per unit weight until no more sources hit their cap."""
    weight = F.col("weight")
    size = F.col("source_size")
    budget = share * (sources.agg(F.sum(size)).first()[0] or 0)
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * level >= max_epochs * size
        n_capped, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, size)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        prev_n_capped = n_capped
        level = max(level, (budget - max_epochs * (capped_size or 0)) / uncapped_weight)
    target = F.least(weight * level, max_epochs * size).cast("double")
    whole_epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0)).cast("int")
    return sources.select(
        "origin",
        "source_size",
        target.alias("target"),
        whole_epochs.alias("whole_epochs"),
    )


def _with_cutoffs(
    targets: DataFrame, sizes: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Add `cutoff`, the largest sampling hash included in each source's final partial epoch."""
    sizes_by_hash = sizes.groupBy("origin", "draw").agg(F.sum("size").alias("size"))
    prefix_sums = with_prefix_sums(sizes_by_hash, ["origin", "draw"], scratch.table)
    starts = prefix_sums.groupBy("origin").agg(F.min("size_before").alias("start"))
    remainder = F.col("target") - F.col("whole_epochs") * F.col("source_size")
    midpoint = F.col("size_before") - F.col("start") + F.col("size") / 2
    joined = splittable_join(prefix_sums, targets.join(starts, "origin"), ["origin"])
    cutoffs = (
        joined.filter(midpoint < remainder)
        .groupBy("origin")
        .agg(F.max("draw").alias("cutoff"))
    )
    return targets.join(cutoffs, "origin", "left")
