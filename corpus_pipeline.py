"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve the columns of `docs`.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from barvault.llm.decontamination import drop_contaminated
from barvault.llm.jaccard_join import drop_near_duplicates
from barvault.llm.mixing import SourceMix, assign_cyclic_weights
from barvault.llm.quality_rules import drop_low_quality
from barvault.llm.queries import N_SHARDS, SOURCE_WEIGHTS, read_table
from barvault.llm.sharding import shuffle_into_shards, write_shards
from barvault.llm.workspace import workspace
from barvault.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and outliers within their language and source.

    Null and empty texts are dropped, and long texts are evaluated without truncation. A null ID,
    language or source is treated as a regular value. Tied and duplicate rows get the same result.
    Extra columns are preserved regardless of name, and empty input produces empty output.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster.

    Null and empty texts are always kept, and long texts are compared without truncation. Null IDs
    sort last. Among tied or duplicate rows, one is kept, chosen by hash. Extra columns are
    preserved regardless of name, and empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or edited copy of an item in the `benchmark` table.

    Null and empty texts are kept, and long texts are searched without truncation. Each row is
    checked on its text alone, so null or tied IDs and duplicate rows need no special handling.
    Extra columns are preserved regardless of name, and empty input produces empty output.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that each source's word share matches its weight.

    A null source is treated as a regular source. Null and empty texts count as zero words and are
    sampled at their source's rate, and long texts count in full. Null and tied IDs have no effect,
    and duplicate rows are sampled together. Extra columns are preserved regardless of name, and
    empty input produces empty output.
    """
    return SourceMix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign `shard` and `slot` using a seeded shuffle that spreads out copies of a document.

    Null and empty texts count as one byte, and long texts are never split across shards. Every row
    gets its own slot, even if its ID is null, tied or duplicated. Existing `shard` and `slot`
    columns are overwritten and other extra columns preserved. Empty input produces empty output.
    """
    return shuffle_into_shards(docs, N_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces empty output.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor requires recomputing at most part of one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return scratch.result(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a sharded training mix."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, which gets one subfolder per shard"
    )
    args = parser.parse_args()
    write_shards(run(build_session("corpus-pipeline"), args.tables), args.output)


if __name__ == "__main__":
    main()
