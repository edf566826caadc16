"""Queries that run each corpus operator with its production settings on a data directory.

The directory contains `documents`, `benchmark`, `labels`, `conversations`, `embeddings` and `pages`
as Parquet tables. To keep results compact, queries return counts and digests in place of the
operators' texts, spans, vectors or files.
"""

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.llm import pii
from barvault.llm.chat import format_conversations
from barvault.llm.clustering import cluster_embeddings
from barvault.llm.decontamination import find_contamination
from barvault.llm.documents import WHITESPACE, text_or_empty
from barvault.llm.jaccard_join import jaccard_classes
from barvault.llm.mixing import SourceMix, assign_cyclic_weights
from barvault.llm.pii_candidates import KINDS
from barvault.llm.quality_classifier import fit_quality_model, score_quality
from barvault.llm.quality_rules import evaluate_quality
from barvault.llm.sharding import build_shard_manifest
from barvault.llm.substring_dedup import remove_repeated_passages
from barvault.llm.url_filters import ALLOW, BLOCK, classify_urls
from barvault.scratch import create_scratch_folder
from barvault.sources import files

N_SHARDS = 8
SOURCE_WEIGHTS = (1, 2, 3)
MIN_QUALITY_SCORE = 0.3
# Allow/block rules for page URLs, as (host, path, verdict).
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]
_ONE_ROW_GROUP_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning across all cores if the file is too small to split."""
    docs = read_table(spark, data_dir, "documents")
    if files.is_small_file(
        spark, f"{data_dir}/documents.parquet", _ONE_ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans to redact, with counts and a digest of its base spans."""
    docs = read_documents(spark, data_dir)
    pii_df = pii.find_personal_data(docs, pii.fit_span_model(docs))
    pii_df = pii_df.withColumn("base", F.filter("spans", lambda span: span["is_base"]))
    return pii_df.select(
        "doc_id",
        *[
            F.size(_filter_by_kind("base", kind)).cast("long").alias(f"n_{kind}")
            for kind in KINDS
        ],
        F.sha2(_format_spans("base"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics and whether it passes the outlier filter."""
    quality_df = evaluate_quality(read_documents(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining text."""
    deduped_df = remove_repeated_passages(read_documents(spark, data_dir))
    single_spaced = F.regexp_replace(
        text_or_empty(), rf"[{WHITESPACE}]{{2,}}|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.trim(single_spaced), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping any that are a prefix of a longer one."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Balancing is by bytes, so `grown_shard` is null."""
    manifest = build_shard_manifest(read_documents(spark, data_dir), N_SHARDS)
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    shard_cols = ["shard", "slot", grown_shard, "is_split"]
    return manifest.select("doc_id", "size", "text_crc32", strategy, *shard_cols)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_classes(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a source mix as large as the corpus."""
    docs = read_documents(spark, data_dir)
    return SourceMix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).report()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model, holding out the labels of 20% of IDs, and score every document."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = score_quality(docs, fit_quality_model(docs, labels.filter(~held_out)))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents with the matching benchmark item and its alignment."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in a scratch directory, then read them back and index them."""
    # Import lazily because only archives need the `zstandard` package.
    from barvault.llm import warc

    archive_dir = f"{create_scratch_folder(spark, 'archives')}/pages"
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.build_archive_index(warc.read_archives(spark, archive_dir)).drop("url")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters, reporting centroid distance and inertia.

    Inertia values that overflow a long are returned as null.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    result = cluster_embeddings(
        embeddings, dimensions=64, n_clusters=40, rounds=5, seed=2
    )
    inertias = result.inertias()
    cluster = F.col("cluster")
    centroids = [",".join(map(str, centroid)).encode() for centroid in result.centroids]
    digests = _string_array_literal(
        hashlib.sha256(centroid).hexdigest() for centroid in centroids
    )
    return result.members.select(
        "vec_id",
        "cluster",
        "distance",
        F.get(_string_array_literal(inertias), cluster)
        .try_cast("long")
        .alias("cluster_inertia"),
        F.lit(str(sum(inertias))).try_cast("long").alias("inertia"),
        F.get(digests, cluster).alias("centroid_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and `URL_RULES` verdict. Unmatched pages are allowed."""
    rules = spark.range(1, numPartitions=1).select(
        F.explode(F.lit([*map(list, URL_RULES)]))
    )
    rules = rules.selectExpr("col[0] AS host", "col[1] AS path", "col[2] AS verdict")
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def _string_array_literal(values: Iterable) -> Column:
    return F.lit([str(value) for value in values]).cast("array<string>")


def _filter_by_kind(spans_col: str, kind: str) -> Column:
    return F.filter(spans_col, lambda span: span["kind"] == kind)


def _format_spans(spans_col: str) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, ordered by kind and position."""
    by_kind = F.concat(*[_filter_by_kind(spans_col, kind) for kind in KINDS])
    return F.concat_ws(
        ",",
        F.transform(
            by_kind, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        ),
    )
