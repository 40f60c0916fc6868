"""Queries that run each corpus operator on the full tables in ``data_dir`` with production parameters."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import (
    decontamination,
    jaccard,
    line_dedup,
    packing,
    quality,
    sharding,
    token_files,
    top_k,
    toxicity,
)
from rollbook.llm.corpus import CorpusTables
from rollbook.llm.documents import with_score
from rollbook.llm.tokens import Encoder
from rollbook.sources.scratch import scratch_path


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that quote a benchmark item, with the item, match position and amount of overlap."""
    tables = CorpusTables(spark, data_dir)
    return decontamination.find_leaks(tables.documents, tables.benchmark).drop(
        "doc_key"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by quantized inner product for each embedding whose id is divisible by 50."""
    vectors = top_k.quantize(CorpusTables(spark, data_dir).embeddings)
    return top_k.top_k(
        vectors.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id"),
        vectors,
        k=5,
    )


def _train_and_score(
    tables: CorpusTables, train_fn: Callable, folds: int, held_out_fold: int
) -> DataFrame:
    held_out = F.expr(f"crc32(string(doc_id)) % {folds} = {held_out_fold}")
    model = train_fn(tables.documents, tables.labels.filter(~held_out))
    return with_score(tables.documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. A third of the labels are held out for evaluation."""
    return _train_and_score(
        CorpusTables(spark, data_dir), quality.train, folds=3, held_out_fold=1
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. A fifth of the labels are held out for evaluation."""
    return _train_and_score(
        CorpusTables(spark, data_dir), toxicity.train, folds=5, held_out_fold=0
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and the SHA-256 of its text after line deduplication."""
    docs = CorpusTables(spark, data_dir).documents
    deduplicated = line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs), with_counts=True
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.pack_documents(
        CorpusTables(spark, data_dir).documents, Encoder(), end_id=1
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    groups = jaccard.similarity_groups(CorpusTables(spark, data_dir).documents)
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 256 shards."""
    return sharding.assign_shards(CorpusTables(spark, data_dir).documents, range(256))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Arrow token files and read back each document's offset, length and checksum."""
    output_dir = scratch_path(spark, "tokens")
    token_files.write_token_files(
        CorpusTables(spark, data_dir).documents, output_dir, Encoder(), end_id=2
    )
    tokenized_docs = token_files.read_documents(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
