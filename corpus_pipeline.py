"""Pipeline that turns a table of documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the corpus tables. All stages except the
last preserve the input columns.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import decontamination, jaccard, line_dedup, packing, quality
from rollbook.llm.corpus import CorpusTables
from rollbook.llm.documents import score_text
from rollbook.llm.tokens import Encoder
from rollbook.session import build_session
from rollbook.sources.scratch import IterationState


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a classifier on the quality labels and drop documents scoring below 0.5. Null text is treated as empty."""
    tables = CorpusTables(spark, data_dir)
    return docs.filter(
        score_text(spark, quality.train(tables.documents, tables.labels)) >= 0.5
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines duplicated across documents and recompute ``n_chars``. Documents left empty are retained."""
    deduplicated = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Documents with no words are all retained."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text. Documents with null or empty text are retained."""
    return decontamination.drop_contaminated(
        docs, CorpusTables(spark, data_dir).benchmark
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return segments of packed 2,048-token sequences with IDs and a checksum. Null text yields only the end token."""
    return packing.pack_documents(docs, Encoder(), end_id=1).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet for the next to read."""
    docs = CorpusTables(spark, data_dir).documents
    state = IterationState(spark)
    for _, stage in STAGES:
        docs = state.store(partial(stage, spark, docs, data_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn a table of documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir",
        help="folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument(
        "output", help="new folder for the pieces of the sequences, as Parquet"
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
