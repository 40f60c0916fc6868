"""Readers for the text corpus tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class CorpusTables:
    """Reads corpus tables from the Parquet files or directories named ``<table>.parquet`` in ``folder``."""

    spark: SparkSession
    folder: str

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Corpus documents, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Binary (0 or 1) ``quality`` and ``toxic`` labels by ``doc_id``, for a subset of the documents."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items (``item_id``, ``text``) that must not appear in the training data."""
        return self._read("benchmark")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors, with columns ``vec_id`` and ``embedding`` (an array of floats)."""
        return self._read("embeddings")
