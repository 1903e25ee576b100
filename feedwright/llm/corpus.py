"""Corpus table readers and fold assignment for train/holdout splits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


@dataclass(frozen=True)
class Corpus:
    """Reader for a corpus directory that stores each table as a ``<table>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table: doc_id, text, lang and source."""
        return self._table("documents")

    def labels(self) -> DataFrame:
        """Read the labels table: doc_id and the 0/1 labels quality and toxic, for a subset of documents."""
        return self._table("labels")

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: vec_id and embedding."""
        return self._table("embeddings")

    def pages(self) -> DataFrame:
        """Read the pages table: page_id, url and html."""
        return self._table("pages")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{str(self.folder).rstrip('/')}/{name}.parquet")


def in_fold(fold: int, num_folds: int, key_col: str = "doc_id") -> Column:
    """Return whether the stringified key's CRC-32 modulo ``num_folds`` equals ``fold``. Null keys match no fold."""
    return (crc32(col(key_col).cast("string")) % num_folds).eqNullSafe(fold)
