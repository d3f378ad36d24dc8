"""Corpus tables. Each is stored at ``<data_dir>/<name>.parquet``, as a file or a directory."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


class Holdout(NamedTuple):
    """One of ``num_folds`` document folds, held out from training for evaluation."""

    fold: int
    num_folds: int

    def contains(self, id_column: str = "doc_id") -> Column:
        """Return whether a document is held out. Uses the id's CRC32 so other tools can reproduce the split."""
        return (crc32(col(id_column).cast("string")) % self.num_folds).eqNullSafe(
            self.fold
        )
