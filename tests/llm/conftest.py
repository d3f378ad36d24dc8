"""Small corpus fixtures for testing the corpus operators."""

import os
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from factloom.llm.corpus import CORPUS_SCHEMAS
from tests.llm.samples import CLASHING_NAMES, DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS
from tests.sample_data import arrow_table


@pytest.fixture(scope="session")
def texts_frame(frame) -> Callable[[list[str | None]], DataFrame]:
    """Return a factory that builds a documents DataFrame, using each text's index as its ``doc_id``."""
    return lambda texts: frame(
        "doc_id bigint, text string", list(enumerate(texts))
    ).repartition(3)


@pytest.fixture(scope="session")
def odd_docs(frame) -> DataFrame:
    """Return edge-case documents with extra columns that collide with operators' internal or output columns."""
    return (
        frame(DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS)
        .repartition(3)
        .select("*", *(lit("x").alias(n) for n in CLASHING_NAMES))
    )


@pytest.fixture(scope="session")
def no_docs(frame) -> DataFrame:
    return frame(DOCUMENTS_SCHEMA, [])


@pytest.fixture(scope="session")
def corpus(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes a corpus directory from rows per table; unspecified tables are empty."""

    def write_corpus(**rows_by_table):
        corpus_dir = tmp_path_factory.mktemp("corpus")
        for name, schema in CORPUS_SCHEMAS.items():
            pq.write_table(
                arrow_table(schema, rows_by_table.get(name, [])),
                corpus_dir / f"{name}.parquet",
            )
        return str(corpus_dir)

    return write_corpus


@pytest.fixture(scope="session")
def stored(medium_dir) -> Callable[[str], list[dict]]:
    """Return a helper that reads a table from the generated corpus without Spark."""
    return lambda name: pq.read_table(f"{medium_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def vocabulary() -> Callable[[str], str]:
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
