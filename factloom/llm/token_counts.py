"""Compute exact token counts, encoding large documents in parallel as overlapping chunks.

A chunk may start or end mid-word, so tokens near its edges can be incorrect. However, the tokenizer splits
words in a stateless left-to-right scan and encodes each word independently. Once two scans start a word at
the same offset, their remaining output is identical. The first chunk starts at the beginning of the text,
so it is correct up to a margin from its end. If the second chunk shares a word start with the first, outside
both margins, it is correct from that offset onward, and likewise for later chunks. Chunks are merged at
these offsets, called stable boundaries. If an overlap has no stable boundary (e.g. inside a very long
word), the document is retried with a larger overlap.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    every,
    get,
    isnotnull,
    isnull,
    lead,
    length,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from factloom.llm.encoders import Encoder, WordStarts, load_encoder
from factloom.llm.frames import sanitize_text
from factloom.llm.text import map_texts
from factloom.operators.skew import get_shuffle_partitions
from factloom.scratch import materialize, materialize_with_count, release

# Maximum number of characters a tokenizer may read past a word to detect the word boundary.
_LOOKAHEAD = 8
_OVERLAP_GROWTH_FACTOR = 4

# Maps each word start in an overlap to the number of preceding tokens in the chunk.
_BOUNDARIES_TYPE = pa.map_(
    pa.struct([("offset", pa.int64()), ("token", pa.int64())]), pa.int64()
)
_ENCODED_CHUNK_SCHEMA = pa.schema(
    [
        ("row", pa.int64()),
        ("chunk", pa.int32()),
        ("n_tokens", pa.int64()),
        ("head", _BOUNDARIES_TYPE),
        ("tail", _BOUNDARIES_TYPE),
    ]
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_chars: int = 16_384,
    overlap: int = 256,
) -> DataFrame:
    """Return the ID, ``n_bytes`` and ``n_tokens`` for each row. Counts match encoding the full text at once.

    Chunks start every ``chunk_chars`` characters and overlap the next chunk by ``overlap`` characters. Texts
    that fit in a single chunk need no merge or shuffle. Null text is treated as empty (0 tokens). Null IDs
    and duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("overlap must be positive and at most chunk_chars")
    encoder = load_encoder(docs.sparkSession.sparkContext, tokenizer_path)
    sanitized_text = sanitize_text(text_column)
    texts_df = docs.select(
        id_column, octet_length(sanitized_text).cast("long"), sanitized_text
    ).toDF("id", "n_bytes", "text")
    is_single_chunk = length("text") <= chunk_chars + overlap
    token_count = map_texts(
        "text", lambda batch: pa.array(encoder.count(batch), pa.int64()), "long"
    )
    result_dfs = [
        texts_df.where(is_single_chunk).select(
            "id", "n_bytes", token_count.alias("n_tokens")
        )
    ]

    long_texts_df = texts_df.where(~is_single_chunk).withColumn(
        "row", monotonically_increasing_id()
    )
    pending_df, num_pending = materialize_with_count(long_texts_df, "long-texts")
    while num_pending:
        merged_counts_df = _merge_chunk_counts(
            _encode_chunks(pending_df, encoder, chunk_chars, overlap)
        )
        completed_df = materialize(
            pending_df.drop("text").join(merged_counts_df, "row"), "spliced-counts"
        )
        result_dfs.append(completed_df.drop("row"))
        unaligned_df, num_pending = materialize_with_count(
            pending_df.join(completed_df, "row", "anti"), "long-texts"
        )
        release(pending_df)
        pending_df = unaligned_df
        overlap = _OVERLAP_GROWTH_FACTOR * overlap
        chunk_chars = max(chunk_chars, overlap)
    release(pending_df)
    return reduce(DataFrame.unionByName, result_dfs).withColumnRenamed("id", id_column)


def _encode_chunks(
    texts: DataFrame, encoder: Encoder, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and the word starts in its ``head`` and ``tail`` overlaps."""
    margin = encoder.longest_special + _LOOKAHEAD

    def split_into_chunks(text: str) -> list[str]:
        starts = range(0, max(len(text) - overlap, 1), chunk_chars)
        return [text[start : start + chunk_chars + overlap] for start in starts]

    def chunk_batch(batch: list[str]) -> pa.Array:
        return pa.array(map(split_into_chunks, batch), pa.list_(pa.string()))

    def find_boundaries(
        word_starts: WordStarts, overlap_start: int
    ) -> list[tuple[tuple[int, int], int]]:
        candidates = np.column_stack(
            [
                word_starts.offsets - overlap_start,
                word_starts.tokens,
                word_starts.tokens_before,
            ]
        )
        valid_candidates = candidates[
            (candidates[:, 0] >= margin) & (candidates[:, 0] <= overlap - margin)
        ]
        return [
            ((offset, token), tokens_before)
            for offset, token, tokens_before in valid_candidates.tolist()
        ]

    def encode_chunk(text: pa.StringScalar) -> tuple:
        num_tokens, word_starts = encoder.encode(
            text.as_py(), middle=range(overlap, chunk_chars)
        )
        return (
            num_tokens,
            find_boundaries(word_starts, 0),
            find_boundaries(word_starts, chunk_chars),
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_columns = zip(*map(encode_chunk, batch["text"]), strict=True)
            yield pa.record_batch(
                [batch["row"], batch["chunk"], *map(list, encoded_columns)],
                _ENCODED_CHUNK_SCHEMA,
            )

    return (
        texts.select(
            "row",
            posexplode_outer(map_texts("text", chunk_batch, "array<string>")).alias(
                "chunk", "text"
            ),
        )
        .repartition(get_shuffle_partitions(texts.sparkSession), "row", "chunk")
        .mapInArrow(encode_batches, from_arrow_schema(_ENCODED_CHUNK_SCHEMA))
    )


def _merge_chunk_counts(chunks_df: DataFrame) -> DataFrame:
    """Return the total ``n_tokens`` for each ``row`` that has a stable boundary in every overlap."""
    following_head = lead("head").over(Window.partitionBy("row").orderBy("chunk"))
    boundary = get(array_intersect(map_keys("tail"), map_keys("following_head")), 0)
    # Count this chunk's tokens up to the boundary, minus the next chunk's tokens before it, to avoid double counting.
    net_token_count = try_element_at("tail", boundary) - try_element_at(
        "following_head", boundary
    )
    return (
        chunks_df.withColumn("following_head", following_head)
        .withColumn(
            "share",
            when(isnull("following_head"), col("n_tokens")).otherwise(net_token_count),
        )
        .groupBy("row")
        .agg(
            F.sum("share").alias("n_tokens"), every(isnotnull("share")).alias("aligned")
        )
        .where("aligned")
        .drop("aligned")
    )
