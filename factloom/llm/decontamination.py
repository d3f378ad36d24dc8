"""Find and remove documents that contain benchmark passages, verbatim or lightly edited."""

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    inline_outer,
    length,
    lit,
    pmod,
    xxhash64,
)

from factloom.llm.frames import digest_of, pack_rows, sanitize_text, unpack_rows
from factloom.llm.qgram_filter import LeakRule, Match, PassageIndex, normalised
from factloom.llm.text import iter_blocks, limit_arrow_batches, map_texts
from factloom.operators.skew import join_with_auto_broadcast
from factloom.scratch import materialize, materialize_with_metrics, release

_LEAK_ARROW_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("edits", pa.int32()),
    ]
)
_LEAKS_SPARK_TYPE = "array<struct<item_id: long, start: long, end: long, edits: int>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rule: LeakRule = LeakRule(),
    chars_per_block: int = 500_000,
    blocks_per_scan: int = 64,
) -> DataFrame:
    """Search full texts for spans that match an item of ``benchmark`` (an integer ``item_id`` and a ``text``).

    Each output row has the document's id and ``text_digest``, the ``item_id``, the span's ``start`` and ``end``
    character offsets, and the ``edits`` of its closest match. Overlapping matches of an item are merged.

    Documents are never shuffled: the benchmark is shipped to the tasks in blocks of about ``chars_per_block``
    characters. Each scan of the documents covers ``blocks_per_scan`` blocks, 32 million characters by default.
    A task keeps these in memory as plain text, plus the index of one block (40 MB) at a time.

    Null and empty texts never match, and null ids are kept on both sides. Duplicate documents are each
    reported; duplicate items are reported once. Other columns are ignored, and empty input returns no rows.
    """
    normalised_text = map_texts(
        "text", lambda texts: pa.array(map(normalised, texts), pa.string()), "string"
    )
    normalised_df = benchmark.select(
        col("item_id").cast("long"), normalised_text.alias("text")
    )
    items_df, metrics = materialize_with_metrics(
        normalised_df.filter(length("text") >= rule.shortest_item).distinct(),
        "items",
        chars=F.sum(length("text")),
    )
    num_blocks = math.ceil((metrics["chars"] or 1) / chars_per_block)
    texts_df = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    leak_dfs = []
    blocks_df = items_df.withColumn("block", pmod(xxhash64("text"), lit(num_blocks)))
    for first_block in range(0, num_blocks, blocks_per_scan):
        scan_items = blocks_df.filter(
            col("block").between(first_block, first_block + blocks_per_scan - 1)
        ).toArrow()
        # Use an outer explode so Spark does not infer a filter that would evaluate the UDF twice per text.
        spans_df = texts_df.select(
            "id", "text", inline_outer(_find_leak_spans("text", scan_items, rule))
        ).filter("edits IS NOT NULL")
        leak_dfs.append(
            materialize(spans_df.withColumn("text", digest_of("text")), "leaks")
        )
    release(items_df)
    return reduce(DataFrame.union, leak_dfs).toDF(
        id_column, "text_digest", *_LEAK_ARROW_TYPE.names
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rule: LeakRule = LeakRule(),
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, preserving all columns, null ids and duplicates in the rest."""
    packed_df = pack_rows(docs, id=col(id_column), text_digest=digest_of(text_column))
    leaks_df = find_leaks(
        docs.select(id_column, text_column).toDF("id", "text"),
        benchmark,
        "id",
        "text",
        rule,
    )
    return unpack_rows(
        join_with_auto_broadcast(
            packed_df,
            leaks_df.select("id", "text_digest").distinct(),
            ["id", "text_digest"],
            "anti",
        )
    )


def _find_leak_spans(text_column: str, items: pa.Table, rule: LeakRule) -> Column:
    """Return the spans of each text that match ``items``. Each batch is searched one ``block`` at a time."""
    limit_arrow_batches()

    @arrow_udf(_LEAKS_SPARK_TYPE)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def build_index(block_id: int) -> tuple[PassageIndex, list[int | None]]:
            block_items = items.filter(pc.equal(items["block"], block_id))
            return (
                PassageIndex(block_items["text"].to_pylist(), rule),
                block_items["item_id"].to_pylist(),
            )

        block_ids = items["block"].unique().to_pylist()
        for batch in batches:
            leaks = [[] for _ in range(len(batch))]
            for index, item_ids in map(build_index, block_ids):
                batch_offset = 0
                for texts in iter_blocks(batch):
                    for text_idx, span in _merge_overlapping_matches(
                        index.matches(texts), item_ids
                    ):
                        leaks[batch_offset + text_idx].append(span)
                    batch_offset += len(texts)
            yield pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))

    return search(sanitize_text(text_column))


def _merge_overlapping_matches(
    matches: Iterable[Match], item_ids: list[int | None]
) -> list[tuple[int, dict]]:
    """Merge overlapping matches per text and item, and return (text index, span) pairs."""
    spans, last_span_by_key = [], {}
    for match in sorted(matches, key=lambda match: match.start):
        item_id = item_ids[match.item]
        span = last_span_by_key.get((match.text, item_id))
        if span and match.start <= span["end"]:
            span.update(
                end=max(span["end"], match.end), edits=min(span["edits"], match.edits)
            )
        else:
            span = {
                "item_id": item_id,
                "start": match.start,
                "end": match.end,
                "edits": match.edits,
            }
            last_span_by_key[match.text, item_id] = span
            spans.append((match.text, span))
    return spans
