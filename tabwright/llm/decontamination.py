"""Detect and remove documents that contain benchmark text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.frames import exclude_doc_ids
from tabwright.llm.positional_index import PositionalIndex


def measure_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each document's overlap with n-grams from the benchmark items (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), ``item_ids`` (sorted strings),
    the matched word ``spans`` per item, and ``contaminated``. See ``PositionalIndex.search`` for ``window`` and ``slop``.

    Null or empty text in either table has no words. Every document row produces one output row, even with a null
    or duplicate ID. Item IDs are deduplicated; items with a null ID count towards ``n_hit`` but are omitted from
    ``item_ids``. If the benchmark is empty, no document is flagged. Other columns are ignored.
    """
    index = PositionalIndex.build(docs_df)
    matches_df = (
        index.search(benchmark_df, window, slop)
        .groupBy("segment", "slot")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end", "item_id"))).alias(
                "spans"
            )
        )
    )
    spans = F.coalesce("spans", F.array())
    return (
        index.documents()
        .join(matches_df, ["segment", "slot"], "left")
        .select(
            "doc_id",
            "n_words",
            _span_union_length(spans).alias("n_hit"),
            F.array_sort(F.array_distinct(F.array_compact(spans["item_id"]))).alias(
                "item_ids"
            ),
            spans.alias("spans"),
            (F.size(spans) > 0).alias("contaminated"),
        )
    )


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that match a benchmark n-gram, preserving all columns. Rows sharing an ID are dropped together."""
    return exclude_doc_ids(
        docs_df, PositionalIndex.build(docs_df).search(benchmark_df, window, slop)
    )


def _span_union_length(spans: Column) -> Column:
    """Return the length of the union of ``spans``, which must be sorted by start position."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        word_count = acc["words"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(word_count.alias("words"), max_end.alias("reach"))

    return F.aggregate(spans, F.expr("struct(0L AS words, 0L AS reach)"), merge_span)[
        "words"
    ]
