"""A positional inverted index over a corpus, with exact phrase and proximity search.

The corpus is split into segments of whole documents, and the index stores one posting list per segment
and term. Segment size therefore bounds each posting list regardless of term frequency, and all the
posting lists for a phrase in a segment are intersected in a single task.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabwright.llm import batches
from tabwright.llm.frames import select_id_and_text, materialize
from tabwright.operators.frames import union_all
from tabwright.storage import checkpoint

SEGMENT_BYTES = 8 * 1024 * 1024
# Queries are processed in blocks of about this much text to limit the broadcast size.
BLOCK_BYTES = 4 * 1024 * 1024
# Number of candidate positions that a task evaluates per batch.
MAX_CANDIDATES = 500_000

# Each row is either a term (delta-encoded positions in ``gaps``) or a document (``slot`` is its index in the segment).
INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "gaps": pa.binary(),
        "slot": pa.int64(),
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
    }
)
MATCH_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "slot": pa.int64(),
        "doc_id": pa.int64(),
        "item_id": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index that can be built once and searched for any number of benchmarks."""

    rows: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PositionalIndex:
        """Index all words in ``docs`` in one pass without a shuffle, writing to a new ``path`` or the shared directory."""

        def index_partition(
            partition: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_ids = count(TaskContext.get().partitionId() << 32)
            for batch in partition:
                for segment_slice in batches.slice_by_bytes(
                    batch["text"], segment_bytes
                ):
                    yield from _index_segment(next(segment_ids), batch[segment_slice])

        index_rows = select_id_and_text(docs).mapInArrow(
            index_partition, from_arrow_schema(INDEX_SCHEMA)
        )
        return cls(materialize(index_rows, "postings", path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an index previously written to ``path``."""
        return cls(spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for each indexed document, keyed by ``segment`` and ``slot``."""
        return self.rows.where("term IS NULL").select(
            "segment", "slot", "doc_id", "n_words"
        )

    def search(
        self,
        items: DataFrame,
        window: int = 10,
        slop: int = 0,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Find where sliding windows of ``items`` (``item_id``, ``text``) occur in the documents.

        A window is ``window`` consecutive words of an item, or the whole item if it is shorter. It matches
        where a document contains its words in order, with at most ``slop`` intervening words in total.
        Returns the word spans [``start``, ``end``) covered by each item's matches in each document.
        """
        items = items.select(
            F.col("item_id").cast("string"), F.col("text").cast("string")
        )
        total_bytes = (
            items.agg(
                F.sum(F.octet_length("text") + batches.ROW_OVERHEAD_BYTES)
            ).first()[0]
            or 1
        )
        n_blocks = math.ceil(total_bytes / block_bytes)
        items = items.where(F.col("text").isNotNull()).distinct()
        item_block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        blocks = (
            items.where(item_block_id == block_id).toArrow()
            for block_id in range(n_blocks)
        )
        return union_all(self._search_block(block, window, slop) for block in blocks)

    def _search_block(self, items: pa.Table, window: int, slop: int) -> DataFrame:
        spark = self.rows.sparkSession
        words, item_indices = batches.split_words(
            items["text"].combine_chunks(), batches.ALPHANUMERIC_TABLE
        )
        encoded_words = words.dictionary_encode()
        windows, window_to_item = _build_windows(
            encoded_words.indices.to_numpy(), np.bincount(item_indices), window
        )
        broadcast_query = spark.sparkContext.broadcast(
            (encoded_words.dictionary, windows, window_to_item, items["item_id"])
        )

        def search_segment(segment: pa.Table) -> pa.Table:
            return _search_segment(segment, *broadcast_query.value, slop)

        query_terms = spark.createDataFrame(
            pa.table(
                {
                    "wanted": pa.chunked_array(
                        [encoded_words.dictionary, [None]], pa.string()
                    )
                }
            )
        )
        filtered_index = self.rows.join(
            F.broadcast(query_terms), F.expr("term <=> wanted"), "left_semi"
        )
        matches = checkpoint(
            filtered_index.groupBy("segment").applyInArrow(
                search_segment, from_arrow_schema(MATCH_SCHEMA)
            )
        )
        broadcast_query.unpersist()
        return matches


def _index_segment(segment_id: int, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words, doc_indices = batches.split_words(docs["text"], batches.ALPHANUMERIC_TABLE)
    encoded_words = words.dictionary_encode()
    term_ids = encoded_words.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))) & 0xFFFFFFFF
    term_counts = np.bincount(term_ids)
    list_offsets = np.cumsum(term_counts) - term_counts
    gaps = np.diff(positions, prepend=0)
    gaps[list_offsets] = positions[list_offsets]

    def build_batch(n_rows: int, **columns) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(n_rows, field.type) for field in INDEX_SCHEMA
        }
        return pa.record_batch(
            null_columns | columns | {"segment": np.full(n_rows, segment_id)},
            schema=INDEX_SCHEMA,
        )

    n_words = np.bincount(doc_indices, minlength=len(docs))
    yield build_batch(
        len(docs), slot=np.arange(len(docs)), doc_id=docs["doc_id"], n_words=n_words
    )
    yield build_batch(
        len(term_counts),
        term=encoded_words.dictionary,
        gaps=batches.pack_int32_arrays(gaps, term_counts),
    )


def _build_windows(
    term_ids: np.ndarray, item_lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term IDs of each sliding window, padded with -1, and the index of its item."""
    item_indices, window_starts = batches.expand_counts(
        np.maximum(item_lengths - window + 1, item_lengths > 0)
    )
    positions = window_starts[:, None] + np.arange(
        min(window, item_lengths.max(initial=1))
    )
    item_offsets = np.cumsum(item_lengths) - item_lengths
    return (
        np.where(
            positions < item_lengths[item_indices, None],
            term_ids.take(item_offsets[item_indices, None] + positions, mode="clip"),
            -1,
        ),
        item_indices,
    )


class _PostingLists:
    """A segment's posting lists as one sorted array of ``term_id << 32 | position``, with a sentinel at each end."""

    def __init__(self, term_rows: pa.Table, vocabulary: pa.Array):
        term_ids = (
            pc.index_in(term_rows["term"], vocabulary).to_numpy().astype(np.int64)
        )
        order = np.argsort(term_ids)
        gaps = term_rows["gaps"].combine_chunks().take(order)
        self.sizes = np.zeros(len(vocabulary), np.int64)
        self.sizes[term_ids[order]] = batches.byte_lengths(gaps) // 4
        self.heads = np.cumsum(self.sizes) - self.sizes
        prefix_sums = np.concatenate(
            [
                [0],
                np.cumsum(
                    np.frombuffer(batches.join_bytes(gaps), "<u4"), dtype=np.int64
                ),
            ]
        )
        base_keys = (np.arange(len(vocabulary)) << 32) - prefix_sums[self.heads]
        self.keys = np.concatenate(
            [
                [-(1 << 62)],
                prefix_sums[1:] + np.repeat(base_keys, self.sizes),
                [1 << 62],
            ]
        )

    def occurrences(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``term_ids`` and the position of every occurrence of the given terms."""
        term_indices, posting_indices = batches.expand_counts(self.sizes[term_ids])
        return (
            term_indices,
            self.keys[1 + self.heads[term_ids][term_indices] + posting_indices]
            & 0xFFFFFFFF,
        )

    def first_from(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the position, or a value past the segment end if none."""
        base_keys = term_ids.astype(np.int64) << 32
        return self.keys[np.searchsorted(self.keys, base_keys + positions)] - base_keys

    def last_before(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence before the position, or a large negative value if none."""
        base_keys = term_ids.astype(np.int64) << 32
        return (
            self.keys[np.searchsorted(self.keys, base_keys + positions) - 1] - base_keys
        )


def _search_segment(
    segment: pa.Table,
    vocabulary: pa.Array,
    windows: np.ndarray,
    window_to_item: np.ndarray,
    item_ids: pa.ChunkedArray,
    slop: int,
) -> pa.Table:
    docs = segment.filter(segment["term"].is_null()).sort_by("slot")
    postings = _PostingLists(segment.filter(segment["term"].is_valid()), vocabulary)
    doc_ends = np.cumsum(docs["n_words"].to_numpy())
    doc_starts = doc_ends - docs["n_words"].to_numpy()
    # Treat the padding in short windows as the most frequent term so that it is checked last.
    term_counts = np.append(postings.sizes, 1 << 32)[windows]
    candidate_windows = np.flatnonzero(term_counts.all(axis=1))

    match_tables = [MATCH_SCHEMA.empty_table()]
    for batch_slice in batches.slice_by_weight(
        term_counts[candidate_windows].min(axis=1), MAX_CANDIDATES // (slop + 1)
    ):
        window_batch = candidate_windows[batch_slice]
        window_indices, starts = _intersect_postings(
            postings,
            windows[window_batch],
            np.argsort(term_counts[window_batch], axis=1),
            slop,
        )
        slots = np.searchsorted(doc_ends, starts, side="right")
        ends = _find_match_ends(
            postings,
            windows[window_batch[window_indices]],
            starts,
            doc_ends[slots],
            slop,
        )
        spans = np.stack(
            [window_to_item[window_batch[window_indices]], slots, starts, ends]
        )
        item_indices, slots, starts, ends = _merge_spans(spans[:, ends > starts])
        columns = {
            name: docs[name].take(slots) for name in ("segment", "slot", "doc_id")
        }
        columns.update(
            item_id=item_ids.take(item_indices),
            start=starts - doc_starts[slots],
            end=ends - doc_starts[slots],
        )
        match_tables.append(pa.table(columns, schema=MATCH_SCHEMA))
    return pa.concat_tables(match_tables).combine_chunks()


def _intersect_postings(
    postings: _PostingLists,
    windows: np.ndarray,
    offsets_by_frequency: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (window index, start) pairs where each term occurs at most ``slop`` positions after its expected offset."""
    anchor_offsets = offsets_by_frequency[:, 0]
    window_indices, positions = postings.occurrences(
        windows[np.arange(len(windows)), anchor_offsets]
    )
    starts = (positions - anchor_offsets[window_indices])[:, None] - np.arange(slop + 1)
    window_indices = np.broadcast_to(window_indices[:, None], starts.shape)[starts >= 0]
    starts = starts[starts >= 0]
    for column in offsets_by_frequency.T[1:]:
        offsets = column[window_indices]
        term_ids = windows[window_indices, offsets]
        is_match = (term_ids < 0) | (
            postings.first_from(term_ids, starts + offsets) <= starts + offsets + slop
        )
        window_indices = window_indices[is_match]
        starts = starts[is_match]
    return window_indices, starts


def _find_match_ends(
    postings: _PostingLists,
    windows: np.ndarray,
    starts: np.ndarray,
    doc_ends: np.ndarray,
    slop: int,
) -> np.ndarray:
    """Return the end of the longest match from each start within its document, or -1 if there is no match."""
    lengths = (windows >= 0).sum(axis=1)
    if slop == 0:
        return np.where(starts + lengths <= doc_ends, starts + lengths, -1)
    max_ends = np.minimum(starts + lengths + slop, doc_ends)
    positions = np.where(
        postings.first_from(windows[:, 0], starts) == starts, starts, max_ends
    )
    for term_ids in windows.T[1:]:
        positions = np.where(
            term_ids < 0,
            positions,
            np.minimum(postings.first_from(term_ids, positions + 1), max_ends),
        )
    last_term_ids = windows[np.arange(len(windows)), lengths - 1]
    return np.where(
        positions < max_ends,
        np.where(lengths > 1, postings.last_before(last_term_ids, max_ends), starts)
        + 1,
        -1,
    )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans of the same item. Each column of ``spans`` is (item, slot, start, end)."""
    spans = spans[:, np.lexsort((spans[2], spans[0]))]
    starts, ends = spans[2:] + (spans[0] << 32)
    group_starts = np.flatnonzero(
        starts >= np.concatenate([[0], np.maximum.accumulate(ends)])[:-1]
    )
    return np.vstack(
        [spans[:3, group_starts], np.maximum.reduceat(spans[3], group_starts)]
    )
