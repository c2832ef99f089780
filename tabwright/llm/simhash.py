"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm import batches
from tabwright.llm.components import connected_components
from tabwright.llm.frames import select_id_and_text, unique_column_name, exclude_doc_ids
from tabwright.llm.pigeonhole import find_hamming_pairs
from tabwright.operators.joins import join_lookup
from tabwright.storage import checkpoint

SEED = 42
# Maximum number of shingles hashed per batch. Only very long texts reach this limit.
HASH_BATCH_SIZE = 500_000
BYTE_TO_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash (bigint) of the full text.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than half of
    the XXH64 hashes of the space-joined shingles, including duplicates. A text shorter than
    ``shingle_words`` words forms a single shingle. Text that is null or has no words has fingerprint 0.
    """
    return batches.map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the connected component.

    Fingerprints match at a Hamming distance of at most ``max_distance``, with no false negatives. They are
    deduplicated before the search, so a group of exact duplicates costs the same as one document.

    Returns one row per input row. Null and empty texts are matched like any other, and rows with the same
    id belong to the same component. Rows with a null id are excluded from matching and get a null
    component. Other columns are ignored.
    """
    fingerprints_df = select_id_and_text(docs).select(
        "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    fingerprints_df = checkpoint(fingerprints_df)
    distinct_df = checkpoint(
        fingerprints_df.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    )
    components_df = connected_components(
        find_hamming_pairs(distinct_df, max_distance)
    ).withColumnRenamed("node", "id")
    duplicates_df = checkpoint(
        distinct_df.join(components_df, "id", "left")
        .filter("copies > 1 OR component_id IS NOT NULL")
        .select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    )
    component_id = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")
    )
    return join_lookup(fingerprints_df, duplicates_df, ["fingerprint"]).select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each ``group_by_simhash`` component, with all its columns.

    If several rows share that id, keep one with the lexicographically smallest text. Rows with a null id
    are always kept.
    """
    groups_df = group_by_simhash(docs, shingle_words, max_distance).dropna()
    duplicate_ids_df = checkpoint(
        groups_df.groupBy("doc_id")
        .agg(
            F.expr("bool_or(doc_id = component_id) AS leads"),
            F.count("*").alias("rows"),
        )
        .filter("NOT leads OR rows > 1")
    )
    unique_df = exclude_doc_ids(docs, duplicate_ids_df)
    tied_ids_df = duplicate_ids_df.filter("leads")
    if tied_ids_df.isEmpty():
        return unique_df
    row_col = unique_column_name(docs, "row")
    min_text_row = F.min_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias(row_col)
    return unique_df.unionByName(
        docs.join(tied_ids_df, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(min_text_row)
        .select(f"{row_col}.*")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, text_indices = batches.split_words(texts, batches.LOWERCASE_TABLE)
    n_words = np.bincount(text_indices, minlength=len(texts))
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices, shingle_positions = batches.expand_counts(n_shingles)
    start_words = (np.cumsum(n_words) - n_words)[text_indices] + shingle_positions
    offsets = np.concatenate([[0], np.cumsum(batches.byte_lengths(words) + 1)])
    starts = offsets[start_words]
    ends = offsets[start_words + np.minimum(n_words, shingle_words)[text_indices]] - 1
    content = batches.join_bytes(words, b" ")

    bit_counts = np.zeros((len(texts), 8, 8))
    for chunk in (
        slice(i, i + HASH_BATCH_SIZE)
        for i in range(0, len(text_indices), HASH_BATCH_SIZE)
    ):
        shingles = [
            content[start:end]
            for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
        )
        # Per-byte histograms take 8 passes, whereas counting each bit would take 64.
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            byte_counts = np.bincount(
                text_indices[chunk] * 256 + byte_values, minlength=len(texts) * 256
            )
            bit_counts[:, byte_index] += byte_counts.reshape(-1, 256) @ BYTE_TO_BITS
    majority = 2 * bit_counts.reshape(-1, 64) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
