"""Pack pieces of documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import math
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.errors import DataError
from tabwright.llm.batches import expand_counts
from tabwright.llm.bin_completion import solve_bin_packing
from tabwright.llm.frames import materialize, unique_column_name
from tabwright.storage import checkpoint

# Minimum search budget per shard, so that small shards are usually solved optimally.
BASE_SEARCH_STEPS = 200_000
# Number of shards that pool their least-filled sequences. Each contributes 1/N of its pieces, so a pool is shard-sized.
POOLED_SHARDS = 8
PLACEMENT_SCHEMA = (
    "row long, length long, shard long, sequence_id long, offset long, pooled boolean"
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    shard_pieces: int = 50_000,
    steps_per_piece: int = 10,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece by its ``length``, filling sequences contiguously from 0.

    A full-length piece gets its own sequence. The rest are hash-partitioned into shards of about
    ``shard_pieces``, regardless of source or content, and each shard is packed by bin completion. The
    least-filled sequences of several shards are then pooled and repacked if that saves a sequence. This
    repeats on the pools until only one remains. The solver sees only lengths. ``steps_per_piece`` limits
    its search effort but never affects which pieces are packed.

    Existing ``sequence_id`` and ``offset`` columns are overwritten and all others are preserved. Duplicate
    rows count as separate pieces, and pieces of equal length are placed in storage order. Empty input
    returns no rows. Raises ``DataError`` if a length is null or not between 1 and ``capacity``.
    """
    row_id_col = unique_column_name(pieces, "row")
    # Materialize the generated row IDs so that they stay stable across multiple reads.
    pieces_with_id = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        ),
        "pieces",
    )
    is_short = F.col("length").between(1, capacity - 1)
    is_full = F.col("length") == capacity
    n_short, n_full, n_pieces = pieces_with_id.agg(
        F.count_if(is_short), F.count_if(is_full), F.count("*")
    ).first()
    if n_short + n_full < n_pieces:
        raise DataError(
            f"{n_pieces - n_short - n_full} pieces have no length between 1 and {capacity}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _repack_shard(
            shard, capacity, BASE_SEARCH_STEPS + steps_per_piece * shard.num_rows
        )

    n_shards = max(1, math.ceil(n_short / shard_pieces))
    short_pieces = pieces_with_id.filter(is_short)
    singleton_placement = {
        "sequence_id": F.col(row_id_col),
        "offset": F.lit(0).cast("long"),
    }
    sharded = short_pieces.select(
        row_id_col,
        F.col("length").cast("long"),
        F.pmod(F.xxhash64(row_id_col), F.lit(n_shards)).alias("shard"),
    )
    placements = (
        sharded.withColumns(singleton_placement)
        .withColumnRenamed(row_id_col, "row")
        .groupBy("shard")
        .applyInArrow(pack_shard, PLACEMENT_SCHEMA)
    )
    finalized_dfs = []
    while n_shards > 1:
        placements = checkpoint(placements)
        n_shards = math.ceil(n_shards / POOLED_SHARDS)
        finalized_dfs.append(placements.filter("NOT pooled"))
        pools = placements.filter("pooled").withColumn(
            "shard", F.col("shard") % n_shards
        )
        placements = pools.groupBy("shard").applyInArrow(pack_shard, PLACEMENT_SCHEMA)
    placements = reduce(DataFrame.unionByName, finalized_dfs, placements).select(
        F.col("row").alias(row_id_col), "sequence_id", "offset"
    )
    full_pieces = pieces_with_id.filter(is_full).withColumns(singleton_placement)
    return full_pieces.unionByName(
        short_pieces.join(placements.hint("shuffle_hash"), row_id_col)
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_documents`` output into one row per sequence: ``token_ids``, ``doc_ids``, ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _repack_shard(shard: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    """Repack a shard of complete sequences if that reduces their number, and return ``PLACEMENT_SCHEMA`` rows."""
    shard = shard.sort_by([("length", "ascending"), ("row", "ascending")])
    row_ids, lengths, sequence_ids, offsets = (
        shard[name].to_numpy() for name in ("row", "length", "sequence_id", "offset")
    )
    bins = solve_bin_packing(lengths, capacity, max_steps)
    if len(bins) < np.count_nonzero(offsets == 0):
        sequence_ids, offsets = _assign_placements(row_ids, bins)
    columns = [
        row_ids,
        lengths,
        shard["shard"],
        sequence_ids,
        offsets,
        _mark_underfilled_sequences(sequence_ids, lengths),
    ]
    return pa.table(
        columns, names=["row", "length", "shard", "sequence_id", "offset", "pooled"]
    )


def _mark_underfilled_sequences(
    sequence_ids: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a mask of the pieces to pool. Ties favour sequences with many small pieces, which fill gaps best."""
    _, sequence_indices, piece_counts = np.unique(
        sequence_ids, return_inverse=True, return_counts=True
    )
    order = np.lexsort((-piece_counts, np.bincount(sequence_indices, lengths)))
    preceding_counts = np.cumsum(piece_counts[order]) - piece_counts[order]
    return np.isin(
        sequence_indices, order[preceding_counts < len(sequence_ids) / POOLED_SHARDS]
    )


def _assign_placements(
    row_ids: np.ndarray, bins: list
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence ID (the bin's first row ID) and offset of each row. ``row_ids`` must be sorted by length."""
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    row_id_by_slot = np.empty_like(row_ids)
    slots = np.argsort(lengths, kind="stable")
    row_id_by_slot[slots] = row_ids
    first_in_bin = (
        np.arange(len(lengths))
        - expand_counts(np.fromiter(map(len, bins), np.int64))[1]
    )
    global_offsets = np.cumsum(lengths) - lengths
    return (
        row_id_by_slot[first_in_bin][slots],
        (global_offsets - global_offsets[first_in_bin])[slots],
    )
