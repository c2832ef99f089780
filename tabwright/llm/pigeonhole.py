"""Exact Hamming-distance self-join of 64-bit fingerprints using the general pigeonhole principle.

Based on Qin et al. (ICDE 2018): split the bits into partitions and assign partition i a threshold
t_i >= -1, such that sum(t_i + 1) = distance + 1. Any match within the distance of a fingerprint is then
within t_i of it in at least one partition. Thresholds are chosen per fingerprint to minimize cost, so
each fingerprint avoids the partitions in which its bit pattern is frequent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.frames import union_all
from tabwright.operators.joins import join_lookup
from tabwright.storage import checkpoint

FINGERPRINT_BITS = 64
# Candidate counts are estimated from histograms over runs of at most this many bits.
HISTOGRAM_BITS = 11
# Each probe shuffles one row, which costs about as much as verifying this many candidates.
PROBE_COST = 50.0
# Approximate number of probes per output batch.
PROBE_BATCH_SIZE = 1_000_000


@dataclass(frozen=True)
class BitPartition:
    """A subset of the bits. ``nearby[r][v, d]`` is the fraction of fingerprints at distance d from value v of run r."""

    runs: list[np.ndarray]
    nearby: list[np.ndarray]

    @property
    def bits(self) -> list[int]:
        return np.concatenate(self.runs).tolist()

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip between 1 and ``threshold`` of this partition's bits."""
        bit_sets = (
            bits
            for size in range(1, threshold + 1)
            for bits in combinations(self.bits, size)
        )
        return _build_bitmasks(bit_sets)

    def costs(self, fingerprints: np.ndarray, total: int) -> np.ndarray:
        """Estimate each fingerprint's probe and verification cost at thresholds -1, 0, 1 and so on."""
        n_distances = self.nearby[0].shape[1]
        distance_probs = np.tile(np.eye(1, n_distances), (len(fingerprints), 1))
        for run, histogram in zip(self.runs, self.nearby):
            run_probs = histogram[_values(fingerprints, run)]
            distance_probs = np.stack(
                [
                    (distance_probs[:, : d + 1] * run_probs[:, d::-1]).sum(axis=1)
                    for d in range(n_distances)
                ],
                axis=1,
            )
        probe_counts = np.array(
            [math.comb(len(self.bits), d) for d in range(n_distances)]
        )
        return np.pad(
            np.cumsum(total * distance_probs + PROBE_COST * probe_counts, axis=1),
            ((0, 0), (1, 0)),
        )


def find_hamming_pairs(
    fingerprints: DataFrame,
    distance: int,
    sample_rows: int = 20_000,
    bucket_rows: int = 1_000,
) -> DataFrame:
    """Return the ``id`` pairs (``a``, ``b``) of rows whose ``fingerprint`` values differ by at most ``distance`` bits.

    ``fingerprints`` is scanned several times, and its ``fingerprint`` values (bigint) must be unique. The
    output may contain duplicate pairs. The sample is used only for partitioning and cost estimates, and
    buckets larger than ``bucket_rows`` are split losslessly, so neither affects which pairs are found.
    """
    total = fingerprints.count()
    sample = (
        fingerprints.select("fingerprint")
        .orderBy(F.xxhash64("fingerprint"))
        .limit(sample_rows)
        .toArrow()
    )
    partitions = choose_partitions(sample["fingerprint"].to_numpy(), total, distance)

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_index_entries(batch, partitions, total)

    schema = "id long, fingerprint long, part long, key long, indexed boolean, probing boolean"
    entries = fingerprints.select("id", "fingerprint").mapInArrow(
        generate_entries, schema
    )
    entries = entries.select(
        F.xxhash64("part", "key").alias("bucket"),
        "id",
        "fingerprint",
        "indexed",
        "probing",
    )
    entries = _split_skewed_buckets(checkpoint(entries), distance, bucket_rows)
    probes = entries.filter("probing").alias("probe")
    index = entries.filter("indexed").alias("index")
    join_condition = F.expr(
        "probe.bucket = index.bucket AND probe.fingerprint < index.fingerprint"
        f" AND bit_count(probe.fingerprint ^ index.fingerprint) <= {distance}"
    )
    return probes.join(index, join_condition).selectExpr(
        "probe.id AS a", "index.id AS b"
    )


def choose_partitions(
    sample: np.ndarray, total: int, distance: int
) -> list[BitPartition]:
    """Return the lowest-cost partitioning for ``total`` fingerprints. Larger corpora get fewer, wider partitions."""

    def estimate_cost(partitions: list[BitPartition]) -> float:
        search_costs = allocate_thresholds(
            [partition.costs(sample, total) for partition in partitions]
        )[1]
        return search_costs.sum() + PROBE_COST * len(partitions) * len(sample)

    groupings = (
        group_correlated_bits(sample, count) for count in range(1, distance + 2)
    )
    return min(
        (
            [_fit_partition(sample, bits, distance) for bits in groups]
            for groups in groupings
        ),
        key=estimate_cost,
    )


def group_correlated_bits(sample: np.ndarray, count: int) -> list[list[int]]:
    """Split the bits into ``count`` evenly sized groups, greedily grouping the most correlated bits.

    This concentrates skew in a few partitions, which fingerprints with hot keys can then skip.
    """
    signs = 2.0 * ((sample[:, None] >> np.arange(FINGERPRINT_BITS)) & 1) - 1
    affinity = np.abs(signs.T @ signs) * (1 - np.eye(FINGERPRINT_BITS))
    remaining_bits = list(range(FINGERPRINT_BITS))
    groups = []
    for size in map(len, np.array_split(remaining_bits, count)):
        group: list[int] = []
        for _ in range(size):
            group.append(
                remaining_bits.pop(
                    int(
                        affinity[np.ix_(remaining_bits, group or remaining_bits)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal thresholds per partition and fingerprint, and their cost, using dynamic programming.

    ``costs[i][f, u]`` is the cost of threshold u - 1 for fingerprint f in partition i. Across partitions,
    the u values must sum to the last column index.
    """
    n_fingerprints, n_budgets = costs[0].shape
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            min_costs[:, budget::-1] + partition_costs[:, : budget + 1]
            for budget in range(n_budgets)
        ]
        backpointers.append(
            np.stack([option.argmin(axis=1) for option in options], axis=1)
        )
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
    remaining_budget = np.full(n_fingerprints, n_budgets - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[np.arange(n_fingerprints), remaining_budget])
        remaining_budget = remaining_budget - allocations[-1]
    return np.stack([remaining_budget, *reversed(allocations)]) - 1, min_costs[:, -1]


def _fit_partition(sample: np.ndarray, bits: list[int], distance: int) -> BitPartition:
    runs = np.array_split(bits, math.ceil(len(bits) / HISTOGRAM_BITS))
    histograms = []
    for run in runs:
        values = np.arange(1 << len(run))
        histogram = np.zeros((len(values), distance + 1))
        histogram[:, 0] = np.bincount(
            _values(sample, run), minlength=len(values)
        ) / max(len(sample), 1)
        for bit in range(len(run)):
            histogram[:, 1:] += histogram[values ^ (1 << bit), :-1]
        histograms.append(histogram)
    return BitPartition(runs, histograms)


def _values(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return ((fingerprints[:, None] >> bits) & 1) @ (1 << np.arange(len(bits)))


def _build_bitmasks(bit_sets) -> np.ndarray:
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _generate_index_entries(
    batch: pa.RecordBatch, partitions: list[BitPartition], total: int
) -> Iterator[pa.RecordBatch]:
    """Yield an index entry per fingerprint and partition, plus probe entries for keys within its threshold."""
    fingerprints = batch["fingerprint"].to_numpy()
    thresholds = allocate_thresholds(
        [partition.costs(fingerprints, total) for partition in partitions]
    )[0]

    def build_batch(row_indices: np.ndarray, **columns) -> pa.RecordBatch:
        extra_columns = {
            name: np.full(len(row_indices), values) for name, values in columns.items()
        }
        return pa.record_batch(
            {
                "id": batch["id"].take(row_indices),
                "fingerprint": fingerprints[row_indices],
            }
            | extra_columns
        )

    for partition_id, (partition, partition_thresholds) in enumerate(
        zip(partitions, thresholds)
    ):
        keys = fingerprints & _build_bitmasks([partition.bits])
        yield build_batch(
            np.arange(len(fingerprints)),
            part=partition_id,
            key=keys,
            indexed=True,
            probing=partition_thresholds >= 0,
        )
        for threshold in np.unique(partition_thresholds[partition_thresholds > 0]):
            flip_masks = partition.flips(threshold)
            probe_indices = np.flatnonzero(partition_thresholds == threshold)
            for row_indices in np.array_split(
                probe_indices,
                math.ceil(len(probe_indices) * len(flip_masks) / PROBE_BATCH_SIZE),
            ):
                probe_keys = (keys[row_indices, None] ^ flip_masks).ravel()
                yield build_batch(
                    row_indices.repeat(len(flip_masks)),
                    part=partition_id,
                    key=probe_keys,
                    indexed=False,
                    probing=True,
                )


def _split_skewed_buckets(
    entries: DataFrame, distance: int, bucket_rows: int
) -> DataFrame:
    """Split oversized buckets by reapplying the pigeonhole principle to their varying bits, until none can be split."""
    finalized_dfs = []
    while True:
        skewed_buckets = checkpoint(
            entries.groupBy("bucket")
            .agg(
                F.count("*").alias("size"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .filter((F.col("size") > bucket_rows) & (F.bit_count("varying") > distance))
            .select(
                "bucket",
                _split_mask_round_robin(F.col("varying"), distance + 1).alias("masks"),
            )
        )
        if skewed_buckets.isEmpty():
            return union_all([*finalized_dfs, entries])
        entries_with_masks = join_lookup(entries, skewed_buckets, ["bucket"])
        finalized_dfs.append(entries_with_masks.filter("masks IS NULL").drop("masks"))
        exploded = entries_with_masks.select("*", F.explode("masks").alias("mask"))
        sub_bucket = F.expr("xxhash64(bucket, mask, fingerprint & mask)")
        entries = checkpoint(
            exploded.withColumn("bucket", sub_bucket).drop("masks", "mask")
        )


def _split_mask_round_robin(mask: Column, n_masks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across an array of ``n_masks`` masks."""
    set_bits = F.filter(
        F.lit(_build_bitmasks([bit] for bit in range(FINGERPRINT_BITS))),
        lambda bit: mask.bitwiseAND(bit) != 0,
    )

    def build_submask(mask_index: Column) -> Column:
        assigned_bits = F.filter(set_bits, lambda _, i: i % n_masks == mask_index)
        return F.aggregate(
            assigned_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_masks - 1)), build_submask)
