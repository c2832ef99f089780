import random
from itertools import combinations, product

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tabwright.llm import pigeonhole, queries
from tabwright.llm.simhash import drop_near_duplicates, group_by_simhash
from tests.llm.helpers import (
    collect_by_id,
    reference_components,
    add_conflicting_columns,
)

MASK_64_BITS = (1 << 64) - 1


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_close_pairs(fingerprints, max_distance):
    return {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }


def make_clustered_fingerprints(size=700):
    """Generate fingerprints mixing a dense cluster, values with identical upper 32 bits, and random values."""
    rng = random.Random(5)
    centre = 0xF0F0_1234_5678_9ABC
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(size)
    }
    random_values = {rng.getrandbits(rng.choice([12, 32, 64])) for _ in range(size)}
    return np.array(sorted(cluster | random_values), np.uint64)


@pytest.mark.parametrize(
    "distance, bucket_rows, probe_cost",
    [(2, 1000, 50), (2, 40, 50), (2, 1000, 0.001), (3, 200, 1), (0, 10, 50)],
)
def test_hamming_search_matches_brute_force(
    table, monkeypatch, distance, bucket_rows, probe_cost
):
    monkeypatch.setattr(pigeonhole, "PROBE_COST", probe_cost)
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = table(
        "id long, fingerprint long",
        list(enumerate(fingerprints.view(np.int64).tolist())),
    )
    pairs = pigeonhole.find_hamming_pairs(
        fingerprints_df, distance, sample_rows=300, bucket_rows=bucket_rows
    ).collect()
    assert {tuple(sorted(pair)) for pair in pairs} == brute_force_close_pairs(
        dict(enumerate(fingerprints.tolist())), distance
    )


def test_threshold_allocation_minimises_cost_under_pigeonhole_constraint():
    costs = list(np.random.default_rng(1).random((3, 50, 4)).cumsum(axis=2))
    thresholds, min_costs = pigeonhole.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 0).all()
    for row in range(50):
        total_costs = {
            allocation: sum(cost[row, units] for cost, units in zip(costs, allocation))
            for allocation in product(range(4), repeat=3)
        }
        assert min_costs[row] == pytest.approx(
            min(
                total
                for allocation, total in total_costs.items()
                if sum(allocation) == 3
            )
        )
        assert min_costs[row] == pytest.approx(
            total_costs[tuple(thresholds[:, row] + 1)]
        )


def test_correlated_bits_are_grouped_into_a_skipped_partition():
    noise = np.random.default_rng(2).integers(-(2**63), 2**63, 2_000)
    correlated_mask = sum(1 << bit for bit in range(0, 60, 3))
    sample = np.where(noise & 1, noise | correlated_mask, noise & ~correlated_mask)
    partitions = pigeonhole.choose_partitions(sample, 20_000, distance=2)
    assert set(range(0, 60, 3)) <= set(partitions[0].bits)
    fitted_partitions = [
        pigeonhole._fit_partition(sample, bits, 2)
        for bits in pigeonhole.group_correlated_bits(sample, 3)
    ]
    assert (
        pigeonhole.allocate_thresholds(
            [partition.costs(sample, 10**6) for partition in fitted_partitions]
        )[0][0]
        == -1
    ).all()


def test_large_corpus_uses_wider_partitions():
    sample = np.random.default_rng(3).integers(-(2**63), 2**63, 20_000)
    assert [
        len(pigeonhole.choose_partitions(sample, total_rows, 2))
        for total_rows in (10**6, 3 * 10**10)
    ] == [3, 2]


def test_grouping_of_edge_cases_and_near_duplicates_matches_brute_force(
    documents, prose, nothing_is_small
):
    base_words = prose(900).split()
    edited_texts = [
        " ".join(["edit"] * count + base_words[count:]) for count in range(0, 60, 2)
    ]
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\x0b",
        "a  B",
        "É a b c",
        "é a b c",
        prose(40_000),
        *edited_texts,
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    rows_by_id = collect_by_id(
        group_by_simhash(
            add_conflicting_columns(
                documents(texts), "fingerprint", "id", "component_id"
            )
        )
    )
    assert {
        doc_id: row.fingerprint & MASK_64_BITS for doc_id, row in rows_by_id.items()
    } == fingerprints
    expected = reference_components(
        fingerprints, brute_force_close_pairs(fingerprints, 2)
    )
    assert {doc_id: row.component_id for doc_id, row in rows_by_id.items()} == expected
    assert len(set(expected.values())) < len(set(fingerprints.values()))


def test_deduplication_keeps_one_row_per_group(documents):
    rows = [
        (5, "a b c"),
        (2, "A B C"),
        (2, "A B C"),
        (7, "other words"),
        (None, "a b c"),
        (8, None),
        (9, ""),
    ]
    docs_df = add_conflicting_columns(documents(rows), "row", "rows", "leads")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [0, 2, 7, 8]


def test_empty_input_returns_no_rows(documents):
    assert group_by_simhash(documents([])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    fingerprints = {doc["doc_id"]: plain_fingerprint(doc["text"]) for doc in docs}
    components = reference_components(
        fingerprints, brute_force_close_pairs(fingerprints, 2)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        sorted(map(tuple, queries.near_duplicate_documents(spark, small_dir).collect()))
        == expected
    )
