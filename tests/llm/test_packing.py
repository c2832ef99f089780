import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tabwright.errors import DataError
from tabwright.llm import queries
from tabwright.llm.bin_completion import (
    SearchState,
    best_fit_decreasing,
    generate_completions,
    solve_bin_packing,
)
from tabwright.llm.packing import pack_pieces, assemble_sequences
from tabwright.llm.tokenization import tokenize_documents
from tests.llm.helpers import add_conflicting_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's 12,5 o'clock... e.g.,x ,.a",
    "ΟΔΟΣ İstanbul é ́a b c\x1cd 日本語 🙂",
    "a<|endoftext|>b. \x01 \x00",
    "x" * 3000,
]


def brute_force_min_bins(sizes, capacity):
    best = [(1, 0)] + [(len(sizes) + 1, 0)] * ((1 << len(sizes)) - 1)
    for packed_mask in range(1 << len(sizes)):
        num_bins, load = best[packed_mask]
        for index, size in enumerate(sizes):
            candidate = (
                (num_bins, load + size)
                if load + size <= capacity
                else (num_bins + 1, size)
            )
            if not packed_mask >> index & 1:
                best[packed_mask | 1 << index] = min(
                    best[packed_mask | 1 << index], candidate
                )
    return best[-1][0]


def assert_contiguous_packing(rows, capacity):
    by_sequence = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        by_sequence[row.sequence_id].append(row)
    for pieces in by_sequence.values():
        end_offsets = list(accumulate(piece.length for piece in pieces))
        assert [piece.offset for piece in pieces] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= capacity
    return len(by_sequence)


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng, num_improved = random.Random(3), 0
    for _ in range(400):
        capacity = rng.randint(10, 60)
        low, high = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(1, 10))]
        bins = solve_bin_packing(np.array(sizes), capacity, steps=10**6)
        assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
        assert max(map(sum, bins)) <= capacity
        assert len(bins) == brute_force_min_bins(sizes, capacity)
        num_improved += len(bins) < len(
            best_fit_decreasing(SearchState(np.array(sizes), capacity))
        )
    assert num_improved >= 5


def test_generates_only_undominated_completions():
    state = SearchState(np.array([60, 35, 20, 18, 12, 3]), 100, steps=10**6)
    assert list(generate_completions(state, most_waste=100)) == [
        (60, 20, 18),
        (60, 35, 3),
    ]
    assert state.pieces == 6


def test_falls_back_to_best_fit_without_search_budget():
    sizes = np.array([4, 4, 3, 3, 3, 3])
    assert (
        len(solve_bin_packing(sizes, 10, steps=0)),
        len(solve_bin_packing(sizes, 10, steps=100)),
    ) == (3, 2)


@pytest.mark.parametrize(
    "name, by_word",
    [("word_bpe_49k", True), ("word_bpe_49k", False), ("byte_bpe_50k", False)],
)
def test_pieces_match_tokenizer_output(documents, prose, tokenizer_dir, name, by_word):
    path = f"{tokenizer_dir}/{name}.json"
    texts = [*EDGE_CASE_TEXTS, prose(60_000)]
    rows = sorted(
        tokenize_documents(
            add_conflicting_columns(documents(texts), "piece", "length"),
            path,
            50,
            7,
            by_word,
        ).collect()
    )
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        doc_pieces = [
            (row.start, np.frombuffer(row.token_ids, "<u4").tolist())
            for row in rows
            if row.doc_id == doc_id
        ]
        assert doc_pieces == [
            (start, token_ids[start : start + 50])
            for start in range(0, len(token_ids), 50)
        ]


def test_by_word_rejects_whitespace_preserving_tokenizer(documents, tokenizer_dir):
    with pytest.raises(ValueError, match="independently"):
        tokenize_documents(
            documents(["a"]), f"{tokenizer_dir}/byte_bpe_50k.json", by_word=True
        )


def test_sharded_packing_preserves_duplicate_rows_and_extra_columns(table):
    lengths = [(i % 7, 1 + i * 37 % 64) for i in range(900)] + [(None, 64)] * 3
    pieces_df = add_conflicting_columns(
        table("doc_id long, length long", lengths),
        "row",
        "shard",
        "offset",
        "sequence_id",
    )
    rows = pack_pieces(pieces_df, capacity=64, shard_pieces=300).collect()
    assert sorted((row.doc_id or 0, row.length) for row in rows) == sorted(
        (doc_id or 0, size) for doc_id, size in lengths
    )
    assert {(row.row[0], row.shard[0]) for row in rows} == {("clash", "clash")}
    assert (
        assert_contiguous_packing(rows, 64)
        <= 1.05 * sum(size for _, size in lengths) / 64
    )


@pytest.mark.parametrize("shard_pieces", [150, 40])
def test_repacks_underfilled_sequences_across_shards(table, shard_pieces):
    lengths = [(i, 1 + i * 37 % 23) for i in range(900)]
    rows = pack_pieces(
        table("doc_id long, length int", lengths),
        capacity=64,
        shard_pieces=shard_pieces,
    ).collect()
    assert sorted((row.doc_id, row.length) for row in rows) == lengths
    assert assert_contiguous_packing(rows, 64) == -(
        -sum(size for _, size in lengths) // 64
    )


def test_assembled_sequences_contain_piece_token_ids(documents, prose, tokenizer_dir):
    docs_df = documents(
        [
            (1, "same"),
            (1, "same"),
            (None, None),
            *((5, prose(size)) for size in range(40)),
        ]
    )
    packed_df = pack_pieces(
        tokenize_documents(docs_df, f"{tokenizer_dir}/word_bpe_49k.json", 32), 32
    )
    tokens_by_sequence = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert all(
        tokens_by_sequence[row.sequence_id][4 * row.offset :].startswith(row.token_ids)
        for row in pieces
    )
    assert sum(map(len, tokens_by_sequence.values())) == 4 * sum(
        row.length for row in pieces
    )
    assert [row.doc_id for row in pieces].count(1) == 2


def test_empty_input_returns_no_pieces(documents):
    assert pack_pieces(queries.tokenize_with_checksums(documents([]))).collect() == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(table, length):
    with pytest.raises(DataError):
        pack_pieces(table("length long", [(3,), (length,)]), capacity=10)


def test_query_packs_near_lower_bound_with_correct_checksums(
    spark, small_dir, tokenizer_dir
):
    rows = queries.packed_pieces(spark, small_dir).collect()
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    expected = []
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        token_ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            expected.append(
                (
                    doc["doc_id"],
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    assert sorted(tuple(row)[:5] for row in rows) == sorted(expected)
    assert (
        assert_contiguous_packing(rows, 2048)
        <= SearchState(np.array([row.length for row in rows]), 2048).fewest_bins() + 1
    )
