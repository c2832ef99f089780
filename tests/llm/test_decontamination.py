import re
from itertools import combinations

import duckdb
import pytest

from tabwright.llm import queries
from tabwright.llm.decontamination import measure_contamination, decontaminate
from tabwright.llm.positional_index import PositionalIndex
from tabwright.queries import get_equivalent_sql
from tests.llm.helpers import collect_by_id, add_conflicting_columns

ITEMS_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_matched_words(text, item, window, slop):
    """Return the word positions covered by a match, checking every combination of positions for each n-gram."""
    doc_terms = words(text)
    item_terms = words(item)
    matched_positions = set()
    size = min(window, len(item_terms))
    ngrams = {
        tuple(item_terms[pos : pos + size]) for pos in range(len(item_terms) - size + 1)
    }
    for start in range(len(doc_terms) if item_terms else 0):
        for rest in combinations(
            range(start + 1, min(start + size + slop, len(doc_terms))), size - 1
        ):
            if tuple(doc_terms[pos] for pos in (start, *rest)) in ngrams:
                matched_positions.update(range(start, max((start, *rest)) + 1))
    return matched_positions


@pytest.mark.parametrize("window, slop", [(4, 0), (5, 2), (1, 1)])
def test_search_across_segments_and_blocks_matches_brute_force(
    documents, table, prose, window, slop
):
    texts = [None, "", *(prose(size, vocabulary=5) for size in range(50))]
    items = [
        None,
        "...",
        "ba ba ba ba ba ba",
        "absent",
        *(prose(size, vocabulary=5) for size in range(1, 9)),
    ]
    index = PositionalIndex.build(documents(texts), segment_bytes=2_000)
    spans = index.search(
        table(ITEMS_SCHEMA, list(enumerate(items))), window, slop, block_bytes=2_000
    ).collect()
    actual = {
        (span.doc_id, int(span.item_id), pos)
        for span in spans
        for pos in range(span.start, span.end)
    }
    assert actual == {
        (doc_id, item_id, pos)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for pos in brute_force_matched_words(text, item, window, slop)
    }


def test_saved_index_can_be_loaded(spark, documents, table, tmp_path):
    PositionalIndex.build(documents(["one two three"]), str(tmp_path / "index"))
    match = (
        PositionalIndex.load(spark, str(tmp_path / "index"))
        .search(table(ITEMS_SCHEMA, [(4, "Two, THREE!")]))
        .first()
    )
    assert (match.doc_id, match.item_id, match.start, match.end) == (0, "4", 1, 3)


def test_contamination_report_handles_edge_cases(documents, table, prose):
    texts = [None, "", "A_b c;d É e", "é e", f"{prose(300_000)} a b c", "only nameless"]
    benchmark = table(
        ITEMS_SCHEMA,
        [(10, "a b c"), (10, "a b c"), (9, "b c d"), (3, "É e"), (None, "nameless")],
    )
    docs = add_conflicting_columns(
        documents(texts), "segment", "n_words", "item_id", "spans"
    )
    report = collect_by_id(
        measure_contamination(
            docs, add_conflicting_columns(benchmark, "doc_id", "term")
        )
    )
    assert [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for _, row in sorted(report.items())
    ] == [
        (0, 0, [], False),
        (0, 0, [], False),
        (6, 6, ["10", "3", "9"], True),
        (2, 0, [], False),
        (300_003, 3, ["10"], True),
        (2, 1, [], True),
    ]


def test_phrase_does_not_match_across_document_boundaries(documents, table):
    docs = documents(["x a b", "c y"]).coalesce(1).sortWithinPartitions("doc_id")
    assert not any(
        row.contaminated
        for row in measure_contamination(
            docs, table(ITEMS_SCHEMA, [(1, "a b c")]), slop=1
        ).collect()
    )


def test_duplicate_and_null_ids_are_reported_per_row_and_removed_by_id(
    documents, table
):
    docs = documents(
        [(1, "a b"), (1, "a b"), (1, "z"), (None, "a b"), (2, "z"), (2, "z")]
    )
    benchmark = table(ITEMS_SCHEMA, [(1, "a b")])
    assert sorted(
        row.n_hit for row in measure_contamination(docs, benchmark).collect()
    ) == [0, 0, 0, 2, 2, 2]
    assert [
        row.doc_id
        for row in decontaminate(
            add_conflicting_columns(docs, "unwanted_id"), benchmark
        ).collect()
    ] == [2, 2]


def test_empty_tables(documents, table):
    assert (
        measure_contamination(documents([]), table(ITEMS_SCHEMA, [(1, "a")])).collect()
        == []
    )
    assert (
        measure_contamination(documents(["a"]), table(ITEMS_SCHEMA, []))
        .first()
        .contaminated
        is False
    )


def test_query_matches_equivalent_sql(spark, typical_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{typical_dir}/{name}.parquet'")
    expected = connection.execute(
        get_equivalent_sql(queries.benchmark_contamination)
    ).fetchall()
    assert sorted(
        map(tuple, queries.benchmark_contamination(spark, typical_dir).collect())
    ) == sorted(expected)
    assert any(row[-1] for row in expected)
