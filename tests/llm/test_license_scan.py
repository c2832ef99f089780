import random
import re
import textwrap

import pytest

from tabwright.llm import license_templates, queries
from tabwright.llm.license_scan import scan_licenses
from tests.llm.helpers import collect_by_id, add_conflicting_columns


def dice(left, right):
    a, b = (
        set(zip(words, words[1:]))
        for words in (re.findall(r"[^\W_]+", text.lower()) for text in (left, right))
    )
    return 2 * len(a & b) / (len(a) + len(b))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruned_scan_matches_brute_force(documents, threshold):
    rng = random.Random(2)
    templates = license_templates.get_default_templates()
    texts = []
    for _, template_text in templates[::4] + templates[-14:]:
        words = re.findall(r"[^\W_]+", template_text)
        for _ in range(rng.randint(0, 1 + len(words) // 8)):
            index = rng.randrange(len(words))
            words[index : index + rng.randint(0, 1)] = ["other"] * rng.randint(0, 2)
        texts.append(" ".join(words))
    rows_by_id = collect_by_id(scan_licenses(documents(texts), threshold=threshold))
    for doc_id, text in enumerate(texts):
        neg_dice, name = min(
            (-dice(text, template_text), name) for name, template_text in templates
        )
        assert (rows_by_id[doc_id].license, rows_by_id[doc_id].dice) == (
            (name, -neg_dice) if -neg_dice >= threshold else (None, None)
        )


def test_detects_embedded_licenses_and_handles_edge_case_rows(documents, prose):
    header = textwrap.indent(textwrap.fill(license_templates.MIT, 60), " * ")
    texts = [
        None,
        "",
        "She holds a driving license, and all of the rights to the software are hers.",
        f"/* Copyright 2001 A. Nobody\n{header}\n */\nint main() {{ return {prose(400)}; }}",
        f"{prose(100_000)}. RELEASED under the BSD 3-clause license! {prose(9)}"
        + "\nAll rights reserved." * 2,
        license_templates.BSD_TEXT.format(third_clause=""),
        (5, license_templates.BSD_TEXT.format(third_clause="")),
    ]
    rows = sorted(
        scan_licenses(
            add_conflicting_columns(documents(texts), "license", "dice", "record")
        ).collect()
    )
    assert [[match.license for match in row.licenses] for row in rows] == [
        [],
        [],
        [],
        ["MIT"],
        ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
        ["BSD-2-Clause"],
        ["BSD-2-Clause"],
    ]
    assert [row.dice for row in rows] == [None] * 3 + [1.0] * 4 and rows[0].record == [
        "clash"
    ]


def test_detects_multi_sentence_license_inside_long_line(documents, prose):
    long_templates = [
        (name, text)
        for name, text in license_templates.get_default_templates()
        if len(text.split()) > 25
    ]
    prefixes = [
        f"{prose(400)}.",
        prose(400),
        f"{prose(400)}. {prose(5)}",
        f"{prose(400)}. {prose(80)}",
    ]
    cases = [
        (name, f"{prefix} {' '.join(text.split())} {prose(400)}.")
        for name, text in long_templates
        for prefix in prefixes
    ]
    rows = sorted(scan_licenses(documents([text for _, text in cases])).collect())
    assert {"MIT", "ISC", "BSD-3-Clause", "Apache-2.0", "MPL-2.0", "GPL-3.0"} <= {
        name for name, _ in cases
    }
    assert [[tuple(match) for match in row.licenses] for row in rows] == [
        [(name, 1.0)] for name, _ in cases
    ]


def test_custom_templates_tie_breaking_and_empty_inputs(documents):
    templates = [("b", "use it freely"), ("a", "Use it, freely"), ("c", "word")]
    assert scan_licenses(documents(["use it freely"]), templates).first().license == "a"
    assert scan_licenses(documents(["use it freely"]), []).first().licenses == []
    assert scan_licenses(documents([])).collect() == []


def test_query_finds_declared_licenses_without_python_udfs(spark, typical_dir):
    result_df = queries.document_licenses(spark, typical_dir)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
    rows_by_id = collect_by_id(result_df)
    for row in spark.read.parquet(f"{typical_dir}/documents.parquet").collect():
        notices = {
            line for line in row.text.split("\n") if re.search("Licens|rights", line)
        }
        assert len(rows_by_id[row.doc_id].licenses) == len(notices)
        assert (
            "MIT" in [match.license for match in rows_by_id[row.doc_id].licenses]
        ) == ("MIT License" in row.text)
