"""Detect licences by Dice similarity over word bigrams, using only native Spark expressions and no shuffle.

The Dice coefficient of a passage A and a template T is 2|A ∩ T| / (|A| + |T|). It can reach a threshold t
only if each set is at least t / (2 - t) times the size of the other and their overlap covers that fraction of T.
Both bounds prune losslessly: the size filter limits the templates per passage, and the overlap filter skips
most documents.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.frames import let, with_struct_fields
from tabwright.llm.license_templates import Template, get_default_templates
from tabwright.operators.frames import create_local_df

# Tolerance that prevents floating-point rounding from tightening a pruning bound.
EPSILON = 1e-9
PARAGRAPH_END = r"\n\s*\n"
LINE_END = r"\n"
SENTENCE_END = r"(?<=[.!?])\s+|\n"
# Replaces non-matching lines or sentences, so that runs of licence text can be split on it.
RUN_DELIMITER = "\x00"


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None, threshold: float = 0.8
) -> DataFrame:
    """Add ``licenses``, the matches in ``text`` by descending score, and the top match as ``license`` and ``dice``.

    Matching ignores case and punctuation. Candidate passages are the full text, its paragraphs, lines and
    sentences, and each run of consecutive lines or sentences made up mostly of template bigrams. A sentence
    run starts at its first template bigram, even mid-sentence. Each passage matches its most similar template
    if the score reaches ``threshold``, with ties going to the smaller identifier.

    Null, empty or unmatched text yields an empty array and null ``license`` and ``dice``. Rows are processed
    independently and are not deduplicated. Existing columns with the three output names are overwritten; others
    are preserved. ``templates`` are embedded in the query plan, and those with fewer than two words are ignored.
    """
    license_templates = get_default_templates() if templates is None else templates
    templates_df = create_local_df(
        docs.sparkSession, license_templates, "license string, text string"
    )
    template_rows = (
        templates_df.select("license", bigrams(F.col("text")).alias("bigrams"))
        .filter(F.size("bigrams") > 0)
        .collect()
    )
    templates_col = F.from_json(
        F.lit(json.dumps([row.asDict() for row in template_rows])),
        "array<struct<license: string, bigrams: array<string>>>",
    )
    min_ratio = threshold / (2 - threshold) - EPSILON
    vocabulary = sorted({bigram for row in template_rows for bigram in row.bigrams})
    anchors = _select_anchor_bigrams([row.bigrams for row in template_rows], min_ratio)

    text = F.col("text").cast("string")
    passage_matches = F.transform(
        _extract_candidate_passages(text, vocabulary),
        lambda passage: _find_closest_template(
            passage, templates_col, vocabulary, min_ratio
        ),
    )
    matches = F.sort_array(
        F.filter(passage_matches, lambda match: -match["rank"] >= threshold)
    )
    has_anchor = F.exists(_extract_bigrams(text), lambda bigram: bigram.isin(anchors))

    def build_result(licenses: Column) -> Column:
        best = F.get(licenses, 0)
        return F.struct(
            best["license"].alias("license"),
            best["dice"].alias("dice"),
            licenses.alias("licenses"),
        )

    return with_struct_fields(
        docs,
        let(
            F.when(has_anchor, let(matches, _best_match_per_license)).otherwise(
                F.array()
            ),
            build_result,
        ),
    )


def bigrams(text: Column) -> Column:
    """Return the distinct word bigrams, where a word is a lowercased sequence of letters and digits."""
    return F.array_distinct(_extract_bigrams(text))


def _extract_bigrams(text: Column) -> Column:
    def join_adjacent(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.transform(
            next_words, lambda word, index: F.concat(words[index], F.lit(" "), word)
        )

    return let(_tokenize(text), join_adjacent)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _select_anchor_bigrams(templates: list[list[str]], min_ratio: float) -> list[str]:
    """Select prefix-filter bigrams: a text covering ``min_ratio`` of any template must contain at least one.

    Long bigrams are preferred because they are rare in prose.
    """
    anchors: set[str] = set()
    for template in templates:
        max_missing = len(template) - math.ceil(min_ratio * len(template))
        anchors.update(sorted(template, key=len, reverse=True)[: max_missing + 1])
    return sorted(anchors)


def _extract_candidate_passages(text: Column, vocabulary: list[str]) -> Column:
    line_runs = _merge_matching_parts(
        F.split(text, LINE_END), vocabulary, lambda line, flags: F.lit(RUN_DELIMITER)
    )
    splits = (
        F.split(text, pattern) for pattern in (PARAGRAPH_END, LINE_END, SENTENCE_END)
    )
    return F.array_distinct(
        F.concat(
            F.array(text), *splits, line_runs, _extract_sentence_runs(text, vocabulary)
        )
    )


def _merge_matching_parts(
    parts: Column,
    vocabulary: list[str],
    make_delimiter: Callable[[Column, Column], Column],
) -> Column:
    """Merge consecutive parts that have at least half of their bigrams in ``vocabulary``.

    Any other part ends the run and is replaced with ``make_delimiter(part, flags)``, where ``flags`` comes
    from ``_flag_template_bigrams``.
    """

    def mask_unmatched(part: Column) -> Column:
        def keep_or_replace(flags: Column) -> Column:
            is_match = 2 * F.size(F.array_remove(flags, False)) >= F.size(flags)
            return F.when(is_match, part).otherwise(make_delimiter(part, flags))

        return let(_flag_template_bigrams(part, vocabulary), keep_or_replace)

    return F.split(
        F.array_join(F.transform(parts, mask_unmatched), "\n"), RUN_DELIMITER
    )


def _extract_sentence_runs(text: Column, vocabulary: list[str]) -> Column:
    """Return the multi-sentence runs of licence text.

    A run may start mid-sentence, because no full stop separates a licence from a preceding heading or menu.
    """

    def slice_words(part: Column, start: Column) -> Column:
        return let(
            _tokenize(part),
            lambda words: F.array_join(
                F.slice(words, start.cast("int"), F.size(words)), " "
            ),
        )

    def delimit_matching_suffix(sentence: Column, flags: Column) -> Column:
        suffix_len = F.array_position(F.reverse(flags), False) - 1
        return F.concat(
            F.lit(RUN_DELIMITER),
            F.when(suffix_len > 0, slice_words(sentence, -suffix_len - 1)).otherwise(
                ""
            ),
        )

    def trim_unmatched_prefix(run: Column) -> Column:
        return slice_words(
            run,
            F.greatest(
                F.array_position(_flag_template_bigrams(run, vocabulary), True),
                F.lit(1),
            ),
        )

    runs = _merge_matching_parts(
        F.split(text, SENTENCE_END), vocabulary, delimit_matching_suffix
    )
    return F.transform(
        F.filter(runs, lambda run: F.btrim(run, F.lit("\n")).contains("\n")),
        trim_unmatched_prefix,
    )


def _flag_template_bigrams(text: Column, vocabulary: list[str]) -> Column:
    """Return one boolean per bigram of the text, indicating whether it occurs in any template."""
    return F.transform(_extract_bigrams(text), lambda bigram: bigram.isin(vocabulary))


def _find_closest_template(
    passage: Column, templates: Column, vocabulary: list[str], min_ratio: float
) -> Column:
    """Return the ``license`` and ``rank`` (negated Dice score) of the most similar template within the size bounds."""

    def find_best_match(passage_size: Column, vocab_bigrams: Column) -> Column:
        def is_within_bounds(template: Column) -> Column:
            template_size = F.size(template["bigrams"])
            return (template_size >= min_ratio * passage_size) & (
                F.size(vocab_bigrams) >= min_ratio * template_size
            )

        def score_template(template: Column) -> Column:
            dice = (
                2
                * F.size(F.array_intersect(vocab_bigrams, template["bigrams"]))
                / (passage_size + F.size(template["bigrams"]))
            )
            return F.struct((-dice).alias("rank"), template["license"].alias("license"))

        best = F.array_min(
            F.transform(F.filter(templates, is_within_bounds), score_template)
        )
        return F.when(
            (passage_size > 0) & (F.size(vocab_bigrams) >= min_ratio * passage_size),
            best,
        )

    def match_bigrams(passage_bigrams: Column) -> Column:
        return let(
            F.filter(passage_bigrams, lambda bigram: bigram.isin(vocabulary)),
            lambda vocab_bigrams: find_best_match(
                F.size(passage_bigrams), vocab_bigrams
            ),
        )

    return let(bigrams(passage), match_bigrams)


def _best_match_per_license(matches: Column) -> Column:
    """Deduplicate sorted matches by licence, keeping the first (highest-scoring) match for each."""

    def get_first_match(license_id: Column) -> Column:
        match = F.element_at(
            matches, F.array_position(matches["license"], license_id).cast("int")
        )
        return F.struct(license_id.alias("license"), (-match["rank"]).alias("dice"))

    return F.transform(F.array_distinct(matches["license"]), get_first_match)
