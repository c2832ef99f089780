"""Tests for toxicity scoring. All abusive texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tabwright.llm import queries
from tabwright.llm.label_model import UNLABELLED, fit_label_model
from tabwright.llm.toxicity import fit_toxicity_model, find_discriminative_words
from tabwright.llm.voters import ENGLISH_VOTERS, cast_votes, to_vote_matrix
from tests.llm.helpers import add_conflicting_columns

LABELS_SCHEMA = "doc_id long, label int"


def test_label_model_recovers_accuracies_and_correlated_voter_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(100_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.01, 0.03, 0.1], [0.8, 0.6, 0.5, 0.7, 0.4]])
    votes = rng.random((100_000, 5)) < rates[true_labels.astype(int)]
    correlated_votes = votes[:, 4] ^ (rng.random(100_000) < 0.02)
    patterns, counts = np.unique(
        np.column_stack([votes, correlated_votes]).astype(int),
        axis=0,
        return_counts=True,
    )
    model = fit_label_model(patterns, counts, np.full(len(counts), UNLABELLED))
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.parents.tolist() == [-1, -1, -1, -1, -1, 4]
    assert model.rates[:, :5, 0] == pytest.approx(rates, abs=0.02)
    single_vote_posterior, correlated_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 0], [0, 0, 0, 0, 1, 1]])
    )
    assert correlated_posterior == pytest.approx(single_vote_posterior, abs=0.02)


@pytest.mark.parametrize(
    "text, names",
    [
        (None, set()),
        ("Scumbled paint in Scunthorpe", set()),
        (
            "You are such an IDIOT, shut up",
            {"insult", "aimed at the reader", "dismissal"},
        ),
        ("pathetic trash", {"contempt", "dehumanising", "repeated abuse"}),
        ("I will hurt you, m0ron", {"threat", "masked abuse"}),
    ],
)
def test_expected_voters_fire(text, names):
    votes = to_vote_matrix(
        cast_votes(pa.array([text], pa.string()), ENGLISH_VOTERS), len(ENGLISH_VOTERS)
    )[0]
    assert {voter.name for voter, vote in zip(ENGLISH_VOTERS, votes) if vote} == names


def test_word_seen_only_in_duplicate_texts_is_not_mined(table, prose):
    toxic_rows = [(f"{prose(9, 50)} Ëzzk {prose(9, 50)}", 1) for _ in range(20)] + [
        ("ba rider de ëzzk", 1)
    ] * 20
    df = table(
        "text string, label int",
        toxic_rows + [(prose(20, 50), 0) for _ in range(200)] + [(None, 1)],
    )
    assert find_discriminative_words(df, 0.85) == ["ëzzk"]


@pytest.mark.parametrize("scale", [1, 40])
def test_duplicate_toxic_texts_do_not_outweigh_clean_occurrences(table, prose, scale):
    def make_rows(word, label, count):
        return [(f"{prose(2)} {word} {prose(2)}", label) for _ in range(count * scale)]

    spurious_word_rows = (
        make_rows("rider", 1, 10)
        + make_rows("rider", 0, 40)
        + [("ba rider de grok", 1)] * 200 * scale
    )
    rows = (
        spurious_word_rows
        + make_rows("grok", 1, 100)
        + make_rows("grok", 0, 10)
        + make_rows("calm", 0, 2000)
    )
    words = find_discriminative_words(table("text string, label int", rows), 0.6)
    assert "grok" in words and "rider" not in words


def test_classifier_learns_word_outside_voter_lexicons_without_labels(
    documents, table, prose
):
    abusive_terms = [
        "idiot",
        "pathetic",
        "scum",
        "moron stupid",
        "loser trash",
        "vile filth",
        "you fool",
    ]
    toxic_texts = [
        f"{prose(9, 50)} {abusive_terms[n % 7]} {prose(5, 50)} grok {prose(5, 50)} {abusive_terms[n % 5]}"
        for n in range(100)
    ]
    model = fit_toxicity_model(
        documents(toxic_texts + [prose(25, 50) for _ in range(500)]),
        table(LABELS_SCHEMA, []),
    )
    texts = [
        None,
        "",
        prose(20, 50),
        f"{prose(200_000, 50)} grok grok",
        (4, "grok idiot scum"),
        (4, "grok idiot scum"),
    ]
    rows = sorted(
        model.transform(
            add_conflicting_columns(documents(texts), "score", "predicted", "label")
        ).collect()
    )
    assert [row.predicted for row in rows] == [0, 0, 0, 1, 1, 1]
    assert all(0 <= row.score <= 1 for row in rows) and rows[0].score == rows[1].score


def test_word_too_rare_for_training_sample_is_mined_and_scored(documents, table, prose):
    common_word_texts = [
        f"{prose(9, 50)} grok{n % 5} {prose(5, 50)} grok{n % 4} {prose(5, 50)}"
        for n in range(600)
    ]
    clean_texts = [prose(20, 50) for _ in range(2400)]
    rare_word_texts = [
        f"{prose(9, 50)} grok{n % 5} {prose(5, 50)} zzarg {prose(5, 50)} grok{n % 4}"
        for n in range(12)
    ]
    labels_df = table(LABELS_SCHEMA, [(n, int(n < 600)) for n in range(3000)])
    model = fit_toxicity_model(
        documents(common_word_texts + clean_texts + rare_word_texts),
        labels_df,
        max_rows=200,
    )
    assert "zzarg" in model.voters[-1].words and "zzarg" in model.vocabulary
    rows = sorted(
        model.transform(
            documents([prose(20, 50), f"zzarg {prose(20, 50)} zzarg"])
        ).collect()
    )
    assert [row.predicted for row in rows] == [0, 1]


def test_discriminative_vocabulary_is_not_truncated(documents, table, prose):
    abusive_terms = [f"grok{n}" for n in range(700)]
    toxic_texts = [
        f"{prose(4, 50)} {word} {prose(4, 50)}"
        for word in abusive_terms
        for _ in range(10)
    ]
    labels_df = table(
        LABELS_SCHEMA,
        [(n, int(n < len(toxic_texts))) for n in range(len(toxic_texts) + 13_000)],
    )
    model = fit_toxicity_model(
        documents(toxic_texts + [prose(20, 50) for _ in range(13_000)]), labels_df
    )
    assert set(model.vocabulary) == set(model.voters[-1].words) == set(abusive_terms)
    rows = sorted(model.transform(documents([*abusive_terms, prose(20, 50)])).collect())
    assert [row.predicted for row in rows] == [1] * len(abusive_terms) + [0]


def test_handles_non_toxic_and_empty_corpora(documents, table):
    docs_df = add_conflicting_columns(
        documents(["calm words", None, (None, "more of them")]), "label", "known"
    )
    model = fit_toxicity_model(
        docs_df, table(LABELS_SCHEMA, [(0, 0), (1, None), (None, 1)])
    )
    assert {row.predicted for row in model.transform(docs_df).collect()} == {0}
    assert (
        fit_toxicity_model(documents([]), table(LABELS_SCHEMA, []))
        .transform(documents(["a"]))
        .first()
        .score
        == 0.5
    )


def test_query_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    eval_df = queries.toxicity_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    positive_rates = dict(
        eval_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] >= 0.93 and positive_rates[0] <= 0.005
