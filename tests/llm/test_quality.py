import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabwright.llm import quality, queries
from tests.llm.helpers import collect_by_id, add_conflicting_columns

LABELS_SCHEMA = "doc_id long, label int"


def corrupt_text(text):
    """Repeat each word five times to produce synthetic low-quality text."""
    return " ".join(word for word in text.split() for _ in range(5))


@pytest.fixture
def training(documents, table, prose):
    texts = [prose(40) if i % 2 else corrupt_text(prose(8)) for i in range(80)]
    return documents(texts), table(LABELS_SCHEMA, [(i, i % 2) for i in range(80)])


def test_coordinate_descent_minimises_hinge_objective():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(120, 4))
    labels = np.sign(features @ [1, -2, 0, 0.5] + 0.5 + rng.normal(size=120))
    weights, bias = quality.dual_coordinate_descent(
        [np.arange(4)] * 120, list(features), labels, 4, 0.5, 1e-6, 20_000
    )

    def objective(params):
        return (
            params @ params / 2
            + 0.5
            * np.maximum(0, 1 - labels * (features @ params[:4] + params[4])).sum()
        )

    solution = np.append(weights, bias)
    assert all(
        objective(solution) <= objective(solution + step) + 1e-4
        for step in rng.normal(0, 0.01, (500, 5))
    )


def test_log_count_ratios_match_hand_computed_values():
    ratios = quality.compute_log_count_ratios(
        [np.array([0, 1]), np.array([0]), np.array([1, 2])], np.array([1, 1, -1])
    )
    assert ratios[:4] == pytest.approx(
        [*np.log(np.array([3, 2, 1]) / 6 / (np.array([1, 2, 2]) / 5)), 0], abs=1e-6
    )


def test_ngram_features_are_independent_of_other_texts_in_batch():
    texts = ["a b b", None, "b", "b C! d, e f"]
    text_indices, features = quality.extract_ngram_features(pa.array(texts))
    for index, text in enumerate(texts):
        assert (
            features[text_indices == index].tolist()
            == quality.extract_ngram_features(pa.array([text], pa.string()))[1].tolist()
        )


def test_scores_edge_case_rows_without_truncating_text(training, documents, prose):
    model = quality.fit_quality_model(*training)
    texts = [
        None,
        "",
        prose(200_000),
        f"{prose(50)} {corrupt_text(prose(20_000))}",
        (4, "same"),
        (4, "same"),
    ]
    docs_df = add_conflicting_columns(documents(texts), "score", "predicted", "label")
    rows = sorted(model.transform(docs_df).collect())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert rows[0].score == rows[1].score and rows[4] == rows[5]
    assert (rows[2].predicted, rows[3].predicted) == (1, 0)
    assert sorted(row.doc_id for row in model.keep(docs_df).collect()) == [
        row.doc_id for row in rows if row.predicted
    ]


def test_training_sample_is_bounded_and_invariant_to_partitioning_and_duplicates(
    training,
):
    docs_df, labels_df = training
    full_model = quality.fit_quality_model(docs_df, labels_df)
    sampled_model = quality.fit_quality_model(
        docs_df, labels_df, max_rows=30, max_ngrams=1_000
    )
    repartitioned_model = quality.fit_quality_model(
        docs_df.union(docs_df).repartition(7),
        labels_df.union(labels_df),
        max_rows=30,
        max_ngrams=1_000,
    )
    assert (
        np.count_nonzero(sampled_model.ratios)
        < 1_100
        < np.count_nonzero(full_model.ratios)
    )
    assert (sampled_model.weights == repartitioned_model.weights).all()


def test_handles_invalid_labels_and_empty_input(documents, table):
    labels_df = table(LABELS_SCHEMA, [(0, None), (None, 1), (1, 0), (1, 1), (2, 5)])
    docs_df = documents(["a", "b", "c"])
    assert {
        row.score
        for row in quality.fit_quality_model(docs_df, labels_df)
        .transform(docs_df)
        .collect()
    } == {0.5}
    assert (
        quality.fit_quality_model(documents([]), table(LABELS_SCHEMA, [(0, 1)]))
        .transform(documents([]))
        .collect()
        == []
    )


def test_query_is_accurate_on_held_out_labels_without_leakage(
    spark, typical_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{typical_dir}/labels.parquet")
    scores_df = queries.quality_scores(spark, typical_dir)
    eval_df = labels_df.join(scores_df, "doc_id")
    assert (
        eval_df.filter("held_out")
        .agg(F.avg(F.expr("int(quality = predicted)")))
        .first()[0]
        >= 0.97
    )
    flipped_labels_df = eval_df.selectExpr(
        "doc_id", "IF(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{typical_dir}/documents.parquet")
    assert collect_by_id(queries.quality_scores(spark, str(tmp_path))) == collect_by_id(
        scores_df
    )
