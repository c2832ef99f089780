"""A toxicity classifier trained by weak supervision.

1. Lexicons in any language are mined from the labelled documents and added to the hand-written voters.
2. The voters are applied to every document in the corpus, and a label model is fitted to the vote pattern counts.
3. A bag-of-words logistic regression is trained on the label model's posteriors. It also generalises to
   words that no voter covers, because they co-occur with words that the voters do cover.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwright.llm import batches
from tabwright.llm.frames import select_id_and_text, sample_labels
from tabwright.llm.label_model import UNLABELLED, LabelModel, fit_label_model
from tabwright.llm.voters import (
    ENGLISH_VOTERS,
    LexiconVoter,
    Voter,
    TokenizedBatch,
    cast_votes,
    to_vote_matrix,
    compute_vote_patterns,
)
from tabwright.storage import checkpoint

# Mined words are split round-robin across voters. Including the input voters, there are at most 2**20 vote patterns.
NUM_MINED_LEXICONS = 6
MAX_INPUT_VOTERS = 12
# Minimum toxic fraction of the texts containing a word: for seed words, and for lexicon or feature words.
SEED_PRECISION, PRECISION = 0.85, 0.6
# Seed selection is lenient because the unlabelled texts filter out false positives later.
SEED_EXPECTED_FALSE_POSITIVES = 50
# Density at which a text is pseudo-labelled toxic, as a fraction of the median non-zero seed density in toxic texts.
SEED_DENSITY_THRESHOLD = 0.25
# Distinct contexts are counted in 64-bit sketches. Each samples one in `stride` and is usable until nearly saturated.
SKETCH_STRIDES, FULL_SKETCH = (1, 8, 64, 512), 60
SKETCH_COLUMNS = [
    f"{kind}_{stride}" for stride in SKETCH_STRIDES for kind in ("clean", "toxic")
]
# Per-text term counts are clipped to this value.
MAX_TERM_COUNT = 3
# L2 regularisation strength relative to the summed loss, and the partition count for the small training table.
REG_PARAM = 0.1
TRAINING_TASKS = 4

# Returns the probability that each text in a batch is toxic.
LabelPredictor = Callable[[TokenizedBatch], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear bag-of-words model, with the voters and label model used to train it.

    ``weights`` has one entry per vocabulary word, plus a final entry for the total count of those words.
    """

    vocabulary: Sequence[str]
    weights: np.ndarray
    bias: float
    voters: Sequence[Voter]
    label_model: LabelModel

    def score(self, text: Column) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text is scored by the bias alone."""
        return batches.map_texts(self._scores, "double", text)

    def transform(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add or replace ``score`` and ``predicted`` (1 if ``score >= threshold``). Does not shuffle."""
        scored_df = docs.withColumn("score", self.score(F.col("text")))
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def _scores(self, texts: pa.Array) -> np.ndarray:
        text_indices, term_indices, counts = _compute_term_counts(
            texts, self.vocabulary
        )
        margins = (
            np.bincount(
                text_indices, counts * self.weights[term_indices], minlength=len(texts)
            )
            + self.bias
        )
        return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = ENGLISH_VOTERS,
    max_rows: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the corpus and on ``labels`` (``doc_id``, and ``label`` 1 for toxic), which may be empty.

    Votes and the word statistics for the lexicons and vocabulary are computed over all documents. Only the
    seeds and weights are fitted on a sample of whole documents, selected by hashing the id: at most ``max_rows``
    labelled documents, which keep their label, and about as many others. A word missing from the sample gets
    only the weight shared by all words. The text is the model's only input. The lexicons and vocabulary have
    no size limit: they include every word selected by ``find_discriminative_words``.

    Invalid labels are ignored (see ``sample_labels``), and duplicate rows are not removed. If no word is
    discriminative, every text is scored with the sample's toxic rate, or 0.5 if there are no documents.
    """
    if len(voters) > MAX_INPUT_VOTERS:
        raise ValueError(f"At most {MAX_INPUT_VOTERS} voters can be given")
    docs = select_id_and_text(docs)
    corpus_df = docs.join(
        F.broadcast(checkpoint(sample_labels(labels, max_rows))), "doc_id", "left"
    )
    is_sampled = (
        F.pmod(F.xxhash64("doc_id", F.lit("unlabelled")), F.lit(max(docs.count(), 1)))
        < max_rows
    )
    sample_df = checkpoint(
        corpus_df.filter(F.col("label").isNotNull() | is_sampled).select(
            "text", "label"
        )
    )

    voters = (*voters, *mine_voters(corpus_df, sample_df))
    label_model = _fit_label_model_from_votes(corpus_df, voters)

    def predict_posteriors(batch: TokenizedBatch) -> np.ndarray:
        return label_model.posterior(
            to_vote_matrix(compute_vote_patterns(batch, voters), len(voters))
        )

    vocabulary = find_discriminative_words(
        corpus_df, PRECISION, guess=predict_posteriors
    )
    posterior = batches.map_texts(
        lambda texts: predict_posteriors(TokenizedBatch(texts)), "double", F.col("text")
    )
    train_df = checkpoint(sample_df.withColumn("label", F.coalesce("label", posterior)))
    return ToxicityModel(
        vocabulary, *_fit_linear_model(train_df, vocabulary), voters, label_model
    )


def mine_voters(corpus_df: DataFrame, sample_df: DataFrame) -> list[Voter]:
    """Mine lexicon voters from texts labelled toxic and from unlabelled texts dense in the sample's seed words."""
    seed_voter = LexiconVoter(
        "seeds",
        find_discriminative_words(
            sample_df.dropna(subset="label"),
            SEED_PRECISION,
            SEED_EXPECTED_FALSE_POSITIVES,
        ),
    )
    if not seed_voter.words:
        return []
    density = batches.map_texts(
        lambda texts: seed_voter.densities(TokenizedBatch(texts)),
        "double",
        F.col("text"),
    )
    min_density = (
        SEED_DENSITY_THRESHOLD
        * sample_df.filter("label = 1")
        .select(F.median(F.nullifzero(density)))
        .first()[0]
    )
    words = find_discriminative_words(
        corpus_df,
        PRECISION,
        guess=lambda batch: seed_voter.densities(batch) >= min_density,
    )
    mined_voters = (
        LexiconVoter(f"mined {i + 1}", words[i::NUM_MINED_LEXICONS])
        for i in range(NUM_MINED_LEXICONS)
    )
    return [
        *mined_voters,
        LexiconVoter("mined, repeated", words, least=2),
        LexiconVoter("mined, dense", words, density=min_density),
    ]


def find_discriminative_words(
    df: DataFrame,
    min_precision: float,
    expected_false_positives: float = 1,
    guess: LabelPredictor | None = None,
) -> list[str]:
    """Return the words whose texts have a mean ``label`` of at least ``min_precision``, most significant first.

    About ``expected_false_positives`` words would pass by chance. A word's toxic text count is capped at its
    number of distinct contexts (pairs of adjacent words) in those texts, and the toxic fraction of its contexts
    must also reach ``min_precision``. Context counts are estimated from sketches, and keep duplicated texts
    from inflating the evidence for a word.
    ``guess`` imputes null labels during word counting, so that each text is tokenized only once.
    """
    sketch_fields = ", ".join(f"{name} long" for name in SKETCH_COLUMNS)
    partial_counts_df = df.select("text", F.col("label").cast("double")).mapInArrow(
        partial(_count_words, guess=guess),
        f"word string, texts long, toxic double, {sketch_fields}",
    )
    word_stats_df = partial_counts_df.groupBy("word").agg(
        F.sum("texts").alias("texts"),
        F.sum("toxic").alias("toxic"),
        *(F.bit_or(name).alias(name) for name in SKETCH_COLUMNS),
    )
    toxic_contexts = F.least("toxic", _estimate_distinct_contexts("toxic"))
    clean_contexts = F.least(
        F.expr("texts - toxic"), _estimate_distinct_contexts("clean")
    )
    context_stats = {
        "support": F.bit_count("toxic_1"),
        "context_share": F.try_divide(toxic_contexts, toxic_contexts + clean_contexts),
    }
    word_stats_df = checkpoint(
        word_stats_df.withColumns(context_stats).drop(*SKETCH_COLUMNS)
    )
    n_words, base_rate = word_stats_df.agg(
        F.count("*"), F.sum("toxic") / F.sum("texts")
    ).first()
    if not n_words or not 0 < base_rate < 1:
        return []
    toxic_rate = F.expr("toxic / texts")
    trials = F.expr("try_divide(texts * least(support, toxic), toxic)")
    kl_divergence = sum(
        F.coalesce(p * F.ln(p / q), F.lit(0))
        for p, q in ((toxic_rate, base_rate), (1 - toxic_rate, 1 - base_rate))
    )
    # About 1/n**2 of all words occur in n texts; the Chernoff bound gives the probability of this rate by chance.
    expected_by_chance = (
        n_words
        * F.exp(-trials * kl_divergence)
        / F.pow(F.greatest(trials, F.lit(1)), 2)
    )
    meets_precision = (toxic_rate >= min_precision) & (
        F.col("context_share") >= min_precision
    )
    discriminative_df = word_stats_df.filter(
        meets_precision
        & (toxic_rate > base_rate)
        & (expected_by_chance <= expected_false_positives)
    )
    return [
        row.word
        for row in discriminative_df.orderBy(
            expected_by_chance, F.desc("toxic"), "word"
        ).collect()
    ]


def _count_words(
    partition: Iterator[pa.RecordBatch], guess: LabelPredictor | None
) -> Iterator[pa.RecordBatch]:
    for batch in partition:
        for row_slice in batches.slice_by_bytes(batch["text"], 4 * batches.SLICE_BYTES):
            tokens = TokenizedBatch(batch["text"][row_slice])
            labels = batch["label"][row_slice].to_numpy(zero_copy_only=False)
            if guess:
                labels = np.where(np.isnan(labels), guess(tokens), labels)
            text_word_pairs = batches.sorted_unique(tokens.owners << 32 | tokens.codes)
            codes = text_word_pairs & 0xFFFFFFFF
            toxic_counts = np.bincount(codes, labels[text_word_pairs >> 32]).astype(
                np.float64
            )
            columns = [
                tokens.different,
                np.bincount(codes),
                toxic_counts,
                *_build_context_sketches(tokens, labels >= 0.5),
            ]
            yield pa.record_batch(
                columns, names=["word", "texts", "toxic", *SKETCH_COLUMNS]
            )


def _build_context_sketches(
    tokens: TokenizedBatch, is_toxic: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the ``SKETCH_COLUMNS`` for the distinct words, setting one bit per hashed (previous, next) word pair."""
    hashes = batches.hash_words(tokens.different)[tokens.codes]
    is_same_text = tokens.owners[1:] == tokens.owners[:-1]
    contexts = np.zeros(len(hashes), np.uint64)
    contexts[1:] += (hashes[:-1] >> 32) * is_same_text
    contexts[:-1] += hashes[1:] * is_same_text
    sketch_indices = 2 * tokens.codes + is_toxic[tokens.owners]
    for stride in SKETCH_STRIDES:
        is_sampled = contexts & (64 * (stride - 1)) == 0
        sketch_indices = sketch_indices[is_sampled]
        contexts = contexts[is_sampled]
        sketches = np.zeros(2 * len(tokens.different), np.uint64)
        np.bitwise_or.at(sketches, sketch_indices, np.uint64(1) << (contexts & 63))
        yield from sketches.view(np.int64).reshape(-1, 2).T


def _estimate_distinct_contexts(class_name: str) -> Column:
    """Estimate a word's distinct contexts in one class by linear counting; null if all its sketches are saturated."""
    bit_counts = {
        stride: F.bit_count(f"{class_name}_{stride}") for stride in SKETCH_STRIDES
    }
    estimates = (
        F.when(bits < FULL_SKETCH, -64 * stride * F.log1p(-bits / 64))
        for stride, bits in bit_counts.items()
    )
    return F.coalesce(*estimates)


def _fit_label_model_from_votes(
    corpus_df: DataFrame, voters: Sequence[Voter]
) -> LabelModel:
    pattern = batches.map_texts(
        partial(cast_votes, voters=voters), "long", F.col("text")
    )
    votes_df = corpus_df.select(
        pattern.alias("pattern"), F.coalesce("label", F.lit(UNLABELLED)).alias("known")
    )
    pattern_counts = (
        votes_df.groupBy(votes_df.columns)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in votes_df.columns])
    )
    patterns, known_labels, counts = (
        column.to_numpy() for column in pattern_counts.columns
    )
    return fit_label_model(to_vote_matrix(patterns, len(voters)), counts, known_labels)


def _fit_linear_model(
    train_df: DataFrame, vocabulary: Sequence[str]
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias on soft labels, weighting each text in each class by that class's probability."""
    toxic_weight, clean_weight = (
        train_df.agg(F.sum("label"), F.sum(1 - F.col("label"))).fillna(0).first()
    )
    if not (vocabulary and toxic_weight and clean_weight):
        return np.zeros(len(vocabulary) + 1), math.log(
            (toxic_weight + 0.5) / (clean_weight + 0.5)
        )

    def extract_features(texts: pa.Array) -> pa.Array:
        text_indices, term_indices, counts = _compute_term_counts(texts, vocabulary)
        entries = pa.StructArray.from_arrays([term_indices, counts], ["place", "count"])
        return pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(np.int32),
            entries,
        )

    term_counts = batches.map_texts(
        extract_features, "array<struct<place: long, count: long>>", F.col("text")
    )
    weighted_df = (
        train_df.select(term_counts.alias("counts"), "label")
        .groupBy("counts")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .withColumn("features", _to_sparse_vector(F.col("counts"), len(vocabulary) + 1))
        .selectExpr("features", "stack(2, 1D, toxic, 0D, clean) AS (label, weight)")
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=REG_PARAM / (toxic_weight + clean_weight),
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    model = estimator.fit(checkpoint(weighted_df.coalesce(TRAINING_TASKS)))
    return model.coefficients.toArray(), model.intercept


def _to_sparse_vector(entries: Column, size: int) -> Column:
    """Build a sparse vector from (``place``, ``count``) structs. Uses JSON because Spark cannot cast to a vector."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": entries["place"],
        "values": entries["count"],
    }
    vector_struct = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.from_json(
        F.to_json(F.struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    ).vector


def _compute_term_counts(
    texts: pa.Array, vocabulary: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, vocabulary index and clipped count of each matched word, sorted by both indices.

    An extra index counts all vocabulary words together, so rare words benefit from a shared weight.
    """
    text_indices, term_indices = TokenizedBatch(texts).find(vocabulary)
    packed_pairs = np.concatenate(
        [text_indices << 32 | term_indices, text_indices << 32 | len(vocabulary)]
    )
    unique_pairs, counts = np.unique(packed_pairs, return_counts=True)
    return (
        unique_pairs >> 32,
        unique_pairs & 0xFFFFFFFF,
        np.minimum(counts, MAX_TERM_COUNT),
    )
