"""Queries that run the corpus operators with production settings on full tables in a data directory.

The tables are ``documents``, ``labels`` (``quality`` and ``toxic`` for a subset of documents),
``benchmark``, ``pages`` and ``embeddings``, each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.decontamination import measure_contamination
from tabwright.llm.html_extraction import extract_articles
from tabwright.llm.license_scan import scan_licenses
from tabwright.llm.packing import pack_pieces
from tabwright.llm.pivot_index import group_similar_embeddings
from tabwright.llm.pseudonyms import pseudonymize
from tabwright.llm.quality import fit_quality_model
from tabwright.llm.simhash import group_by_simhash
from tabwright.llm.tokenization import tokenize_documents
from tabwright.llm.toxicity import fit_toxicity_model
from tabwright.operators.frames import ensure_min_partitions
from tabwright.queries.tables import read_table

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.tabwright.pseudonyms.secret"
DEMO_PSEUDONYM_KEY = "a public key for trial runs"


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces_df = tokenize_with_checksums(_read_documents(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces_df.drop("token_ids"), SEQUENCE_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a digest of the matched item ids."""
    report_df = measure_contamination(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window=10,
    )
    item_exprs = (
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    )
    return report_df.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each web page as plain text."""
    return extract_articles(
        ensure_min_partitions(
            read_table(spark, data_dir, "pages").select("page_id", "url", "html")
        )
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and report the types and count of replaced values."""
    pseudonymized_df = pseudonymize(
        _read_texts(spark, data_dir), get_pseudonym_key(spark)
    )
    return pseudonymized_df.withColumn("n_replaced", F.size("pii_kinds").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five folds from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _assign_fold(5) == 0
    model = fit_quality_model(
        docs, read_labels(spark, data_dir, "quality").filter(~is_held_out)
    )
    return model.transform(docs, threshold=0.3).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its group at a Hamming distance of at most 2."""
    groups_df = group_by_simhash(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of three folds from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _assign_fold(3) == 1
    model = fit_toxicity_model(
        docs, read_labels(spark, data_dir, "toxic").filter(~is_held_out)
    )
    return model.transform(docs, threshold=0.7).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches and group within its label, at a cosine similarity of at least 0.98."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, within=["label"]
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``tokenize_documents`` and add a CRC-32 of each piece's token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces_df = tokenize_documents(docs, path, SEQUENCE_TOKENS, end_id=0, by_word=True)
    return pieces_df.withColumn("ids_crc32", F.crc32("token_ids"))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` from the labels table, aliasing the latter as ``label``."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's ``PSEUDONYM_KEY_CONF`` value, or warn and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can reverse these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return key or DEMO_PSEUDONYM_KEY


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(_read_texts(spark, data_dir))


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
