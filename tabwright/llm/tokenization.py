"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tabwright.llm.batches import (
    pack_int32_arrays,
    byte_lengths,
    expand_counts,
    join_bytes,
    split_words,
    slice_by_bytes,
)
from tabwright.llm.frames import select_id_and_text

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
SLICE_BYTES = 4 * 1024 * 1024
# Approximate size limit of each worker's cache of words and their token ids.
CACHE_BYTES = 16 * 1024 * 1024
WORDS_PER_CALL = 200
# A single-token word that is rare in text. If it does occur, that slice's words are encoded individually.
WORD_SEPARATOR = " \x01 "
PROBE_TEXT = "It's  1,024 Words, unforeseeably\n\tnaïve.words (and) more. "


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split only documents longer than ``max_tokens``.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``token_ids`` (little-endian uint32). Null or empty text produces one piece
    containing only ``end_id``. Each row is a separate document, even if its id is null or duplicated.
    Other columns are ignored.

    ``tokenizer_path`` is a ``tokenizers`` JSON file and is read only on the driver. Set ``by_word`` if the
    tokenizer discards whitespace and pre-tokenizes text into runs of letters and other units. Workers then
    cache token ids per word, which gives the same result several times faster. Raises ``ValueError`` if a
    probe text shows that the tokenizer does not encode words independently.
    """
    driver_tokenizer = Tokenizer.from_file(tokenizer_path)
    driver_tokenizer.no_truncation()
    driver_tokenizer.no_padding()
    expected_ids = _encode_full_texts([PROBE_TEXT], driver_tokenizer)[0]
    if by_word and not np.array_equal(
        _encode_by_word(pa.array([PROBE_TEXT]), driver_tokenizer, {})[0], expected_ids
    ):
        raise ValueError(
            f"{tokenizer_path} does not encode words independently of each other"
        )
    # Python workers reuse their copy of a broadcast value, so the word cache persists across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((driver_tokenizer, {}))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokenizer, cache = broadcast_state.value
            for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
                texts = batch["text"][row_slice].fill_null("")
                if by_word:
                    ids, lengths = _encode_by_word(texts, tokenizer, cache)
                else:
                    ids, lengths = _encode_full_texts(texts.to_pylist(), tokenizer)
                ids_with_eos = np.insert(ids, np.cumsum(lengths), end_id)
                yield _cut(
                    batch["doc_id"][row_slice], ids_with_eos, lengths + 1, max_tokens
                )

    return select_id_and_text(docs).mapInArrow(tokenize, PIECES_SCHEMA)


def _encode_full_texts(
    texts: list[str], tokenizer: Tokenizer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text."""
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
    return np.concatenate([np.empty(0, np.uint32), *ids]), np.fromiter(
        map(len, ids), np.int64
    )


def _encode_by_word(
    texts: pa.Array, tokenizer: Tokenizer, cache: dict[str, pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode like ``_encode_full_texts``, but tokenize only the words missing from the LRU ``cache``."""
    words, text_indices = split_words(_separate_punctuation(texts))
    encoded = words.dictionary_encode()
    cached_words = cache.get("words", pa.array([], pa.string()))
    cached_ids = cache.get("ids", pa.array([], pa.binary()))
    dict_indices = (
        pc.index_in(cached_words, encoded.dictionary).fill_null(-1).to_numpy()
    )
    cache_misses = np.flatnonzero(
        np.bincount(dict_indices[dict_indices >= 0], minlength=len(encoded.dictionary))
        == 0
    )
    ids = pa.concat_arrays(
        [
            cached_ids.filter(dict_indices >= 0),
            _encode_words(encoded.dictionary.take(cache_misses), tokenizer),
        ]
    )
    ids = ids.take(
        np.argsort(np.concatenate([dict_indices[dict_indices >= 0], cache_misses]))
    )
    retain_mask = (dict_indices < 0) & (
        np.cumsum(byte_lengths(cached_words) + byte_lengths(cached_ids)) < CACHE_BYTES
    )
    cache.update(
        words=pa.concat_arrays([encoded.dictionary, cached_words.filter(retain_mask)]),
        ids=pa.concat_arrays([ids, cached_ids.filter(retain_mask)]),
    )
    packed_ids = ids.take(encoded.indices)
    lengths = np.bincount(
        text_indices, byte_lengths(packed_ids) // 4, len(texts)
    ).astype(np.int64)
    return np.frombuffer(join_bytes(packed_ids), "<u4"), lengths


def _encode_words(words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    """Return each word's token ids. Words containing only a-z can skip normalisation and pre-tokenization."""
    is_plain = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words))
    plain_words, other_words = (
        words.filter(mask).to_numpy(zero_copy_only=False)
        for mask in (is_plain, pc.invert(is_plain))
    )
    ids, lengths = [], []
    for tokens in map(tokenizer.model.tokenize, plain_words):
        ids += [token.id for token in tokens]
        lengths.append(len(tokens))
    id_arrays = [
        pack_int32_arrays(np.array(ids), np.array(lengths)),
        pack_int32_arrays(*_encode_with_separator(other_words.tolist(), tokenizer)),
    ]
    order = np.argsort(~is_plain.to_numpy(zero_copy_only=False), kind="stable")
    return pa.concat_arrays(id_arrays).take(np.argsort(order, kind="stable"))


def _encode_with_separator(
    words: list[str], tokenizer: Tokenizer
) -> tuple[np.ndarray, np.ndarray]:
    """Encode like ``_encode_full_texts``, batching separator-terminated words to amortise per-call overhead."""
    separator_ids = tokenizer.encode(WORD_SEPARATOR, add_special_tokens=False).ids
    batched_texts = [
        WORD_SEPARATOR.join([*words[i : i + WORDS_PER_CALL], ""])
        for i in range(0, len(words), WORDS_PER_CALL)
    ]
    ids = _encode_full_texts(batched_texts, tokenizer)[0]
    separator_positions = np.flatnonzero(np.isin(ids, separator_ids))
    if len(separator_positions) != len(words):
        return _encode_full_texts(words, tokenizer)
    return (
        np.delete(ids, separator_positions),
        np.diff(separator_positions, prepend=-1) - 1,
    )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a-z and a following comma or period, greatly reducing the distinct word count."""
    content = np.frombuffer(join_bytes(texts), np.uint8)
    before, after = content[:-1], content[1:]
    insert_positions = (
        np.flatnonzero(
            ((after == ord(",")) | (after == ord(".")))
            & (before >= ord("a"))
            & (before <= ord("z"))
        )
        + 1
    )
    offsets = np.concatenate([[0], np.cumsum(byte_lengths(texts))])
    offsets = (offsets + np.searchsorted(insert_positions, offsets)).astype(np.int32)
    spaced_content = np.insert(content, insert_positions, ord(" "))
    return pa.Array.from_buffers(
        pa.string(),
        len(texts),
        [None, pa.py_buffer(offsets), pa.py_buffer(spaced_content)],
    )


def _cut(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    doc_indices, piece_indices = expand_counts(-(-lengths // max_tokens))
    starts = piece_indices * max_tokens
    sizes = np.minimum(lengths[doc_indices] - starts, max_tokens)
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        starts,
        sizes,
        pack_int32_arrays(ids, sizes),
    ]
    return pa.record_batch(
        columns, names=["doc_id", "piece", "start", "length", "token_ids"]
    )
