"""Cheap, noisy labelling functions (voters) that each vote on whether a text is toxic."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm import batches


class TokenizedBatch:
    """A batch of texts split into lower-cased, dictionary-encoded tokens.

    ``different`` holds the distinct words. For each token, ``codes`` holds its index in ``different``
    and ``owners`` holds the index of its text.
    """

    def __init__(self, texts: pa.Array):
        self.texts = texts
        words, self.owners = batches.split_words(texts, batches.ALPHANUMERIC_TABLE)
        self.lengths = np.bincount(self.owners, minlength=len(texts))
        encoded = words.dictionary_encode()
        lowercased = pc.utf8_lower(encoded.dictionary).dictionary_encode()
        self.different = lowercased.dictionary
        self.codes = lowercased.indices.to_numpy()[encoded.indices.to_numpy()]

    def find(self, vocabulary: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and vocabulary index of every token that is in ``vocabulary``."""
        term_indices = (
            pc.index_in(self.different, pa.array(vocabulary, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        match_indices = np.flatnonzero((term_indices >= 0)[self.codes])
        return self.owners[match_indices], term_indices[self.codes[match_indices]]


@dataclass(frozen=True)
class LexiconVoter:
    """Fires if at least ``least`` of a text's tokens, and at least a ``density`` fraction, are in ``words``."""

    name: str
    words: Sequence[str]
    least: int = 1
    density: float = 0.0

    def hits(self, batch: TokenizedBatch) -> np.ndarray:
        return np.bincount(batch.find(self.words)[0], minlength=len(batch.texts))

    def densities(self, batch: TokenizedBatch) -> np.ndarray:
        return self.hits(batch) / np.maximum(batch.lengths, 1)

    def fires(self, batch: TokenizedBatch) -> np.ndarray:
        return self.hits(batch) >= np.maximum(self.least, self.density * batch.lengths)


@dataclass(frozen=True)
class RegexVoter:
    """Fires if the text matches a case-insensitive regular expression (RE2, so matching takes linear time)."""

    name: str
    expression: str

    def fires(self, batch: TokenizedBatch) -> np.ndarray:
        matches = pc.match_substring_regex(
            batch.texts, self.expression, ignore_case=True
        )
        return matches.fill_null(False).to_numpy(zero_copy_only=False)


Voter = LexiconVoter | RegexVoter

# Common abusive English words, by category.
INSULTS = tuple(
    "bastard clown creep dumbass fool freak idiot idiots imbecile jerk loser losers moron morons".split()
)
CONTEMPT = tuple(
    "brainless disgusting dumb filthy idiotic pathetic repulsive stupid ugly vile worthless".split()
)
DEHUMANISING = tuple(
    "cockroaches filth garbage parasites scum subhuman trash vermin".split()
)
PROFANITY = tuple("asshole bitch bullshit crap damn fuck fucking piss shit".split())
ABUSE = INSULTS + CONTEMPT + DEHUMANISING + PROFANITY

ENGLISH_VOTERS: tuple[Voter, ...] = (
    LexiconVoter("insult", INSULTS),
    LexiconVoter("contempt", CONTEMPT),
    LexiconVoter("dehumanising", DEHUMANISING),
    LexiconVoter("profanity", PROFANITY),
    LexiconVoter("repeated abuse", ABUSE, least=2),
    RegexVoter(
        "aimed at the reader",
        rf"\byou(?:'re| are)?(?: such| so| an?)* (?:{'|'.join(ABUSE)})\b",
    ),
    RegexVoter(
        "threat",
        r"\b(?:i(?:'ll| will)|gonna|going to) (?:kill|hurt|beat|destroy) you\b|\bkill yourself\b",
    ),
    RegexVoter(
        "dismissal",
        r"\b(?:shut up|go to hell|drop dead|get lost|i hate you|nobody (?:likes|wants) you)\b",
    ),
    RegexVoter(
        "masked abuse",
        r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|[1!]d[1!i][o0]t|idi0t|stup[1!]d|m0r[o0]n|l0ser)",
    ),
)


def cast_votes(texts: pa.Array, voters: Sequence[Voter]) -> np.ndarray:
    """Return a bitmask per text, with bit j set if voter j fires. No voter fires on null text."""
    return compute_vote_patterns(TokenizedBatch(texts), voters)


def compute_vote_patterns(batch: TokenizedBatch, voters: Sequence[Voter]) -> np.ndarray:
    """Return the same bitmasks as ``cast_votes`` for texts that are already tokenized."""
    patterns = np.zeros(len(batch.texts), np.int64)
    for bit, voter in enumerate(voters):
        patterns[voter.fires(batch)] |= 1 << bit
    return patterns


def to_vote_matrix(patterns: np.ndarray, n_voters: int) -> np.ndarray:
    """Unpack the bitmasks from ``cast_votes`` into a binary matrix with one column per voter."""
    return (patterns[:, None] >> np.arange(n_voters)) & 1
