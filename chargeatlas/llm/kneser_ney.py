"""Two interpolated Kneser-Ney language models, one per class, with shared backoff counts.

Each model backs off from bigrams to word continuation counts, and then to the number of distinct
words per stem. A single class is too sparse to estimate most n-grams, so both models start from
the pooled counts and split them by class as far as the evidence supports. A rare bigram inherits
the class shares of its word, a rare word those of its stem, and a rare stem the class prior. The
models therefore differ only where the classes do.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chargeatlas.llm.batches import (
    WORD_CHARACTERS,
    combine_hashes,
    hash_strings,
    logistic,
    parent_indices,
    places,
    split_words,
)

_DISCOUNT = 0.75
_STEM_LENGTH = 5
# Probability mass reserved for unseen words is spread over this many stems and endings per stem.
_STEMS, _ENDINGS = 1e6, 1e3
# Prior log odds against an entry having different class shares from its backoff entry.
_PRIOR_STRENGTH = 8.0


class _LookupTable(NamedTuple):
    """A mapping from sorted hash keys to rows with one value per class."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(
            (self.keys[indices] == keys)[:, None], self.values[indices], default
        )


def has_words(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, f"[{WORD_CHARACTERS}]").to_numpy(
        zero_copy_only=False
    )


def _hash_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary hashes, stem hashes, word codes and text lengths.

    The last hash is a start-of-text sentinel that no word code refers to.
    """
    words = split_words(texts)
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([""], words.vocabulary.type)]
    )
    stems = pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LENGTH)
    return hash_strings(vocabulary), hash_strings(stems), words.codes, words.lengths


def _lag_codes(codes: np.ndarray, lengths: np.ndarray, offset: int) -> np.ndarray:
    return np.where(places(lengths) >= offset, np.roll(codes, offset), -1)


class _Level(NamedTuple):
    """The distinct ``keys`` at one backoff level.

    ``first`` indexes each key's first occurrence, and ``entry`` maps occurrences to key indices.
    """

    keys: np.ndarray
    first: np.ndarray
    entry: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "_Level":
        keys, *indices = np.unique(hashes, return_index=True, return_inverse=True)
        return cls(keys, *(index.astype(np.int32) for index in indices))

    def witnesses(
        self, contexts: np.ndarray, doc_ids: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Count, per entry and class, the documents that use it in a context new to that class.

        This stops repeated words and near-duplicate documents from inflating the counts.
        """
        _, first_indices = np.unique(
            contexts + labels.astype(np.uint8)[doc_ids], return_index=True
        )
        counts = []
        for label in (0, 1):
            class_indices = first_indices[labels[doc_ids[first_indices]] == label]
            entry_doc_keys = np.sort(
                self.entry[class_indices].astype(np.int64) * len(labels)
                + doc_ids[class_indices]
            )
            entries = entry_doc_keys[np.diff(entry_doc_keys, prepend=-1) > 0] // len(
                labels
            )
            counts.append(
                np.bincount(entries, minlength=len(self.keys)).astype(np.float32)
            )
        return np.stack(counts, axis=1)


def _smooth_class_shares(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Estimate each entry's class shares, shrinking towards ``prior`` when evidence is weak."""
    observed = (counts + prior) / (counts.sum(1, keepdims=True) + 1)
    weight = logistic(
        (counts * np.log(observed / prior)).sum(1, keepdims=True) - _PRIOR_STRENGTH
    )
    return weight * observed + (1 - weight) * prior


def discount(counts: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's discounted conditional probability and each context's backoff weight."""
    discounts = np.minimum(counts, _DISCOUNT)
    totals, backoff_mass = (
        np.stack(
            [np.bincount(contexts, column) for column in array.T],
            axis=1,
            dtype=counts.dtype,
        )
        for array in (counts, discounts)
    )
    return (counts - discounts) / totals[contexts], backoff_mass / totals


class ClassModels:
    """Language models for the texts labelled 0 and 1. Each class needs at least one word."""

    def __init__(self, texts: pa.Array, labels: np.ndarray):
        vocabulary, stems, codes, lengths = _hash_words(texts)
        doc_ids = parent_indices(lengths).astype(np.int32)
        prev_codes = _lag_codes(codes, lengths, 1)
        bigrams = combine_hashes(vocabulary[prev_codes], vocabulary[codes])
        stem = _Level.of(stems[codes])
        word = _Level.of(vocabulary[codes])
        bigram = _Level.of(bigrams)
        word_to_stem = stem.entry[word.first]
        bigram_to_word = word.entry[bigram.first]
        context = _Level.of(vocabulary[prev_codes[bigram.first]])

        stem_counts = stem.witnesses(bigrams, doc_ids, labels)
        class_prior = stem_counts.sum(0) / stem_counts.sum()
        stem_shares = _smooth_class_shares(stem_counts, class_prior)
        word_shares = _smooth_class_shares(
            word.witnesses(bigrams, doc_ids, labels), stem_shares[word_to_stem]
        )
        trigrams = combine_hashes(bigrams, vocabulary[_lag_codes(codes, lengths, 2)])
        bigram_shares = _smooth_class_shares(
            bigram.witnesses(trigrams, doc_ids, labels), word_shares[bigram_to_word]
        )

        def smooth(level: _Level, entries: np.ndarray, shares: np.ndarray, contexts=0):
            counts = (
                np.bincount(entries).astype(np.float32)[:, None] * shares / class_prior
            )
            probs, backoff_weights = discount(
                counts, np.broadcast_to(contexts, len(counts))
            )
            return _LookupTable(level.keys, probs), backoff_weights

        self._stems, self._stem_backoff = smooth(stem, word_to_stem, stem_shares)
        self._words, self._word_backoff = smooth(word, bigram_to_word, word_shares)
        self._pairs, backoff_weights = smooth(
            bigram, bigram.entry, bigram_shares, context.entry
        )
        self._pair_backoff = _LookupTable(context.keys, backoff_weights)

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's per-word log-likelihood under both models, or 0 if it has no words."""
        vocabulary, stems, codes, lengths = _hash_words(texts)
        stem_probs = self._stems.get(stems, 0) + self._stem_backoff / _STEMS
        word_probs = (
            self._words.get(vocabulary, 0) + self._word_backoff * stem_probs / _ENDINGS
        )
        prev_codes = _lag_codes(codes, lengths, 1)
        bigram_probs = self._pairs.get(
            combine_hashes(vocabulary[prev_codes], vocabulary[codes]), 0
        )
        log_probs = np.log(
            bigram_probs
            + self._pair_backoff.get(vocabulary, 1)[prev_codes] * word_probs[codes]
        )
        sums = [
            np.bincount(parent_indices(lengths), column, len(lengths))
            for column in log_probs.T
        ]
        return np.stack(sums, axis=1) / lengths.clip(min=1)[:, None]
