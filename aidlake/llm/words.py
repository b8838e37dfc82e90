"""Word tokenisation. Throughout this package, words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from aidlake.llm.arrays import lengths_to_offsets, concat_ranges

WHITESPACE = " \t\n\v\f\r"

_NON_LETTER_PATTERN = r"^\PL+|[^\pL\pM]\PL*"


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null text."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts.

    ``codes`` index into ``vocabulary``, and ``offsets`` mark the text boundaries in ``codes``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace. Null text yields no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        flat_words = word_lists.flatten()
        empty_indices = np.flatnonzero(pc.binary_length(flat_words).to_numpy() == 0)
        encoded = flat_words.dictionary_encode()
        codes = np.delete(encoded.indices.to_numpy(), empty_indices)
        return cls(
            encoded.dictionary, codes, offsets - np.searchsorted(empty_indices, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def window_counts(self, width: int) -> np.ndarray:
        return np.maximum(self.counts - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], self.window_counts(width))

    def letters_only(self) -> TokenizedTexts:
        """Re-tokenise the texts into lowercase runs of letters and combining marks."""
        lowercased = pc.utf8_lower(self.vocabulary)
        has_non_letters = pc.invert(pc.utf8_is_alpha(lowercased))
        cleaned = pc.replace_substring_regex(
            lowercased.filter(has_non_letters), _NON_LETTER_PATTERN, " "
        )
        vocab_tokens = TokenizedTexts.of(
            pc.replace_with_mask(lowercased, has_non_letters, cleaned)
        )
        lengths = vocab_tokens.counts[self.codes]
        codes = vocab_tokens.codes[
            concat_ranges(vocab_tokens.offsets[self.codes], lengths)
        ]
        return TokenizedTexts(
            vocab_tokens.vocabulary, codes, lengths_to_offsets(lengths)[self.offsets]
        )

    def joined(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words at ``positions`` with single spaces, one text per ``offsets`` range."""
        selected_words = self.vocabulary.take(self.codes[positions])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), selected_words), " "
        )
