"""Batch encoding of texts to token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from aidlake.llm.arrays import lengths_to_offsets

# Pre-tokenizer regex that byte-level BPE uses to split text before applying merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte-level BPE maps printable Latin-1 bytes to themselves and the rest to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_REMAPPED_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), 0x100)
)

_RUN_PROBE_CHARS = 1000


class Encoder:
    """Encodes texts to token ids without truncation or special tokens.

    Byte-level BPE vocabularies whose ids follow merge order use ``tiktoken``, which produces the
    same ids much faster. Special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._ranks = _build_merge_ranks(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat little-endian uint32 array of token ids and the per-text offsets."""
        ids = [self._encode_one(text) for text in texts.to_pylist()]
        return np.concatenate(ids).astype("<u4"), lengths_to_offsets(
            [len(token_ids) for token_ids in ids]
        )

    def _encode_one(self, text: str) -> np.ndarray:
        if self._ranks and not _has_long_run(text):
            return self._fast.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer


def _build_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_plain_bpe = (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(token["special"] for token in config.get("added_tokens", []))
    )
    if not is_plain_bpe:
        return None
    vocabulary = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [
        *map(chr, [*_PRINTABLE_BYTES, *_REMAPPED_CODEPOINT_TO_BYTE]),
        *merged_tokens,
    ]
    if vocabulary.keys() >= set(tokens) and np.all(
        np.diff(list(map(vocabulary.get, merged_tokens))) > 0
    ):
        return {
            token.translate(_REMAPPED_CODEPOINT_TO_BYTE).encode("latin-1"): vocabulary[
                token
            ]
            for token in tokens
        }
    return None


def _has_long_run(text: str) -> bool:
    """Check for a long run of whitespace or non-whitespace, which can make ``tiktoken`` fail."""
    starts = range(0, len(text) - _RUN_PROBE_CHARS, _RUN_PROBE_CHARS)
    return any(
        len(text[start : start + _RUN_PROBE_CHARS].split(maxsplit=1)) < 2
        for start in starts
    )
