"""Tokenizer file loading and byte-level BPE over flat arrays."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from vitrine.llm.texts import as_binary, flat

# Token ids are serialized as byte strings of this dtype, the same format that trainers memory-map.
TOKEN_ID = np.dtype("<u4")
CACHED_WORDS = 2**18

# The ByteLevel pre-tokenizer's split pattern, and the bytes that its byte-to-Unicode mapping leaves unchanged.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


def read_byte_bpe(path: str) -> str:
    """Read and validate a ``tokenizers`` JSON definition. Tasks receive this string, so they need no file access."""
    definition = Path(path).read_text(encoding="utf-8")
    byte_bpe(definition)
    return definition


@lru_cache(maxsize=1)
def byte_bpe(definition: str) -> ByteBpe:
    """Build a tokenizer from its JSON definition, cached per process."""
    return ByteBpe(json.loads(definition))


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text ``offsets`` merged with the positions in ``data`` where whitespace follows a word.

    No token spans a boundary, so the two sides can be tokenized independently.
    """
    is_whitespace = (data == 0x20) | (data == 0x0A)
    candidates = np.flatnonzero(is_whitespace[1:] & (data[:-1] > 0x20)) + 1
    # Non-ASCII whitespace starts with one of these UTF-8 lead bytes. Skipping a boundary is always safe.
    two_byte_lead = data.take(candidates - 2, mode="clip")
    three_byte_lead = data.take(candidates - 3, mode="clip")
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[
        candidates[
            (two_byte_lead != 0xC2)
            & ((three_byte_lead < 0xE1) | (three_byte_lead > 0xE3))
        ]
    ] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class ByteBpe:
    """Byte-level BPE tokenizer whose ids match the ``tokenizers`` library with ``add_special_tokens=False``."""

    def __init__(self, definition: dict) -> None:
        _check_supported(definition)
        non_printable_bytes = (
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        )
        unicode_to_byte = dict(enumerate(non_printable_bytes, 256))
        special_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        vocabulary = definition["model"]["vocab"].items()
        ranks = {
            text.translate(unicode_to_byte).encode("latin-1"): rank
            for text, rank in vocabulary
            if text not in special_tokens
        }
        id_to_bytes = {rank: piece for piece, rank in ranks.items()} | {
            rank: text.encode() for text, rank in special_tokens.items()
        }

        self._pieces = pa.array(
            [id_to_bytes.get(rank, b"") for rank in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )
        self._merger = tiktoken.Encoding(
            "own",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._find_special = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        ).search
        self._word_ids = lru_cache(CACHED_WORDS)(self._encode_word)
        self.token_sizes = pc.binary_length(self._pieces).to_numpy()
        self.narrowest_id = np.min_scalar_type(max(id_to_bytes))

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each UTF-8 text delimited by ``offsets`` independently, returning token ids and per-text offsets."""
        boundaries = find_word_boundaries(data, offsets)
        words = as_binary(data, boundaries).dictionary_encode()
        distinct_words = words.dictionary.view(pa.string()).to_numpy(
            zero_copy_only=False
        )
        encoded = pa.array(list(map(self._word_ids, distinct_words)), pa.large_binary())
        ids, word_offsets = flat(encoded.take(words.indices), TOKEN_ID)
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Decode each id sequence delimited by ``offsets`` to bytes, skipping unknown ids."""
        masked_ids = pa.array(ids, mask=ids >= len(self._pieces))
        data, token_offsets = flat(self._pieces.take(masked_ids))
        return as_binary(data, token_offsets[offsets])

    def _encode_word(self, word: str) -> bytes:
        if self._find_special(word):
            return array(
                "I", self._merger.encode(word, allowed_special="all")
            ).tobytes()
        return array("I", self._merger.encode_ordinary(word)).tobytes()


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), definition["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    )
    if not is_supported:
        raise ValueError(
            "the tokenizer must be byte-level BPE without a normalizer, prefix space or dropout"
        )
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError("the tokenizer's ids must follow the order of its merges")
    for token in definition["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"\s", token["content"])
        ):
            raise ValueError(
                f"the added token {token['content']!r} depends on white space"
            )
