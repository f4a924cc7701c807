"""Batch tokenization that encodes each distinct word only once.

A byte-level tokenizer pre-tokenizes text with a regex, and no token crosses those boundaries. This
module splits text only where that regex splits regardless of context, so the token ids are unchanged.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from playtally.llm.batches import flatten_bytes, lengths_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 128 * 2**20
_CACHE_ENTRY_BYTES = 130
_WORDS_PER_CALL = 256

_SPACES, _PUNCTUATION = " \n", ".,"
# Printable ASCII and U+00C0 to U+07FF. These ranges contain no Unicode whitespace.
_VISIBLE_CHARS = frozenset(map(chr, [*range(0x21, 0x7F), *range(0xC0, 0x800)]))


def _splits_by_pattern(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    uses_regex = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    added_tokens_cross_boundaries = any(
        re.search(f"[{_SPACES}{_PUNCTUATION}]", token["content"])
        or token["lstrip"]
        or token["rstrip"]
        for token in config["added_tokens"]
    )
    modifies_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    return uses_regex and not modifies_text and not added_tokens_cross_boundaries


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where whitespace follows a visible character or punctuation follows a-z."""

    def find_positions(characters: str) -> np.ndarray:
        return (
            np.flatnonzero(
                np.logical_or.reduce([data[2:] == byte for byte in characters.encode()])
            )
            + 2
        )

    def is_between(positions: np.ndarray, low: int, high: int) -> np.ndarray:
        return (data[positions] >= low) & (data[positions] <= high)

    spaces = find_positions(_SPACES)
    punctuation = find_positions(_PUNCTUATION)
    follows_visible = is_between(spaces - 1, 0x21, 0x7E) | is_between(
        spaces - 2, 0xC3, 0xDF
    )
    return np.concatenate(
        [
            spaces[follows_visible],
            punctuation[is_between(punctuation - 1, ord("a"), ord("z"))],
        ]
    )


class TextEncoder:
    """Encodes text with a `tokenizers` JSON definition, without special tokens, truncation or padding.

    If the tokenizer does not allow safe word splitting, each text is treated as a single word.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_by_pattern(config := json.loads(tokenizer_json))
        if self._by_word:
            sizes = {
                token_id: len(token)
                for token, token_id in config["model"]["vocab"].items()
            }
            sizes |= {
                token["id"]: len(token["content"].encode())
                for token in config["added_tokens"]
            }
            self._token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
                np.int64
            )
        self._cache: dict[str, bytes] = {}
        self._cached_bytes = 0

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids packed as little-endian uint32. Texts must not be null."""
        data, text_offsets = flatten_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        if self._by_word:
            is_split[_find_word_ends(data)] = True
        word_offsets = np.flatnonzero(is_split)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, id_offsets = flatten_bytes(
            pa.array(self._ids_of(distinct_words), pa.large_binary()).take(
                words.indices
            )
        )
        bounds = id_offsets[np.searchsorted(word_offsets, text_offsets)]
        return [text_ids.tobytes() for text_ids in np.split(ids, bounds[1:-1])]

    def _ids_of(self, words: list[str]) -> list[bytes]:
        if self._cached_bytes > CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        batchable_words = []
        for word in set(words).difference(self._cache):
            if self._by_word and word[0] in _SPACES and word[-1] in _VISIBLE_CHARS:
                batchable_words.append(word)
            else:
                self._remember([word], [self._encoded([word]).tobytes()])
        if batchable_words:
            self._remember(batchable_words, self._encoded_in_chains(batchable_words))
        return list(map(self._cache.__getitem__, words))

    def _encoded_in_chains(self, words: list[str]) -> list[bytes]:
        """Encode concatenated words to amortize call overhead, then split the ids using token byte lengths."""
        ids = self._encoded(map("".join, batched(words, _WORDS_PER_CALL)))
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            flatten_bytes(pa.array(words))[1],
        )
        packed = ids.tobytes()
        return [
            packed[start:end]
            for start, end in pairwise((bounds * TOKEN_ID_DTYPE.itemsize).tolist())
        ]

    def _encoded(self, texts: Iterable[str]) -> np.ndarray:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )

    def _remember(self, words: list[str], ids: list[bytes]) -> None:
        self._cache.update(zip(words, ids))
        self._cached_bytes += (
            sum(map(len, words)) + sum(map(len, ids)) + _CACHE_ENTRY_BYTES * len(words)
        )
