"""Tokenize batches of text into words and fingerprint sliding word windows (n-grams)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from playtally.llm.batches import lengths_to_offsets, ranges

# Constants from the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _GOLDEN_GAMMA
    mixed += right
    for shift, multiplier in ((30, _FIRST_MIXER), (27, _SECOND_MIXER)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def window_fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint every window of `length` word hashes by repeatedly combining two shorter windows."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = _combine_hashes(hashes[:-step], hashes[step:])
        window_size += step
    return hashes


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the start indices of all `length`-word windows that do not cross a text boundary in `offsets`."""
    return ranges(offsets[:-1], np.maximum(offsets[1:] - length + 1, offsets[:-1]))


class Words:
    """A flat array of words from texts split on ASCII whitespace. Text i starts at `offsets[i]`."""

    def __init__(self, texts: pa.Array) -> None:
        trimmed = pc.ascii_trim_whitespace(texts)
        # Replace empty texts with null, since splitting them would produce one empty word.
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self._words = word_lists.flatten()
        self.offsets = lengths_to_offsets(
            word_lists.value_lengths().fill_null(0).to_numpy()
        )

    def hashes(self, lanes: int) -> np.ndarray:
        """Return a matrix with one row per word and `lanes` (1 or 2) independent 64-bit hashes per row."""
        encoded = self._words.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = np.frombuffer(
            b"".join(map(xxh3_128_digest, vocabulary)), "<u8"
        ).reshape(-1, 2)
        return digests[:, :lanes].take(encoded.indices.to_numpy(), axis=0)

    def joined(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Join the words in each [start, stop) range with single spaces."""
        offsets = lengths_to_offsets(stops - starts).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._words.take(ranges(starts, stops))),
            " ",
        )
