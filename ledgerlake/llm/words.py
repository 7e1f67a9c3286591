"""Vectorized tokenization of text batches into flat arrays, with 64-bit hashing of token spans."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables marking which byte values are part of a token.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
NOT_PUNCTUATION = np.array(
    [byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)]
)

# Odd-valued constants from the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


def pad_texts(texts: pa.Array) -> pa.LargeStringArray:
    """Pad each text with a space on both sides so that tokens never cross text boundaries."""
    empty = pa.scalar("", pa.large_string())
    space = pa.scalar(" ", pa.large_string())
    return pc.binary_join_element_wise(
        empty, texts.cast(pa.large_string()), empty, space
    )


def flatten_to_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of a newly built (unsliced) array."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, bounds[-1]), bounds


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively so that each output bit depends on all input bits."""
    values = (values ^ (values >> 32)) * np.uint64(_MIX_MULTIPLIER)
    return values ^ (values >> 29)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


class SpanHasher:
    """Hashes any span of an array in constant time, using polynomial hash prefix sums."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values) + 1, _HASH_BASE, np.uint64)
        np.cumprod(powers, out=powers)
        self._sums = np.zeros_like(powers)
        np.multiply(values, powers[:-1], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        # Together these cancel a span's starting power, making its hash position-independent.
        self._shifts = powers[::-1]
        self._scale = np.uint64(pow(_HASH_BASE, -len(values), 2**64))

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix_bits(
            (self._sums[ends] - self._sums[starts]) * self._shifts[starts] * self._scale
        )


class TokenSpans:
    """Token spans in concatenated, padded texts. A token is a run of one nonzero character class.

    Attributes:
        starts, ends: Start and end offset of each token.
        first: Index of each text's first token, followed by the total token count.
        counts: Number of tokens in each text.
    """

    def __init__(self, char_classes: np.ndarray, text_bounds: np.ndarray):
        edges = np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1
        start_edge_indices = np.flatnonzero(char_classes[edges])
        self.starts = edges[start_edge_indices]
        self.ends = edges[start_edge_indices + 1]
        self.first = np.searchsorted(self.starts, text_bounds)
        self.counts = np.diff(self.first)
        self._text_starts = text_bounds + 1

    @cached_property
    def text_of(self) -> np.ndarray:
        """Index of the text that contains each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def offsets(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert token spans to start and end offsets within their original, unpadded texts."""
        text_starts = self._text_starts[self.text_of[starts]]
        return self.starts[starts] - text_starts, self.ends[ends - 1] - text_starts

    def with_room(self, starts: np.ndarray, n_tokens: int) -> np.ndarray:
        """Filter ``starts`` to those where a span of ``n_tokens`` fits within the same text."""
        return starts[starts + n_tokens <= self.first[self.text_of[starts] + 1]]


class TokenizedTexts(TokenSpans):
    """Tokens of ASCII-lowercased texts. ``data`` holds the underlying byte buffer."""

    def __init__(self, texts: pa.Array, is_token_byte: np.ndarray):
        self.data, text_bounds = flatten_to_bytes(pad_texts(pc.ascii_lower(texts)))
        super().__init__(is_token_byte.take(self.data), text_bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """Hash of each token's bytes."""
        return self.byte_hashes(self.starts, self.ends)

    def byte_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each ``[start, end)`` byte range of ``data``."""
        return SpanHasher(self.data)(starts, ends) + (ends - starts).view(np.uint64)

    @cached_property
    def span_hashes(self) -> SpanHasher:
        """Callable that hashes token spans given as ``[start, end)`` token indices."""
        return SpanHasher(self.hashes)

    def shingles(self, n_tokens: int) -> np.ndarray:
        """Hash every shingle of ``n_tokens``. Use ``with_room`` to drop those that cross texts."""
        n_shingles = max(0, len(self.starts) - n_tokens + 1)
        return self.span_hashes(
            slice(0, n_shingles), slice(n_tokens, n_tokens + n_shingles)
        )
