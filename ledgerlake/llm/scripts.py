"""Unicode script detection, script-aware tokenization and character n-gram hashing."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ledgerlake.llm.words import TokenSpans, flatten_to_bytes, pad_texts

# Recognized Unicode scripts. Letters from all other scripts share one extra category.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi Gujarati Oriya "
    "Tamil Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic "
    "Khmer Mongolian Hiragana Katakana Han"
).split()
_MARK_KIND = 1
N_KINDS = len(SCRIPTS) + 3
_BUCKET_BITS = 17
N_BUCKETS = 1 << _BUCKET_BITS
# The 32-bit primes of xxHash.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@cache
def script_table() -> np.ndarray:
    """Map code points to kinds: 0 for non-letters, 1 for combining marks, 2 and up for scripts."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    all_chars = "".join(map(chr, range(len(table))))
    char_classes = [
        r"\p{M}",
        r"\p{L}",
        *(rf"[\p{{Script={name}}}&&\p{{L}}]" for name in SCRIPTS),
    ]
    for kind, char_class in enumerate(char_classes, start=_MARK_KIND):
        for script_range in regex.finditer(f"{char_class}+", all_chars, regex.V1):
            table[slice(*script_range.span())] = kind
    return table


class ScriptWords(TokenSpans):
    """Lowercased texts tokenized into runs of same-script letters and their combining marks.

    Attributes:
        scripts, lengths: Each word's script kind and length in code points.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray):
        texts = pad_texts(pc.utf8_lower(texts))
        decoded = str(flatten_to_bytes(texts)[0].data, "utf-8")
        self._chars = np.frombuffer(decoded.encode("utf-32-le"), "<u4")
        kinds = table.take(self._chars)
        if (is_mark := kinds == _MARK_KIND).any():
            kinds = kinds[
                np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(kinds))))
            ]
        super().__init__(kinds, np.cumsum([0, *pc.utf8_length(texts).to_numpy()]))
        self._is_letter = kinds != 0
        self.scripts, self.lengths = kinds[self.starts], self.ends - self.starts

    def ngram_buckets(self) -> list[np.ndarray]:
        """Return the unigram, bigram and trigram hash buckets for each letter.

        The bigram adds the previous character, and the trigram also adds the next one. Non-letters
        are treated as word boundaries.
        """
        chars = self._chars * self._is_letter
        is_letter = self._is_letter[1:-1]
        current = chars[1:-1]
        previous = chars[:-2]
        following = chars[2:]
        hashes, buckets = np.uint32(0), []
        for codes, prime in zip(
            (current, previous, following), _HASH_MULTIPLIERS, strict=True
        ):
            hashes = (hashes + codes) * prime
            buckets.append((hashes >> (32 - _BUCKET_BITS))[is_letter].astype(np.intp))
        return buckets
