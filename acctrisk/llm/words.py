"""Vectorised word splitting, n-gram hashing and minimiser selection for a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from acctrisk.llm.arrays import (
    GOLDEN_GAMMA,
    expand_counts,
    splitmix64,
    counts_to_offsets,
    run_ends,
    run_starts,
)

WHITE_SPACE = b" \t\n\v\f\r"

_POSITION_BITS = np.uint64(2**32 - 1)


class MinimiserSpans(NamedTuple):
    """Minimisers, each with the word range ``[start, end)`` covered by the windows that selected it."""

    hash: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Words:
    """The words of ``texts``, split on ``separators`` and indexed consecutively across texts. Nulls have no words.

    Word ``i`` belongs to text ``owner[i]`` and is ``source[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words,
    starting at word index ``first[t]``. ``fold_case`` enables ASCII-only case folding.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False
    ):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad the buffer so that an 8-byte read from any word start stays in bounds.
        self.source = b" ".join([b"", *encoded, b" " * 8])
        self.text_offsets = counts_to_offsets([len(text) + 1 for text in encoded]) + 1
        normalised = self.source.translate(
            bytes.maketrans(separators, b" " * len(separators))
        )
        self._spaced = normalised.lower() if fold_case else normalised
        in_word = np.frombuffer(self._spaced, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(encoded)), self.counts)
        self._hashes = None

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within a single text."""
        end_text_ids = self.owner[length - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_ids)] == end_text_ids)

    def phrases(self, start: np.ndarray, end: np.ndarray) -> list[bytes]:
        """Return the words in each ``[start, end)`` range, joined by single spaces."""
        byte_ranges = zip(self.starts[start].tolist(), self.ends[end - 1].tolist())
        raw_phrases = (
            self._spaced[start_byte:end_byte] for start_byte, end_byte in byte_ranges
        )
        return [
            b" ".join(phrase.split()) if b"  " in phrase else phrase
            for phrase in raw_phrases
        ]

    def gram_hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of the ``length``-word n-gram starting at each word. Only valid at ``window_starts``."""
        if self._hashes is None:
            self._hashes = self._word_hashes()
        word_hashes = np.concatenate([self._hashes, np.zeros(length, np.uint64)])
        hashes, span = word_hashes, 1
        for bit in f"{length:b}"[1:]:
            hashes = (
                hashes[:-span] * pow(int(GOLDEN_GAMMA), span, 2**64) + hashes[span:]
            )
            span = 2 * span
            if bit == "1":
                hashes = hashes[:-1] * GOLDEN_GAMMA + word_hashes[span:]
                span = span + 1
        return splitmix64(hashes[:-1])

    def anchors(self, window_size: int, gram: int) -> MinimiserSpans:
        """Return the minimiser of each sliding window of ``window_size`` words.

        The minimiser is the ``gram``-word n-gram with the lowest hash, taking the leftmost on ties. It depends only on
        the window's contents, so identical windows select the same minimiser regardless of position.
        """
        hashes = self.gram_hashes(gram)
        n_candidates = window_size - gram + 1
        rolling_min = (hashes & ~_POSITION_BITS) | np.arange(
            len(hashes), dtype=np.uint64
        )
        span = 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        starts = self.window_starts(window_size)
        min_positions = (rolling_min[starts] & _POSITION_BITS).view(np.int64)
        runs = run_starts(min_positions)
        positions = min_positions[runs]
        return MinimiserSpans(
            hashes[positions],
            positions,
            starts[runs],
            starts[run_ends(runs, len(starts)) - 1] + window_size,
        )

    def _word_hashes(self) -> np.ndarray:
        uint64_view = np.ndarray(len(self._spaced) - 7, "<u8", self._spaced, strides=1)

        def hash_blocks(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            remaining = (end - start).view(np.uint64)
            return splitmix64(
                (uint64_view[start] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * GOLDEN_GAMMA
            )

        hashes = hash_blocks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        word_index, block_index = expand_counts(
            (self.ends[long_words] - self.starts[long_words] - 1) // 8
        )
        word_index = long_words[word_index]
        np.add.at(
            hashes,
            word_index,
            hash_blocks(
                self.starts[word_index] + 8 * (block_index + 1), self.ends[word_index]
            ),
        )
        return hashes
