"""Text encoding with a ``tokenizers`` vocabulary, caching the token IDs of each distinct word."""

import json
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from acctrisk.llm.arrays import (
    decode_strings,
    slice_by_weight,
    to_list_array,
    counts_to_offsets,
)
from acctrisk.llm.words import WHITE_SPACE

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_WORD_TERMINATORS = b".,;:!?)\n"

_CALL_BYTES = 1 << 14
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


class Encoder:
    """Caching encoder whose output is identical to tokenizing whole texts with ``add_special_tokens=False``.

    Byte-level BPE never merges across the whitespace before a word, or with the punctuation after it. For these
    tokenizers, texts are split at those boundaries and each segment's token IDs are cached, up to ``memory_bytes``.
    All other tokenizers receive the texts unsplit.
    """

    def __init__(
        self, tokenizer_json: str, match_special_tokens: bool, memory_bytes: int
    ):
        self._memory_bytes = memory_bytes
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = not match_special_tokens
        self._starts_word, self._ends_word = _safe_split_bytes(
            json.loads(tokenizer_json)
        )
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count of each text. Null texts have no tokens."""
        segments, text_starts = self._cut(
            texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        dict_encoded = segments.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.flatten().to_numpy(), np.diff(
            counts_to_offsets(ids.value_lengths().to_numpy())[text_starts]
        )

    def _cut(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        data = b"".join(texts)
        text_offsets = counts_to_offsets([len(text) for text in texts])
        is_boundary = self._before_words(data)
        # Don't attach a text's trailing whitespace to the first word of the next text.
        is_boundary[text_offsets[text_offsets > 0] - 1] = False
        is_boundary[1:-1] |= (
            _byte_mask(ascii_letters.encode(), data)[:-1]
            & _byte_mask(self._ends_word, data)[1:]
        )
        is_boundary[text_offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        return _split_at_offsets(split_offsets, data), np.searchsorted(
            split_offsets, text_offsets
        )

    def _before_words(self, data: bytes) -> np.ndarray:
        """Return a mask of length ``len(data) + 1`` marking each whitespace byte that directly precedes a word."""
        mask = np.zeros(len(data) + 1, bool)
        mask[:-2] = (
            _byte_mask(WHITE_SPACE, data)[:-1] & _byte_mask(self._starts_word, data)[1:]
        )
        return mask

    def _ids_of(self, segments: pa.Array) -> pa.ListArray:
        # Look up the cache keys in the segments, not the reverse, so the hash table is built on the smaller side.
        matches = pc.index_in(self._pieces, value_set=segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        batch_slices = slice_by_weight(pc.binary_length(misses).to_numpy(), _CALL_BYTES)
        ids = pa.concat_arrays(
            [
                self._ids,
                *(self._tokenized(misses[batch_slice]) for batch_slice in batch_slices),
            ]
        )
        if self._pieces.nbytes + misses.nbytes + ids.nbytes <= self._memory_bytes:
            self._pieces, self._ids = pa.concat_arrays([self._pieces, misses]), ids
        return ids.take(cache_indices)

    def _tokenized(self, segments: pa.Array) -> pa.ListArray:
        """Tokenize segments, concatenating them where it is safe because that is twice as fast.

        A word with its leading whitespace can be appended to any segment. Segment boundaries are then recovered from
        the token byte lengths. If those don't align, as with invalid UTF-8, each segment is encoded separately.
        """
        offsets = counts_to_offsets(pc.binary_length(segments).to_numpy())
        data = pc.binary_join(
            to_list_array([len(segments)], segments), pa.scalar(b"", segments.type)
        )[0].as_py()
        is_group_start = np.append(
            ~self._before_words(data)[offsets[:-1]] | (np.diff(offsets) < 2), True
        )
        is_group_start[0] = True
        if not is_group_start.all():
            ids = self._one_by_one(
                _split_at_offsets(offsets[is_group_start], data)
            ).flatten()
            token_offsets = counts_to_offsets(self._token_bytes[ids])
            first_token = np.searchsorted(token_offsets, offsets)
            if (
                token_offsets[-1] == offsets[-1]
                and (token_offsets[first_token] == offsets).all()
            ):
                return to_list_array(np.diff(first_token), ids)
        return self._one_by_one(segments)

    def _one_by_one(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            list(decode_strings(texts)), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


def _byte_mask(byte_set: bytes, data: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), bool
    )


def _split_at_offsets(offsets: np.ndarray, data: bytes) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _safe_split_bytes(config: dict) -> tuple[bytes, bytes]:
    """Return the word-start and word-terminator bytes at which splitting leaves the token IDs unchanged.

    It is safe to split before the whitespace that precedes a word-start byte, and between a letter and a terminator.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added = config.get("added_tokens", [])
    is_plain_byte_level = (
        config.get("normalizer") is None
        and not config["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in added
        )
    )
    unsafe_bytes = _UNICODE_SPACE_LEAD_BYTES + b"".join(
        token["content"].encode()[:1] for token in added
    )
    start_bytes = bytes(code for code in range(0x21, 0x100) if code not in unsafe_bytes)
    end_bytes = bytes(
        code
        for code in _WORD_TERMINATORS
        if not any(chr(code) in token["content"] for token in added)
    )
    return (start_bytes, end_bytes) if is_plain_byte_level else (b"", b"")
