"""Cached tokenization, at a fraction of the cost of running the tokenizer on every word.

Texts are split at the tokenizer's own boundaries, and each distinct segment is encoded once per
task. The resulting ids are identical to those from tokenizing the whole text.
"""

from __future__ import annotations

import bisect
import itertools
import os
import string
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A task clears its cache of encoded segments once it exceeds this size.
MAX_MEMO_BYTES = 64 << 20

_CACHE_SLOTS = 1 << 22
_ENCODE_BATCH_SIZE = 128

_UNSAFE, _SPACE, _OTHER, _LETTER, _PUNCTUATION = range(5)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Fall back to encoding whole texts if the tokenizer merges across this text's split points.
_PROBE_TEXT = (
    "It's one of the.\nNext,  a  line...\n\n  2024 e.g. x=1; \tcafé (ok)!\r\n A_b\n\n"
)


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A caching tokenizer, built from ``tokenizers`` JSON, that appends ``end_id`` to each text."""

    def __init__(self, tokenizer_json: str, end_id: int):
        # Avoid oversubscribing cores that Spark has allocated to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        fits_uint16 = max(self._tokenizer.get_vocab_size() - 1, end_id) < 2**16
        self.dtype = np.dtype("<u2" if fits_uint16 else "<u4")
        self._end = np.array([end_id], self.dtype)
        self._memo = _TokenCache(self.dtype)
        self._classes = self._byte_classes()
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode([_PROBE_TEXT.encode()])[0].tolist() != [*expected_ids, end_id]:
            self._classes = bytes([_UNSAFE]) * 256

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Encode each UTF-8 text and append the end id. No other special tokens are added."""
        joined = b"".join(texts)
        text_bounds = np.cumsum([0, *map(len, texts)])
        split_offsets = self._cuts(joined, text_bounds)
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(joined)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        )
        segments = segments.dictionary_encode()

        encoded = self._memo.ids_of(segments.dictionary, self._tokenize).take(
            segments.indices
        )
        ids = encoded.values.to_numpy()
        bounds = encoded.offsets.to_numpy()[split_offsets.searchsorted(text_bounds)]
        return [
            np.concatenate([ids[lo:hi], self._end])
            for lo, hi in zip(bounds, bounds[1:])
        ]

    def _cuts(self, joined: bytes, text_bounds: np.ndarray) -> np.ndarray:
        """Find split offsets at text bounds, spaces before words and punctuation after letters."""
        classes = np.frombuffer(joined.translate(self._classes), np.uint8)
        current_class = classes[:-1]
        next_class = classes[1:]
        is_split = np.zeros(len(joined) + 1, bool)
        is_split[:-2] = (current_class == _SPACE) & (next_class >= _OTHER)
        is_split[text_bounds - 1] = False
        is_split[1:-1] |= (current_class == _LETTER) & (next_class == _PUNCTUATION)
        is_split[text_bounds] = True
        return np.flatnonzero(is_split)

    def _tokenize(self, segments: Sequence[bytes]) -> pa.LargeListArray:
        """Encode segments in batches to amortise call overhead, then split the ids by offset."""
        ids, bounds = [], [0]
        for batch in self._runs(segments):
            encoding = self._tokenizer.encode("".join(batch), add_special_tokens=False)
            offsets = encoding.offsets if len(batch) > 1 else []
            for end in itertools.accumulate(map(len, batch[:-1])):
                bounds.append(len(ids) + bisect.bisect_left(offsets, (end,)))
            ids += encoding.ids
            bounds.append(len(ids))
        return pa.LargeListArray.from_arrays(bounds, np.array(ids, self.dtype))

    def _runs(self, segments: Sequence[bytes]) -> list[list[str]]:
        """Batch segments, extending a batch only where a split is guaranteed after any prefix."""
        batches: list[list[str]] = []
        for segment in segments:
            leading = segment[:2].translate(self._classes)
            can_append = (
                len(leading) == 2 and leading[0] == _SPACE and leading[1] >= _OTHER
            )
            if not (can_append and batches and len(batches[-1]) < _ENCODE_BATCH_SIZE):
                batches.append([])
            batches[-1].append(segment.decode(errors="replace"))
        return batches

    def _byte_classes(self) -> bytes:
        """Build the byte class table. Special tokens match first, so no split may touch one."""
        special = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        special_chars = {
            char for token in special for char in token if not char.isalnum()
        }
        unsafe_bytes = "".join(special_chars | {token[0] for token in special}).encode()
        classes = bytearray([_UNSAFE] * 0x21 + [_OTHER] * 0xDF)
        for members, byte_class in (
            (b" \n", _SPACE),
            (string.ascii_letters.encode(), _LETTER),
            (string.punctuation.encode(), _PUNCTUATION),
            (_UNICODE_SPACE_LEAD_BYTES + unsafe_bytes, _UNSAFE),
        ):
            for byte in members:
                classes[byte] = byte_class
        return bytes(classes)


class _TokenCache:
    """A cache of token ids by segment, held in Arrow arrays at a quarter of a dict's memory.

    The cache is direct-mapped: a segment's hash selects a slot, which points to one candidate row.
    """

    def __init__(self, dtype: np.dtype):
        self._ids_type = pa.large_list(pa.from_numpy_dtype(dtype))
        self._forget()

    def ids_of(
        self, segments: pa.Array, tokenize: Callable[[Sequence[bytes]], pa.Array]
    ) -> pa.Array:
        """Return the token ids of each segment, encoding and caching any misses."""
        if self._pieces.nbytes + self._ids.nbytes > MAX_MEMO_BYTES:
            self._forget()
        values = segments.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, values), np.int64) % _CACHE_SLOTS
        rows = self._rows[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._pieces.take(rows), segments)
        ).to_numpy()
        rows[misses] = self._rows[slots[misses]] = len(self._pieces) + np.arange(
            len(misses)
        )
        self._pieces = pa.concat_arrays([self._pieces, segments.take(misses)])
        self._ids = pa.concat_arrays([self._ids, tokenize(values[misses])])
        # The allocator would otherwise retain the memory of every previous copy of the cache.
        pa.default_memory_pool().release_unused()
        return self._ids.take(rows)

    def _forget(self) -> None:
        self._rows = np.zeros(_CACHE_SLOTS, np.int32)
        self._pieces, self._ids = pa.array([b""], pa.large_binary()), pa.array(
            [[]], self._ids_type
        )
