"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

import numpy as np
import pyarrow as pa

from worthcast.llm.arrays import (
    GOLDEN_GAMMA,
    HashGroups,
    sizes_to_offsets,
    mix64,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
PREFIX_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words:
    """A batch of texts split into words on ``separators``, indexed across the batch. Nulls are treated as empty.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. Text ``t`` has ``counts[t]`` words and
    starts at word index ``bounds[t]`` and byte offset ``offsets[t]``. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        *,
        lower: bool = False,
        separators: bytes = WHITE_SPACE
    ):
        self.texts = _as_bytes(texts)
        # Pad the buffer so that an 8-byte read from any text position stays in bounds.
        data = b" ".join([b"", *self.texts, b" " * 8])
        self.data = data.lower() if lower else data
        is_word_byte = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = 1 + sizes_to_offsets(
            np.fromiter(map(len, self.texts), np.int64) + 1
        )
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(self.texts)), self.counts)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each span. Spans must be sorted and non-overlapping."""
        offsets = np.append(np.column_stack([starts, ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).take(
            np.arange(len(starts)) * 2
        )

    def eight_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the first eight bytes of each span as a zero-padded uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & PREFIX_MASKS[np.minimum(ends - starts, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(self.eight_bytes(self.starts, self.ends))
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        chunk_indices = concat_ranges(1, extra_chunks)
        chunk_hashes = mix64(
            self.eight_bytes(
                self.starts[word_indices] + 8 * chunk_indices, self.ends[word_indices]
            )
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunk_hashes + chunk_indices.view(np.uint64) * GOLDEN_GAMMA),
            sizes_to_offsets(extra_chunks)[:-1],
        )
        return mix64(hashes)

    def window_starts(self, ngram_size: int) -> np.ndarray:
        """Return the starting word index of every n-gram that fits within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )

    def own_counts(self, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Count each n-gram's occurrences within its own text, given its starting word index and hash."""
        groups = HashGroups(hashes + self.owners[starts].view(np.uint64) * GOLDEN_GAMMA)
        return groups.sizes[groups.of]


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return [text.decode(errors="replace") for text in _as_bytes(texts)]


def _as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def window_hashes(
    word_hashes: np.ndarray, ngram_size: int, seed: int = 0
) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` words. Different seeds give independent hashes."""
    hashes = mix64(word_hashes + np.uint64(seed))
    current_size = 1
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_size += step
    return hashes
