"""Text encoding with a Hugging Face ``tokenizers`` file, caching each word's token ids within a task."""

import json
import os
from array import array
from collections.abc import Callable
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from worthcast.errors import SettingsError
from worthcast.llm.arrays import to_list_array, flatten
from worthcast.llm.words import Words, decode_texts

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_PROBE_TEXT = " a\tb.\n,1\x0b2\x0c's\r c "
# Printable Latin and Cyrillic characters. They normalize independently of context and of the Unicode version.
_PLAIN_CHARACTERS = "".join(
    map(chr, [*range(0x21, 0x7F), *range(0xA1, 0x180), *range(0x400, 0x460)])
)
# A byte-level tokenizer maps printable bytes to themselves and all other bytes to code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = {byte: 0x100 + rank for rank, byte in enumerate(_NON_PRINTABLE_BYTES)}


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer JSON file, defaulting to the word-level BPE in ``TOKENIZER_DIR``.

    The content is read once on the driver and serialized with the tasks, so executors do not need the file.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise SettingsError("name a tokenizer file, or set TOKENIZER_DIR")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, single-threaded by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_pretokenizer_pattern(config: dict) -> str | None:
    """Return the pre-tokenizer regex if texts can be encoded word by word, otherwise None.

    This requires a byte-level tokenizer that lowercases its input and keeps only regex matches, none of which contain
    whitespace. A text's token ids are then the concatenation of its words' token ids.
    """
    match config:
        case {
            "normalizer": {
                "normalizers": [
                    {"type": "NFC"},
                    {"pattern": {"Regex": r"\s+"}, "content": " "},
                    {"type": "Lowercase"},
                ]
            },
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "type": "Split",
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
            "added_tokens": added_tokens,
        } if not regex.compile(pattern).groups and not any(
            token["normalized"] for token in added_tokens
        ):
            pieces = [token["content"] for token in added_tokens] + regex.findall(
                pattern, _PROBE_TEXT
            )
            return None if regex.search(r"\s", "".join(pieces)) else pattern
    return None


class WordTokenCache:
    """Encodes texts word by word, using a word-to-token-ids cache capped at ``most_bytes``.

    The cache is direct-mapped: each word hashes to one slot, and the full key is compared on lookup. A collision only
    causes the word to be re-encoded.
    """

    def __init__(self, most_bytes: int = 18 * 2**20, slots: int = 2**21):
        self._most_bytes = most_bytes
        self._entry_in_slot = np.zeros(slots, np.int32)
        # Entry 0 is the empty word, used as the sentinel for an unused slot.
        self._words = self._ids = pa.array([b""])

    def __call__(
        self, encode: Callable[[pa.Array], pa.Array], texts: pa.Array
    ) -> pa.Array:
        """Return the packed token ids of each text, calling ``encode`` on the deduplicated cache misses."""
        word_index = Words(texts)
        words = word_index.spans(word_index.starts, word_index.ends).cast(pa.binary())
        slots = word_index.hashes() % len(self._entry_in_slot)
        entries = self._entry_in_slot[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        insertable = misses[entries[misses] == 0]
        new_words = words.take(misses).dictionary_encode()
        entries[misses] = len(self._words) + new_words.indices.to_numpy()
        self._entry_in_slot[slots[insertable]] = entries[insertable]
        self._ids = pa.concat_arrays([self._ids, encode(new_words.dictionary)])
        self._words = pa.concat_arrays([self._words, new_words.dictionary])
        ids = unpack_ids(self._ids.take(entries))
        while self._words.nbytes + self._ids.nbytes > self._most_bytes:
            # Evict the newer half, since frequent words tend to be cached early.
            keep_count = len(self._words) // 2
            self._words, self._ids = self._words[:keep_count], self._ids[:keep_count]
            self._entry_in_slot[self._entry_in_slot >= keep_count] = 0
        return pack_ids(
            to_list_array(ids.values, ids.offsets.to_numpy()[word_index.bounds])
        )


class Encoder:
    """Encodes a batch of texts as lists of token ids, matching ``tokenizers`` output without special tokens.

    Nulls are treated as empty strings, and invalid UTF-8 bytes as replacement characters.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pattern = get_pretokenizer_pattern(config)
        added_first_chars = {token["content"][0] for token in config["added_tokens"]}
        self._definition = tokenizer_json
        self._pieces = pattern and regex.compile(f"{pattern}|\n")
        self._plain = frozenset(_PLAIN_CHARACTERS) - added_first_chars
        self._tokenizer = self._known_words = self._known_pieces = None

    @property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, loaded lazily on first use."""
        if self._tokenizer is None:
            self._tokenizer = load_tokenizer(self._definition)
        return self._tokenizer

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if not self._pieces:
            return unpack_ids(
                pa.array(self.encode_texts(decode_texts(texts)), pa.binary())
            )
        if self._known_words is None:
            self._known_words, self._known_pieces = WordTokenCache(), WordTokenCache()
        return unpack_ids(self._known_words(self._encode_new_words, texts))

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """Encode each text as packed 32-bit token ids."""
        return [
            array(
                "I", self.tokenizer.encode(text, add_special_tokens=False).ids
            ).tobytes()
            for text in texts
        ]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Encode distinct pieces that are already normalized, pre-tokenized and mapped to byte-level symbols."""
        tokenize = self.tokenizer.model.tokenize
        return [
            array("I", [token.id for token in tokenize(piece)]).tobytes()
            for piece in pieces
        ]

    def _encode_new_words(self, new_words: pa.Array) -> pa.Array:
        """Encode uncached words.

        Words made up of plain characters are pre-tokenized in bulk, because the library's per-word preprocessing costs
        more than the encoding itself.
        """
        words = decode_texts(new_words)
        is_plain = np.fromiter(map(self._plain.issuperset, words), bool)
        pretokenized = " ".join(
            self._pieces.findall("\n".join([*compress(words, is_plain), ""]).lower())
        ).split("\n")[:-1]
        plain_ids = self._known_pieces(
            self._encode_new_pieces, pa.array(pretokenized, pa.string())
        )
        fallback_ids = pa.array(
            self.encode_texts(list(compress(words, ~is_plain))), pa.binary()
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, fallback_ids]).take(indices)

    def _encode_new_pieces(self, new_pieces: pa.Array) -> pa.Array:
        decoded = (
            piece.decode("latin-1")
            for piece in new_pieces.to_numpy(zero_copy_only=False)
        )
        symbols = [
            piece if piece.isascii() else piece.translate(_BYTE_SYMBOLS)
            for piece in decoded
        ]
        return pa.array(self.encode_pieces(symbols), pa.binary())


def pack_ids(ids: pa.ListArray) -> pa.Array:
    """Pack each list of token ids into a binary value of little-endian unsigned 32-bit integers."""
    offsets = ids.offsets.to_numpy()
    buffers = [
        None,
        pa.py_buffer(4 * (offsets - offsets[0])),
        pa.py_buffer(flatten(ids).astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    """Unpack the output of ``pack_ids`` into lists of token ids. Nulls become empty lists."""
    packed = packed.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
    ids = np.frombuffer(data or b"", "<i4", (offsets[-1] - offsets[0]) // 4, offsets[0])
    return to_list_array(ids, (offsets - offsets[0]) // 4)
