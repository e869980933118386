"""Byte-pair encoding (BPE) and decoding. Encoding uses a depth-first traversal of a trie of distinct words.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of that pair's text.
The encoding of a prefix is therefore determined by its *last token*: the unique token that ends the prefix and is
compatible with the last token of the text before it. This state is computed once per trie node and reused by all words
that share the prefix.

The ``tokenizers`` library provides only the configured normalizer and pre-tokenizer. Merging is implemented here.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from worthcast.errors import SettingsError
from worthcast.llm.arrays import to_list_array, sizes_to_offsets
from worthcast.llm.dataflow import map_text_batches
from worthcast.llm.tokenization import (
    Encoder,
    load_tokenizer,
    pack_ids,
    read_tokenizer,
    unpack_ids,
)

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
# All byte-level symbols are below this code point. Adding it to a symbol gives its end-of-word variant.
_WORD_END = 0x200
_PAIR_CACHE_SIZE = 150_000


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    *,
    packed: bool = False,
    and_decode: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each text, without adding special tokens or truncating.

    The ids are an array, or a binary of little-endian unsigned 32-bit integers if ``packed`` is set. ``and_decode``
    also adds the output of ``decode_documents``, avoiding a second Python worker per task. All rows are preserved, and
    null or empty texts produce no ids. No shuffle is needed: each task builds tries of the words it has not yet seen.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    encoder = TrieEncoder(tokenizer_json)
    decode = _build_decoder(tokenizer_json) if and_decode else None

    def encode(texts: pa.Array) -> list:
        ids = encoder(texts)
        columns = [
            pack_ids(ids) if packed else ids,
            pc.list_value_length(ids).cast(pa.int64()),
        ]
        return [*columns, decode(ids)] if decode else columns

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    return map_text_batches(
        documents, encode, f"{schema}, decoded string" if and_decode else schema
    )


def decode_documents(
    encoded_documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode ``token_ids`` (array or packed binary) into a ``decoded`` column, keeping special tokens.

    Uses the tokenizer's decoder, or joins tokens with spaces if none is configured. Null and unknown ids are skipped,
    and a null or empty list decodes to an empty string.
    """
    decode = _build_decoder(read_tokenizer(tokenizer_path))
    return map_text_batches(
        encoded_documents,
        lambda id_lists: [decode(id_lists)],
        "decoded string",
        "token_ids",
    )


def _build_decoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    tokenizer = load_tokenizer(tokenizer_json)
    decoder = tokenizer.decoder
    vocab_size = max(tokenizer.get_vocab().values()) + 1
    id_to_token = pa.array(
        map(tokenizer.id_to_token, range(vocab_size + 1)), pa.string()
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        id_lists = id_lists if pa.types.is_list(id_lists.type) else unpack_ids(id_lists)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = id_to_token.take(
            np.where((ids < 0) | (ids > vocab_size), vocab_size, ids)
        )
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        if decoder is None:
            return pc.binary_join(to_list_array(tokens, offsets), " ")
        return pa.array(
            map(decoder.decode, to_list_array(tokens, offsets).to_pylist()), pa.string()
        )

    return decode


class BpeModel:
    """Byte-level BPE model that encodes words by tracking the last token of each prefix."""

    def __init__(self, model: dict):
        if model.get("type") != "BPE" or any(
            model.get(option) for option in _UNSUPPORTED_OPTIONS
        ):
            raise SettingsError(
                f"the tokenizer must be a BPE without {', '.join(_UNSUPPORTED_OPTIONS)}"
            )
        vocabulary = model["vocab"]
        self._suffix = model.get("end_of_word_suffix")
        merge_pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(merge_pairs)
        }
        self._known_pairs: dict[int, bool] = {}
        # Map each token id to its symbols and to the (rank, left, right) of its merge. Base symbols have rank -1.
        symbols = {token: text for text, token in vocabulary.items() if len(text) == 1}
        if self._suffix:
            symbols |= {
                token: self._symbols(text[0])
                for text, token in vocabulary.items()
                if text[1:] == self._suffix
            }
        self._origins = dict.fromkeys(symbols, (-1, None, None))
        for rank, pair in enumerate(merge_pairs):
            left, right, token = (
                vocabulary[pair[0]],
                vocabulary[pair[1]],
                vocabulary["".join(pair)],
            )
            if left not in symbols or right not in symbols:
                raise SettingsError(
                    "the tokenizer merges a token before the merge that makes it"
                )
            symbols[token] = symbols[left] + symbols[right]
            # A token is unreachable if its own text encodes differently, so it is excluded from _origins.
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right, rank)
            ):
                self._origins[token] = (rank, left, right)
        self._tokens = {symbols[token]: token for token in self._origins}

    def _symbols(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + _WORD_END) if self._suffix else word

    def _stay_apart(self, left: int, right: int, rank_limit: float = inf) -> bool:
        """Check that no merge ranked before ``rank_limit`` crosses the boundary between two tokens as they are built.

        Undoes their merges in reverse order, checking the pair at the boundary. Rank ties go to the leftmost merge.
        """
        while self._ranks.get(left << 32 | right, inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

    def encode(self, words: list[str]) -> list[bytes]:
        """Encode each word as packed 32-bit token ids. Words must be distinct and non-empty."""
        if len(self._known_pairs) > _PAIR_CACHE_SIZE:
            self._known_pairs.clear()
        encodings = dict.fromkeys(map(self._symbols, words))
        lookup_token = self._tokens.get
        pair_cache = self._known_pairs
        # The last token and its start offset for each prefix of the current word, indexed by prefix length.
        max_length = max(map(len, encodings), default=0)
        last_tokens = [0] * (max_length + 1)
        token_starts = [0] * (max_length + 1)
        for common_prefix_length, word in _walk_depth_first(_build_trie(encodings)):
            for end in range(common_prefix_length + 1, len(word) + 1):
                # Try extending the previous token (the common case), then fall back to the shortest candidates first.
                start, fallback_start = token_starts[end - 1], end
                while True:
                    if (token := lookup_token(word[start:end])) is not None:
                        if not start:
                            break
                        if (
                            is_compatible := pair_cache.get(
                                pair_key := last_tokens[start] << 32 | token
                            )
                        ) is None:
                            is_compatible = pair_cache[pair_key] = self._stay_apart(
                                last_tokens[start], token
                            )
                        if is_compatible:
                            break
                    if not fallback_start:
                        raise SettingsError(
                            f"the vocabulary has no token for a symbol of {word[:end][-20:]!r}"
                        )
                    start = fallback_start = fallback_start - 1
                last_tokens[end], token_starts[end] = token, start
            ids, end = [], len(word)
            while end:
                ids.append(last_tokens[end])
                end = token_starts[end]
            encodings[word] = array("I", ids[::-1]).tobytes()
        return list(encodings.values())


def _build_trie(words: Iterable[str]) -> dict:
    """Build a trie of distinct words as nested dicts keyed by symbol. Single-word branches collapse to the word."""
    root: dict = {}
    for word in words:
        node, depth = root, 0
        while (
            child := node.setdefault(symbol := word[depth : depth + 1], word)
        ) is not word:
            depth += 1
            if isinstance(child, str):
                child = node[symbol] = {child[depth : depth + 1]: child}
            node = child
    return root


def _walk_depth_first(trie: dict) -> Iterator[tuple[int, str]]:
    """Yield ``(common_prefix_length, word)`` for each word, where the prefix is shared with the previous word."""
    stack = [iter(trie.values())]
    common_prefix_length = 0
    while stack:
        for child in stack[-1]:
            if not isinstance(child, str):
                stack.append(iter(child.values()))
                break
            yield common_prefix_length, child
            common_prefix_length = len(stack) - 1
        else:
            stack.pop()
            common_prefix_length = len(stack) - 1


class TrieEncoder(Encoder):
    """Encoder that pre-tokenizes texts according to the tokenizer config and encodes all pieces with ``BpeModel``."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        config = json.loads(tokenizer_json)
        added_tokens = sorted(
            config["added_tokens"], key=lambda token: -len(token["content"])
        )
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ):
            raise SettingsError("added tokens must match as plain text")
        if config["normalizer"] and any(token["normalized"] for token in added_tokens):
            raise SettingsError("added tokens must match before normalisation")
        if "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
            raise SettingsError("the tokenizer must work on bytes")
        self._added = {
            token["content"]: array("I", [token["id"]]).tobytes()
            for token in added_tokens
        }
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, self._added)) or '(?!)'})"
        )
        self._merges = BpeModel(config["model"])

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        return self._merges.encode(pieces)

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        pieces_per_text = list(map(self._split, texts))
        ids_by_piece = {added_id: added_id for added_id in self._added.values()}
        unique_pieces = list(set().union(*pieces_per_text).difference(ids_by_piece))
        ids_by_piece.update(
            zip(unique_pieces, self.encode_pieces(unique_pieces), strict=True)
        )
        return [
            b"".join(map(ids_by_piece.get, text_pieces))
            for text_pieces in pieces_per_text
        ]

    def _split(self, text: str) -> list[str | bytes]:
        """Normalize and pre-tokenize a text into pieces. Added tokens are returned inline as byte-encoded ids."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        pieces = []
        for index, part in enumerate(self._added_pattern.split(text)):
            if index % 2:
                pieces.append(self._added[part])
            else:
                normalized = normalizer.normalize_str(part) if normalizer else part
                pieces += [
                    piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return pieces
