"""Test trie-based BPE encoding and decoding against the tokenizers library."""

import hashlib
import json
import struct
from collections import Counter
from functools import cache
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    create_documents_df,
    reference_token_ids,
    random_text,
    read_table_rows,
    tokenizer_path,
)
from worthcast.errors import SettingsError
from worthcast.execution import create_local_df
from worthcast.llm import queries
from worthcast.llm.bpe import (
    BpeModel,
    TrieEncoder,
    _walk_depth_first,
    _build_trie,
    decode_documents,
    encode_documents,
)
from worthcast.llm.tokenization import Encoder, WordTokenCache, read_tokenizer

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "́",
    "aa",
    "the",
    "..",
    "Σ",
    "7",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS)
    | st.text(max_size=4)
    | st.text(st.characters(max_codepoint=127))
).map("".join)


@cache
def encoder_for(kind: type[Encoder], name: str) -> Encoder:
    return kind(read_tokenizer(tokenizer_path(name)))


@pytest.mark.parametrize(
    ("kind", "name"), list(product([TrieEncoder, Encoder], TOKENIZER_FILES))
)
@given(texts=st.lists(TEXTS, max_size=5))
@settings(max_examples=300)
def test_encoding_matches_reference_for_arbitrary_text(kind, name, texts):
    encoder = encoder_for(kind, name)
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("kind", [TrieEncoder, Encoder])
def test_encodes_european_scripts_adjacent_to_letters_digits_and_punctuation(kind):
    texts = [f"{c} A{c}b 1{c}{c}2 .{c}' '{c} {c}'S" for c in map(chr, range(0x530))]
    assert list(
        map(tuple, encoder_for(kind, TOKENIZER_FILES[0])(pa.array(texts)).to_pylist())
    ) == reference_token_ids(texts)


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=14))
@settings(max_examples=150)
def test_encoding_matches_reference_for_arbitrary_merges(index_pairs):
    tokens, merges = ["a", "b"], []
    for left, right in index_pairs:
        if (
            pair := (tokens[left % len(tokens)], tokens[right % len(tokens)])
        ) not in merges:
            merges.append(pair)
            tokens = list(dict.fromkeys([*tokens, "".join(pair)]))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    words = [
        "".join(letters)
        for size in range(1, 9)
        for letters in product("ab", repeat=size)
    ]
    actual = BpeModel({"type": "BPE", "vocab": vocabulary, "merges": merges}).encode(
        words
    )
    reference_model = BPE(vocabulary, merges)
    assert [list(memoryview(ids).cast("I")) for ids in actual] == [
        [t.id for t in reference_model.tokenize(w)] for w in words
    ]


def test_trie_traversal_visits_each_prefix_once():
    words = ["tea", "a", "team", "ten", "te", "teams", "to"]
    visited = [
        path[:end]
        for prefix_len, path in _walk_depth_first(_build_trie(words))
        for end in range(prefix_len + 1, len(path) + 1)
    ]
    assert sorted(visited) == sorted(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


@pytest.mark.parametrize(
    ("name", "packed"), list(zip(TOKENIZER_FILES, [False, True], strict=True))
)
def test_round_trip_matches_reference_for_edge_case_rows(spark, name, packed):
    path, (doc_ids, texts) = tokenizer_path(name), zip(*EDGE_CASE_ROWS, strict=True)
    result = decode_documents(
        encode_documents(
            create_documents_df(spark, EDGE_CASE_ROWS), path, packed=packed
        ),
        path,
    )
    ids = reference_token_ids(texts, name)
    stored_ids = (
        [struct.pack(f"<{len(token_ids)}I", *token_ids) for token_ids in ids]
        if packed
        else ids
    )
    decoded = Tokenizer.from_file(path).decode_batch(ids, skip_special_tokens=False)
    expected = Counter(zip(doc_ids, stored_ids, map(len, ids), decoded, strict=True))
    assert (
        row_multiset(result, "doc_id", "token_ids", "n_tokens", "decoded") == expected
    )


def test_decoding_skips_null_and_unknown_ids(spark):
    token_ids_df = create_local_df(
        spark, [(None,), ([],), ([0, None, 10**6, -4, 49407],)], "token_ids array<int>"
    )
    assert row_multiset(decode_documents(token_ids_df), "decoded") == Counter(
        [("",), ("",), ("! <|endoftext|>",)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_documents(encode_documents(create_documents_df(spark, []))).collect()
        == []
    )


def test_token_cache_handles_full_capacity_and_hash_collisions():
    token_cache = WordTokenCache(most_bytes=120, slots=5)
    for seed in range(30):
        words = random_text(seed, seed, vocabulary=20).encode().split()
        actual = token_cache(
            lambda uncached_words: pc.binary_repeat(uncached_words, 4),
            pa.array([b" ".join(words), None]),
        )
        assert actual.to_pylist() == [b"".join(word * 4 for word in words), b""]


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(read_tokenizer())
    config["model"]["byte_fallback"] = True
    with pytest.raises(SettingsError, match="byte_fallback"):
        TrieEncoder(json.dumps(config))


def test_sample_corpus_digests_match_reference(spark, medium_dir):
    doc_ids, texts = zip(*read_table_rows(medium_dir), strict=True)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = Counter()
    for doc_id, ids in zip(doc_ids, reference_token_ids(texts), strict=True):
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ] += 1
    assert row_multiset(queries.bpe_round_trip(spark, medium_dir)) == expected
