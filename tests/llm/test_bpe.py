"""Test that fragment-based BPE encoding matches the tokenizers library and round-trips."""

from __future__ import annotations

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm import bpe
from keyloom.llm.arrays import to_list_array
from tests.datasets import assert_same_rows
from tests.llm.corpus import make_df, make_edge_case_rows

TRICKY = [*"' sltrevmd1!\n\té漢😀\u00a0\u2003\u0085\x1c²", "'ll", "'re", "  "]
SPECIAL = ["<|endoftext|>", "<|end", "oftext|>"]
tricky_texts = st.lists(st.sampled_from(TRICKY + SPECIAL), max_size=12).map("".join)


@settings(max_examples=200, deadline=None)
@given(st.lists(tricky_texts | st.text(), max_size=20))
def test_token_ids_match_reference_tokenizer(vocabulary, tokenizer, texts):
    ids = to_list_array(*vocabulary.encode(pa.array(texts, pa.string())))
    assert ids.to_pylist() == [tokenizer.encode(text).ids for text in texts]
    assert vocabulary.decode(ids) == texts


def test_special_tokens_do_not_span_text_boundaries(vocabulary, tokenizer):
    texts = ["a<|endof", "text|>b"]
    ids = to_list_array(*vocabulary.encode(pa.array(texts))).to_pylist()
    assert ids == [tokenizer.encode(text).ids for text in texts]


def test_splits_words_exactly_at_byte_pairs_absent_from_vocabulary(vocabulary):
    known_pairs = {
        pair for token in vocabulary.tokens.to_pylist() for pair in pairwise(token)
    }
    word = "thejqzxQZvkéñüword".encode()
    split_offsets = vocabulary.cuts(
        np.frombuffer(word, np.uint8), np.array([0, len(word)])
    )
    expected = [
        offset
        for offset, pair in enumerate(pairwise(word), 1)
        if pair not in known_pairs
    ]
    assert expected and split_offsets[1:-1].tolist() == expected


def test_merge_rank_lookup_matches_only_known_merges(vocabulary):
    merge_ranks = vocabulary.merge_ranks
    pairs = merge_ranks.pairs[:-1]
    assert merge_ranks[pairs].tolist() == list(range(len(pairs)))
    assert set(merge_ranks[np.setdiff1d(pairs + 1, pairs)].tolist()) == {bpe._NO_MERGE}


def test_cached_fragments_are_not_reencoded(vocabulary, monkeypatch):
    encoded_fragments = []
    original_encode = bpe.Vocabulary._encode_fragments
    cache = bpe.FragmentCache()

    def encode_spy(self, fragments):
        encoded_fragments.extend(fragments.to_pylist())
        return original_encode(self, fragments)

    monkeypatch.setattr(bpe.Vocabulary, "_encode_fragments", encode_spy)
    for text in (" one two", " three", " two one four"):
        vocabulary.encode(pa.array([text]), cache)
    assert encoded_fragments == [b" one", b" two", b" three", b" four"]


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.lists(tricky_texts | st.just("a" * 60), max_size=4)),
    st.integers(0, 200),
)
def test_fragment_cache_is_bounded_and_preserves_token_ids(
    vocabulary, tokenizer, batches, max_bytes
):
    cache = bpe.FragmentCache(max_bytes)
    for texts in batches:
        ids = to_list_array(*vocabulary.encode(pa.array(texts, pa.string()), cache))
        assert ids.to_pylist() == [tokenizer.encode(text).ids for text in texts]
        assert sum(map(len, cache.fragments.to_pylist())) <= max_bytes


def test_edge_case_rows_round_trip(spark, vocabulary, tokenizer):
    encoded = bpe.encode(make_df(spark, make_edge_case_rows()), vocabulary)
    decoded = bpe.decode(encoded, vocabulary, keep=encoded.columns)
    assert_same_rows(
        decoded.selectExpr("doc_id", "string(ids)", "text"),
        [
            (doc_id, str(tokenizer.encode(text or "").ids), text or "")
            for doc_id, text in make_edge_case_rows()
        ],
    )
    assert (
        bpe.decode(bpe.encode(make_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_replaces_invalid_utf8_bytes(spark, vocabulary):
    # The text is intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert_same_rows(
        bpe.decode(bpe.encode(invalid_df, vocabulary), vocabulary), [(1, "a\ufffdb")]
    )


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, vocabulary, tokenizer):
    invalid_ids = tokenizer.encode("a😀").ids[:-1] + [64, 99_999]
    rows = [(0, invalid_ids), (1, None), (2, [None, -1, 64])]
    decoded = bpe.decode(
        make_df(spark, rows, "doc_id long, ids array<int>"), vocabulary
    )
    assert_same_rows(decoded, [(0, tokenizer.decode(invalid_ids)), (1, ""), (2, "a")])


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
