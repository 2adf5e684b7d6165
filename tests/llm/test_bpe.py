"""Test BPE encoding and decoding against Hugging Face ``tokenizers``, the reference implementation."""

import os
import sys
from itertools import pairwise, product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statecourse.llm import bpe
from statecourse.llm.bpe import ID_TYPE, Tokenizer, with_decoded, with_token_ids
from statecourse.llm.pair_index import MergeTable
from statecourse.llm.queries import load_tokenizer
from tests.builders import table, collect_sorted_tuples
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    "a",
    "aa",
    "ha",
    "the",
    ".",
    "!",
    "'s",
    "'",
    "LL",
    "7",
    " ",
    "\n",
    "é",
    "́",
    "<|endoftext|>",
    "<|",
]


def assert_matches_reference_tokenizer(tokenizer, reference, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    expected_ids = [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected_ids
    expected_texts = [
        reference.decode(token_ids, skip_special_tokens=False)
        for token_ids in expected_ids
    ]
    assert tokenizer.decode(ids, offsets).to_pylist() == expected_texts


@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        max_size=6,
    )
)
@settings(deadline=None, max_examples=200)
def test_matches_reference_on_arbitrary_text(tokenizer, library, texts):
    assert_matches_reference_tokenizer(tokenizer, library, texts)


def test_matches_reference_across_unicode_range(tokenizer, library):
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 211)]
    assert_matches_reference_tokenizer(
        tokenizer,
        library,
        [f"A{chr(code_point)}b {chr(code_point)}." for code_point in code_points],
    )


def test_repeated_symbols_merge_left_to_right(tokenizer, library):
    assert_matches_reference_tokenizer(
        tokenizer,
        library,
        [
            unit * count
            for unit in ("a", ".", "ha", "😂", "o!")
            for count in range(1, 40)
        ],
    )


@pytest.mark.parametrize(
    ("memo_bytes", "expected"), [(2**20, [3, 1, 1000]), (200, [3, 1, 1000, 1000])]
)
def test_words_are_cached_across_chunks_unless_cache_is_full(
    library, monkeypatch, memo_bytes, expected
):
    merged_word_counts = []
    original_apply = MergeTable.apply

    def spy_apply(merge_table, symbols, offsets):
        merged_word_counts.append(len(offsets) - 1)
        return original_apply(merge_table, symbols, offsets)

    monkeypatch.setattr(MergeTable, "apply", spy_apply)
    monkeypatch.setattr(bpe, "MEMO_BYTES", memo_bytes)
    fresh_tokenizer = load_tokenizer()
    long_text = " ".join(map("".join, product("abcdefghij", repeat=3)))
    for text in [
        "sleepy zebrafish.",
        "Zebrafish. swim sleepy",
        long_text,
        f"swim {long_text}",
    ]:
        assert_matches_reference_tokenizer(fresh_tokenizer, library, [text])
    assert merged_word_counts == expected


def test_merges_apply_in_rank_order_within_word_boundaries():
    merge_table = MergeTable([(1, 2, 3), (0, 1, 4), (3, 3, 5)])
    ids, offsets = merge_table.apply(
        np.array([0, 1, 2, 1, 2, 1, 2, 0, 1, 2]), np.array([0, 7, 9, 9, 10])
    )
    assert (ids.tolist(), offsets.tolist()) == ([0, 5, 3, 4, 2], [0, 3, 4, 4, 5])


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="ranked before"):
        MergeTable([(2, 0, 3), (0, 1, 2)])
    with pytest.raises(ValueError, match="word ends"):
        Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_with_token_ids_handles_edge_case_rows(spark, tokenizer, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 500)]),
        (3, "one"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "ids", "decoded"
    )
    actual = with_token_ids(docs_df, tokenizer, decode=True).collect()
    assert [(row.doc_id, row.text, row["a.b"]) for row in actual] == [
        (*row, "mine") for row in rows
    ]
    for row in actual:
        expected_ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (np.frombuffer(row.ids, ID_TYPE).tolist(), row.n_tokens) == (
            expected_ids,
            len(expected_ids),
        )
        assert row.decoded == library.decode(expected_ids, skip_special_tokens=False)
    assert with_token_ids(docs_df.limit(0), tokenizer).count() == 0


def test_readable_decoding_returns_normalised_text(spark, tokenizer):
    encoded_df = with_token_ids(
        table(spark, [(0, "Größe  naïve,\n日本<|endoftext|>It's")], DOCUMENT_SCHEMA),
        tokenizer,
    )
    invalid_ids_df = table(
        spark,
        [(1, None), (2, np.array([10**6], ID_TYPE).tobytes())],
        "doc_id bigint, ids binary",
    )
    decoded_df = with_decoded(
        encoded_df.select("doc_id", "ids").union(invalid_ids_df),
        tokenizer,
        readable=True,
    )
    assert collect_sorted_tuples(decoded_df.drop("ids")) == [
        (0, "größe naïve , 日本 <|endoftext|> it 's"),
        (1, ""),
        (2, ""),
    ]


def test_load_tokenizer_does_not_duplicate_vocabulary(library, monkeypatch):
    created_tokenizers = []

    def spy_from_str(config_json):
        created_tokenizers.append(type(library).from_str(config_json))
        return created_tokenizers[-1]

    monkeypatch.setattr(
        bpe.tokenizers, "Tokenizer", SimpleNamespace(from_str=spy_from_str)
    )
    assert len(load_tokenizer()) == library.get_vocab_size()
    assert [instance.get_vocab_size() for instance in created_tokenizers] == [0]
