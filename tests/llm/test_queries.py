"""Test the production queries on the sample tables against SQL, the tokenizer library or held-out labels."""

import hashlib
import re
import zlib
from urllib.parse import urlsplit

import numpy as np
import pytest

from statecourse.llm import queries
from statecourse.llm.corpus import read_corpus
from tests.builders import collect_sorted_tuples
from tests.compare import assert_same_rows, run_sql
from tests.llm.test_boilerplate import VisibleTextParser, reference_remove_boilerplate


@pytest.fixture(scope="module")
def labelled(spark, medium_dir):
    return read_corpus(spark, medium_dir, "documents").join(
        read_corpus(spark, medium_dir, "labels"), "doc_id", "left"
    )


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return dict(
        read_corpus(spark, small_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.fixture(scope="module")
def token_ids(texts, library):
    return {
        doc_id: library.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def assign_folds(doc_ids, n_folds):
    return np.array([zlib.crc32(str(doc_id).encode()) % n_folds for doc_id in doc_ids])


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.exact_duplicate_groups,
            queries.EXACT_DUPLICATE_GROUPS_SQL,
            id="exact",
        ),
        pytest.param(
            queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL, id="near"
        ),
        pytest.param(queries.chat_round_trip, queries.CHAT_ROUND_TRIP_SQL, id="chats"),
    ],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    assert_same_rows(query(spark, medium_dir), run_sql(sql, medium_dir))


def test_quality_verdicts_match_labels(spark, medium_dir, labelled):
    result_pdf = (
        queries.quality_verdicts(spark, medium_dir).join(labelled, "doc_id").toPandas()
    )
    assert (
        result_pdf.base_failed
        == (
            (result_pdf.n_words < 50)
            | (2 * result_pdf.n_repeat_words > result_pdf.n_words)
        )
    ).all()
    assert not (result_pdf.base_failed & result_pdf.kept).any()
    pass_rates = result_pdf[result_pdf.n_words >= 50].groupby("quality").kept.mean()
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.98


def test_token_digests_match_tokenizer_library(spark, small_dir, library, token_ids):
    def compute_digests(ids):
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = sorted(
        (doc_id, *compute_digests(ids)) for doc_id, ids in token_ids.items()
    )
    assert collect_sorted_tuples(queries.token_round_trip(spark, small_dir)) == expected


def test_packed_piece_checksums_match_token_ids(spark, small_dir, token_ids):
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(ids) + 1 for ids in token_ids.values()
    )
    for piece in pieces:
        ids = np.array([*token_ids[piece.doc_id], 2], "<u4")[piece.start :][
            : piece.length
        ]
        assert (
            piece.ids_crc32 == zlib.crc32(ids) and piece.offset + piece.length <= 4096
        )


def test_shard_assignments_cover_all_documents_without_python_udfs(
    spark, small_dir, texts, capsys
):
    assignments_df = queries.shard_assignments(spark, small_dir)
    expected = sorted(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    assert [row[:3] for row in collect_sorted_tuples(assignments_df)] == expected
    assert assignments_df.where(
        "shard BETWEEN 0 AND 39 AND grown_shard IN (shard, 40)"
    ).count() == len(texts)
    assignments_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_boilerplate_removal_matches_reference(spark, medium_dir, capsys):
    pages = collect_sorted_tuples(read_corpus(spark, medium_dir, "pages"))
    parsed_pages = [
        (page_id, urlsplit(url).hostname, VisibleTextParser(markup).text)
        for page_id, url, markup in pages
    ]
    cleaned_df = queries.pages_without_boilerplate(spark, medium_dir)
    actual = collect_sorted_tuples(cleaned_df)
    assert actual == list(reference_remove_boilerplate(parsed_pages, 0.01, 3)) and any(
        row[-1] for row in actual
    )
    cleaned_df.explain()
    assert not re.search("Python|html", capsys.readouterr().out)
