"""Test exact deduplication against a Python reference, and the digest index across loads, reruns and sessions."""

import hashlib
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from statecourse.llm.digest_index import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.builders import table, collect_sorted_tuples
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
)


@pytest.mark.parametrize("batches", [1, 3])
def test_keeps_largest_id_per_text(spark, tmp_path, batches):
    texts = [*EDGE_CASE_TEXTS, "One", "one ", *["copy"] * 20, *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts), (3, "one"), (None, "copy"), (None, "lone")]
    expected = []
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (candidate_id for candidate_id in ids if candidate_id is not None),
            default=None,
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, len(ids), doc_id == keep_id, digest))
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "digest", "keep_id"
    )
    result_df = find_exact_duplicates(
        docs_df, DigestIndex(spark, str(tmp_path), 4), batches
    )
    assert Counter(collect_sorted_tuples(result_df.drop("text_hash"))) == Counter(
        expected
    )


def test_index_persists_across_sessions_and_reruns_are_idempotent(spark, tmp_path):
    path = str(tmp_path / "it's an index")

    def ingest(rows):
        index = DigestIndex(spark, path, 4)
        results = collect_sorted_tuples(
            find_exact_duplicates(table(spark, rows, DOCUMENT_SCHEMA), index).select(
                "doc_id", "keep_id", "kept"
            )
        )
        n_entries = index.read().count()
        spark.sql(f"DROP TABLE {index.table}")
        return results, n_entries

    assert ingest([(1, "a"), (2, "b")]) == ([(1, 1, True), (2, 2, True)], 2)
    for _ in range(2):
        assert ingest([(3, "a"), (4, "c"), (5, "c")]) == (
            [(3, 1, False), (4, 5, False), (5, 5, True)],
            3,
        )
    assert DigestIndex(spark, path).buckets == 4
    with pytest.raises(ValueError, match="has 4 buckets"):
        DigestIndex(spark, path, 8)


def test_index_is_bucketed_sorted_and_not_shuffled(spark, tmp_path, capsys):
    index = DigestIndex(spark, str(tmp_path), 4)
    digests_df = spark.range(500).selectExpr(
        "id AS doc_id", "unhex(md5(string(id))) AS digest"
    )
    index.add(digests_df)
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist() for path in tmp_path.glob("*.parquet")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    index.unseen(digests_df).explain()
    plan = capsys.readouterr().out
    assert re.search(r"SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert "Exchange" not in plan.rpartition("Sort [digest")[2]
    assert "Aggregate" not in plan.partition("SortMergeJoin")[0]
    assert not re.search("Python|Pandas|Arrow", plan)


def test_copy_compacts_to_one_file_per_bucket_and_preserves_entries(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "old"), 2)
    find_exact_duplicates(
        table(
            spark,
            [(doc_id, f"text {doc_id}") for doc_id in range(100)],
            DOCUMENT_SCHEMA,
        ),
        index,
        batches=3,
    )
    copied_index = index.copy_to(str(tmp_path / "new"), buckets=3)
    assert [
        len(list(tmp_path.glob(f"{name}/*.parquet"))) for name in ("old", "new")
    ] == [6, 3]
    assert collect_sorted_tuples(copied_index.read()) == collect_sorted_tuples(
        index.read()
    )
    new_docs_df = table(spark, [(200, "text 7"), (201, "unseen")], DOCUMENT_SCHEMA)
    assert collect_sorted_tuples(
        find_exact_duplicates(new_docs_df, copied_index).select("doc_id", "keep_id")
    ) == [(200, 7), (201, 201)]


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark, tmp_path):
    rows = [
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (2, "a"),
        (3, None),
        (4, ""),
        (None, "c"),
        (None, "c"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "kept", "digest"
    )
    deduplicated_df = drop_exact_duplicates(docs_df, DigestIndex(spark, str(tmp_path)))
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(
        deduplicated_df.where("kept = 'mine'").select("doc_id", "text")
    ) == [(None, "c"), (1, "b"), (2, "a"), (4, "")]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        drop_exact_duplicates(
            table(spark, [], DOCUMENT_SCHEMA),
            DigestIndex(spark, str(tmp_path)),
            batches=2,
        ).count()
        == 0
    )
