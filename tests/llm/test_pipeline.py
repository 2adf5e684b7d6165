"""Test the pipeline on a corpus with injected defects. All text, including the toxic terms, is synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from statecourse.llm.corpus import SCHEMAS, read_corpus
from statecourse.sources.scratch import staged
from tests.builders import make_arrow_table, collect_sorted_tuples
from tests.llm.builders import generate_text, with_conflicting_columns

ALPHABETS = {"aa": "aeikltmns", "bb": "oukrtdfg"}


def make_document(doc_id, suffix=""):
    lang = list(ALPHABETS)[doc_id % 2]
    return (
        doc_id,
        generate_text(doc_id, 80, ALPHABETS[lang]) + suffix,
        lang,
        "source",
        0,
    )


def write_corpus(data_dir, documents, labels):
    for name, rows in {"documents": documents, "labels": labels}.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def planted(tmp_path):
    rows = [
        make_document(doc_id, " zorblat" * (doc_id % 7 == 0)) for doc_id in range(300)
    ]
    rows += [
        (300, None, None, None, None),
        (301, "", "aa", "source", 0),
        (302, "12 34", "bb", None, 5),
    ]
    rows += [(303, *rows[1][1:]), rows[3], (304, *make_document(2, " and more")[1:])]
    rows += [(305, generate_text(305, 60_000, ALPHABETS["aa"]), None, None, None)]
    rows += [(306, "Это русский текст", None, None, None)]
    return write_corpus(
        tmp_path, rows, [(doc_id, None, int(doc_id % 7 == 0)) for doc_id in range(200)]
    )


def test_each_stage_drops_expected_documents(spark, planted):
    def collect_doc_ids(df):
        return [doc_id for (doc_id,) in collect_sorted_tuples(df.select("doc_id"))]

    docs_df = with_conflicting_columns(
        read_corpus(spark, planted, "documents"), "score", "kept", "label", "ids"
    )
    expected_columns = docs_df.columns
    expected_ids = collect_doc_ids(docs_df)
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages,
        [range(0, 300, 7), [300, 301, 302, 306], [1, 3], [304]],
        strict=True,
    ):
        docs_df = staged(stage(spark, docs_df, planted), name)
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert (docs_df.columns, collect_doc_ids(docs_df)) == (
            expected_columns,
            expected_ids,
        ), name
    assert (
        collect_doc_ids(pack_stage(spark, docs_df, planted).filter("start = 0"))
        == expected_ids
    )


def test_language_filter_keeps_prose_when_corpus_has_no_language_labels(
    spark, tmp_path
):
    texts = [generate_text(0, 80), generate_text(1, 80), None, "12 34"]
    data_dir = write_corpus(
        tmp_path,
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
        [],
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, read_corpus(spark, data_dir, "documents"), data_dir
    )
    assert collect_sorted_tuples(filtered_df.select("doc_id")) == [(0,), (1,)]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert "sequence_id" in pieces_df.columns and pieces_df.count() == 0


def test_hadoop_only_filesystem_gives_same_output_as_local_path(spark, planted):
    mount_key = "fs.viewfs.mounttable.corpora.link./planted"
    spark.conf.set(mount_key, f"file://{planted}")
    try:
        viewfs_rows = collect_sorted_tuples(
            corpus_pipeline.run(spark, "viewfs://corpora/planted").drop("ids")
        )
    finally:
        spark.conf.unset(mount_key)
    assert viewfs_rows and viewfs_rows == collect_sorted_tuples(
        corpus_pipeline.run(spark, planted).drop("ids")
    )
