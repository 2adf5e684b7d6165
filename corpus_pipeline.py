"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. Every stage but the last is a
filter that preserves the input schema. Null, empty or letterless text passes the toxicity stage and is dropped
by the language stage; duplicate rows are dropped by exact deduplication. Empty input produces empty output.
Long texts are never truncated: every stage processes the full text, which may span multiple sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from statecourse.llm import (
    digest_index,
    language,
    near_duplicates,
    packing,
    queries,
    toxicity,
)
from statecourse.llm.batches import limit_arrow_batch_size
from statecourse.llm.corpus import read_corpus
from statecourse.session import build_session
from statecourse.sources.scratch import new_scratch_path, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels in ``sf_dir`` and drop documents that score 0.7 or higher."""
    limit_arrow_batch_size(spark)
    labels = read_corpus(spark, sf_dir, "labels").filter(~queries.toxicity_held_out())
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identification model on the corpus and drop documents it cannot confidently classify.

    If there is no labelled training text, only documents that contain no letters are dropped.
    """
    limit_arrow_batch_size(spark)
    model = language.fit_language_model(docs.filter(~queries.language_held_out()))
    return (
        language.filter_by_language(docs, model)
        if model.languages
        else docs.filter(language.has_letter())
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    index = digest_index.DigestIndex(spark, new_scratch_path(spark, "digests"))
    return digest_index.drop_exact_duplicates(docs, index, queries.INDEX_BATCHES)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    limit_arrow_batch_size(spark)
    return near_duplicates.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and split their token ids into training sequence segments."""
    limit_arrow_batch_size(spark)
    return queries.with_checksums(
        packing.pack_documents(docs, queries.load_tokenizer())
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("minhash_near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline, and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.data_dir)).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
