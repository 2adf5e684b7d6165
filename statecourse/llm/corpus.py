"""Corpus table schemas and document helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, count, lit, struct, xxhash64

from statecourse.functions.columns import as_column, quoted
from statecourse.operators.joins import join_lookup
from statecourse.sources.scratch import materialise
from statecourse.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables defined in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(as_column(column), lit(""))


def text_hash() -> Column:
    """Return a hash of ``text``, used to distinguish rows that share a ``doc_id``."""
    return xxhash64(text_or_empty()).alias("text_hash")


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as kept in ``verdicts`` (doc_id, text_hash, kept), deduplicated by key.

    Only rejected and duplicate keys are joined to the documents, which avoids shuffling the texts when that
    key set is small.
    """
    join_keys = ["doc_id", "text_hash"]
    key_stats = verdicts.groupBy(join_keys).agg(
        bool_or("kept").alias("kept"), count("*").alias("n_rows")
    )
    rejected_or_duplicate = materialise(key_stats.filter("NOT kept OR n_rows > 1"))
    keyed_docs = docs.select(
        "doc_id", text_hash(), struct(*map(quoted, docs.columns)).alias("row")
    )
    result = join_lookup(
        keyed_docs, rejected_or_duplicate.select(join_keys), join_keys, "left_anti"
    )
    duplicate_keys = rejected_or_duplicate.filter("kept").select(join_keys)
    if not duplicate_keys.isEmpty():
        result = result.unionByName(
            join_lookup(
                keyed_docs, duplicate_keys, join_keys, "left_semi"
            ).dropDuplicates(join_keys)
        )
    return result.select("row.*")
