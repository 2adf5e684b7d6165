"""Helpers for building small test corpora. All text is synthetic."""

import math
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from statecourse.llm.corpus import SCHEMAS
from tests.builders import make_arrow_table, table

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "!!! 123 ???",
    "\x00 nul\x00byte \x1c\x85 no\xa0break   ￿",
    "İstanbul ΣΑΣ Straße é 日本語 😀😀",
    "x" * 70_000,
    "long text " * 70_000,
]


def generate_text(seed: int, n_words: int, alphabet: str = "aeioubdklmnrst") -> str:
    """Generate random text from a vocabulary that depends only on ``alphabet``."""
    vocabulary_rng = random.Random(alphabet)
    text_rng = random.Random(seed)
    vocabulary = [
        "".join(vocabulary_rng.choices(alphabet, k=vocabulary_rng.randint(3, 9)))
        for _ in range(400)
    ]
    return " ".join(text_rng.choices(vocabulary, k=n_words))


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with two partitions and IDs starting at 0."""
    return table(spark, list(enumerate(texts)), DOCUMENT_SCHEMA).repartition(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, columns that collide with internal names, a dotted column name and a map column."""
    extra_columns = {
        name: lit("mine")
        for name in (
            *names,
            "row",
            "count",
            "text_hash",
            "_salt",
            "_key_0",
            "_range",
            "a.b",
        )
    }
    return df.withColumns(extra_columns).withColumn(
        "tags", create_map(lit("k"), lit(1))
    )


def make_embeddings(
    spark: SparkSession, vectors: Iterable, schema: str = EMBEDDING_SCHEMA
) -> DataFrame:
    """Build an embeddings DataFrame with three partitions and IDs starting at 0."""
    rows = [
        (vec_id, None if vector is None else list(vector))
        for vec_id, vector in enumerate(vectors)
    ]
    return table(spark, rows, schema).repartition(3)


def make_invalid_vectors(dimensions: int) -> list:
    """Return one invalid vector of each kind: null, empty, wrong length, or with a null or non-finite element."""
    non_finite_vectors = [
        [1.0] * (dimensions - 1) + [value]
        for value in (None, math.nan, math.inf, -math.inf)
    ]
    return [None, [], [1.0] * (dimensions - 1), [1.0] * 50_000, *non_finite_vectors]


def write_embeddings(data_dir: Path, rows: list[tuple]) -> str:
    """Write (id, vector, label) rows as the embeddings table and return the data directory."""
    pq.write_table(
        make_arrow_table(rows, SCHEMAS["embeddings"]), data_dir / "embeddings.parquet"
    )
    return str(data_dir)
