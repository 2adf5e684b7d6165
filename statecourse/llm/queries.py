"""Corpus queries with production parameters. Each takes a SparkSession and a data directory.

Where a result can be expressed in plain SQL, a constant named after the query holds a DuckDB reference
implementation that is not designed to scale.
Queries that run Python on the executors first call ``limit_arrow_batch_size`` on the session.
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    get,
    lit,
    lower,
    octet_length,
    posexplode,
    try_sum,
)

from statecourse.llm import (
    boilerplate,
    bpe,
    chat,
    digest_index,
    language,
    near_duplicates,
    near_vectors,
    packing,
    quality,
    sharding,
    vector_codes,
    whitening,
)
from statecourse.llm.batches import limit_arrow_batch_size
from statecourse.llm.corpus import read_corpus, text_or_empty
from statecourse.models.tasks import array_literal
from statecourse.operators.joins import join_lookup
from statecourse.operators.summaries import summarise
from statecourse.sources.scratch import new_scratch_path, staged

VOCABULARY_FILE = "word_bpe_49k.json"
INDEX_BATCHES = 2
SHARD_WEIGHTS = (1.0,) * 40
# Per-record overhead in a shard, excluding the text.
RECORD_BYTES = 16


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add the CRC-32 of each packed piece's token ids, and move ``ids`` to the last column."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        *(checksum if name == "ids" else name for name in pieces.columns), "ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences in Hilbert curve order, and return one row per piece."""
    limit_arrow_batch_size(spark)
    pieces = packing.pack_documents(
        read_corpus(spark, data_dir, "documents"), load_tokenizer()
    )
    return with_checksums(pieces).drop("ids")


def chat_round_trip(
    spark: SparkSession, data_dir: str, more_turns: DataFrame | None = None
) -> DataFrame:
    """Expand all conversations, including ``more_turns``, into examples, then parse them back and hash the result."""
    limit_arrow_batch_size(spark)
    turns = read_corpus(spark, data_dir, "conversations")
    return chat.compute_round_trip_digests(
        chat.build_prefix_examples(
            turns if more_turns is None else turns.unionByName(more_turns)
        )
    )


CHAT_ROUND_TRIP_SQL = r"""
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
placed AS (
    SELECT *, row_number() OVER so_far AS place, count(*) OVER (PARTITION BY conv_id) AS n,
        sum(length('<turn><turn:text></turn>' || chr(10) || role || text)
            + len(regexp_extract_all(role || ' ' || text, '<\\*/?turn'))) OVER so_far AS chars
    FROM turns WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text ROWS UNBOUNDED PRECEDING))
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
    sum(if(role = 'assistant', length(text), 0))::bigint AS loss_chars,
    sha256(string_agg(if(role = 'assistant', text, ''), '' ORDER BY place)) AS loss_sha256,
    sum(if(role = 'assistant' OR place = n, chars, 0))::bigint AS formatted_chars
FROM placed GROUP BY conv_id
"""


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and hash both the token ids and the decoded text."""
    limit_arrow_batch_size(spark)
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.with_token_ids(docs, load_tokenizer(), decode=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write quality metrics for all documents, and evaluate each against the base and prose policies."""
    limit_arrow_batch_size(spark)
    metrics_df = quality.write_quality_metrics(
        read_corpus(spark, data_dir, "documents"), new_scratch_path(spark, "ledger")
    )
    base_failed = (quality.BASE_POLICY.failures() != 0).alias("base_failed")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.apply_policy(metrics_df).select(
        "doc_id", *metric_cols, base_failed, "kept", "failure_bits", "policy"
    )


def quality_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words affected by toggling each quality rule under the prose policy."""
    limit_arrow_batch_size(spark)
    metrics_df = quality.write_quality_metrics(
        read_corpus(spark, data_dir, "documents"), new_scratch_path(spark, "ledger")
    )
    return quality.compute_rule_ablation(metrics_df)


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's text, dropping lines that appear on over 1% (and at least 3) of its host's pages."""
    limit_arrow_batch_size(spark)
    pages = boilerplate.with_host_and_text(read_corpus(spark, data_dir, "pages"))
    return boilerplate.drop_boilerplate(
        staged(pages.select("page_id", "host", "text"), "page-texts")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents into a new digest index in batches, and map each to the copy kept after deduplication."""
    index = digest_index.DigestIndex(spark, new_scratch_path(spark, "digests"))
    docs = read_corpus(spark, data_dir, "documents")
    return digest_index.find_exact_duplicates(docs, index, INDEX_BATCHES).drop(
        "text_hash"
    )


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    limit_arrow_batch_size(spark)
    return near_duplicates.find_near_duplicates(
        read_corpus(spark, data_dir, "documents")
    ).drop("text_hash")


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
            AS shingle
    FROM placed QUALIFY place <= greatest(n - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards by id, and report its assignment after scaling out to 41 shards."""
    records = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + RECORD_BYTES).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    scaled_out_shard = sharding.assign_shard("doc_id", (*SHARD_WEIGHTS, 1.0)).alias(
        "grown_shard"
    )
    sharded_df = sharding.with_shards(records, "doc_id", SHARD_WEIGHTS)
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        scaled_out_shard,
    )


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each embedding's neighbours with cosine similarity of at least 0.9, and find the connected components."""
    limit_arrow_batch_size(spark)
    return near_vectors.find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings")
    )


NEAR_VECTOR_GROUPS_SQL = """
WITH RECURSIVE
usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x != 0 FOR x IN embedding])),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE list_dot_product(a.v, b.v) / sqrt(list_dot_product(a.v, a.v) * list_dot_product(b.v, b.v)) >= 0.9),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT vec_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten embeddings along the top 32 principal components and report the covariance's error from the identity.

    Returns one row per embedding and component.
    """
    limit_arrow_batch_size(spark)
    embeddings = read_corpus(spark, data_dir, "embeddings")
    model = whitening.fit_whitening(embeddings)
    coordinates = posexplode("whitened").alias("place", "whitened")
    exploded_df = whitening.with_whitened(embeddings, model).select(
        "vec_id", "deviation", coordinates
    )
    return exploded_df.select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        get(array_literal(model.explained).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(whitening.identity_error(embeddings, model)).alias("identity_error"),
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each embedding as eight indexes into 16-entry codebooks, with per-vector and per-label quantisation error."""
    limit_arrow_batch_size(spark)
    embeddings = read_corpus(spark, data_dir, "embeddings")
    codebooks = vector_codes.fit_codebooks(embeddings)
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel())).encode()
    ).hexdigest()
    encoded_df = staged(
        vector_codes.with_codes(embeddings, codebooks).drop("embedding"), "codes"
    )
    joined_df = join_lookup(
        encoded_df,
        summarise(encoded_df, ["label"], label_error=try_sum("error")),
        ["label"],
    )
    hex_code = lower(F.hex("code")).alias("code")
    return joined_df.select(
        "vec_id",
        hex_code,
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )
