"""Near-duplicate detection using b-bit MinHash, with every link verified against the full shingle sets.

1. Sketch each text once. Link documents with identical shingle sets immediately and keep one representative per set.
2. Compare documents that share an LSH band by the Hamming distance of their packed signatures. The connected
   components of the resulting candidate pairs form candidate clusters.
3. Recompute shingle sets only for documents in candidate clusters, and link them by exact Jaccard similarity.

Pages built from one template share bands and clusters without being duplicates. Such large groups are never compared
pairwise. An oversized band bucket is used directly as a candidate cluster, and an oversized cluster is split by the
exact filters in ``prefixes``, which group only documents that share one of their rarest shingles.
"""

import hashlib
from collections.abc import Callable
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct

from statecourse.functions.arithmetic import clamp
from statecourse.llm import prefixes
from statecourse.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    segment_sums,
    unpack_binary,
    with_arrow_columns,
)
from statecourse.llm.components import connected_components
from statecourse.llm.corpus import filter_by_verdicts, text_hash, text_or_empty
from statecourse.llm.linking import LinkPredicate, link_within_groups
from statecourse.llm.minhash import MinHash, compute_shingle_sets
from statecourse.operators.joins import join_lookup, estimate_size_in_bytes, salted_join
from statecourse.sources.scratch import materialise, staged

THRESHOLD = 0.75
SHINGLE_WORDS = 5
DOCS_PER_TILE = 256
SHINGLES_PER_TILE = 2**19


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    minhash: MinHash = MinHash(),
    docs_per_tile: int = DOCS_PER_TILE,
) -> DataFrame:
    """Transitively group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``; ``n_shingles``; ``component_id``, the smallest id in the group;
    ``kept``, true for the document with that id; and ``text_hash``. Sets are built from the full text by
    ``compute_shingle_sets``, so shingles are compared by their 64-bit hashes.

    Null or wordless texts are never linked. Rows with a null id are never linked and are kept with a null component.
    Rows that share an id are treated as one document with the links of all its texts. Other columns are ignored.
    Empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_hash(), "text")
    sketches = staged(
        _with_sketches(texts, shingle_words, minhash).drop("text"), "sketches"
    )
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")

    representative = F.min(struct("doc_id", "signature", "bands")).alias("first")
    by_digest = valid_sketches.groupBy("set_digest").agg(
        representative, count("*").alias("n_copies")
    )
    distinct_sets = staged(
        by_digest.select("set_digest", "n_copies", "first.*"), "distinct-sets"
    )
    duplicate_sets = distinct_sets.where("n_copies > 1").selectExpr(
        "set_digest", "doc_id AS label"
    )
    exact_links = salted_join(
        valid_sketches.select("doc_id", "set_digest"), duplicate_sets, ["set_digest"]
    ).select("doc_id", "label")

    candidate_predicate = _make_candidate_predicate(minhash, threshold)
    band_members = distinct_sets.select(
        explode("bands").alias("group"), "doc_id", lit(1 / docs_per_tile).alias("load")
    )
    signatures = distinct_sets.select("doc_id", "signature")
    candidate_links = link_within_groups(
        band_members,
        candidate_predicate,
        signatures,
        lambda df: df.select("doc_id", "core"),
    )
    clusters = connected_components(candidate_links).toDF("doc_id", "group")

    candidate_texts = join_lookup(
        texts, clusters, ["doc_id"], lookup_bytes=estimate_size_in_bytes(clusters)
    )
    distinct_texts = candidate_texts.dropDuplicates(["doc_id", "text_hash"])
    shingle_sets = _with_sketches(
        distinct_texts,
        shingle_words,
        minhash,
        "n_shingles bigint, signature binary, shingles binary",
    )
    load = clamp(col("n_shingles") / SHINGLES_PER_TILE, 1 / docs_per_tile, 1.0).alias(
        "load"
    )
    cluster_members = materialise(
        shingle_sets.where("n_shingles > 0").select(
            "group", "doc_id", load, "signature", "shingles"
        )
    )
    jaccard_predicate = _make_jaccard_predicate(candidate_predicate, threshold)
    links = link_within_groups(
        cluster_members,
        jaccard_predicate,
        link_scattered=partial(_link_large_groups, jaccard_predicate, threshold),
    )

    components = connected_components(links.union(exact_links)).toDF(
        "doc_id", "component_id"
    )
    labelled = salted_join(
        sketches.select("doc_id", "n_shingles", "text_hash"),
        components,
        ["doc_id"],
        "left",
    )
    component_id = coalesce("component_id", "doc_id")
    is_kept = component_id.eqNullSafe(col("doc_id"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one document per ``find_near_duplicates`` group, unchanged. Rows with equal id and text are deduplicated."""
    return filter_by_verdicts(
        docs, find_near_duplicates(docs, threshold, shingle_words)
    )


def _link_large_groups(
    confirmed: LinkPredicate, threshold: float, crowds: DataFrame
) -> DataFrame:
    """Link documents within shared-prefix clusters, falling back to per-shingle groups for scattered clusters.

    Near-duplicates share most of their prefix shingles, so clustering first avoids comparing them once per shingle.
    """
    matches = materialise(prefixes.find_prefix_matches(crowds, threshold))

    def reassign_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
        return materialise(members.drop("group", "core").join(groups, "doc_id"))

    def link_by_prefix(members: DataFrame) -> DataFrame:
        groups = prefixes.group_by_shingle(matches.join(members, "doc_id", "left_semi"))
        return link_within_groups(reassign_groups(members, groups), confirmed)

    return link_within_groups(
        reassign_groups(crowds, prefixes.cluster_prefix_matches(matches)),
        confirmed,
        link_scattered=link_by_prefix,
    )


def _with_sketches(
    docs: DataFrame,
    shingle_words: int,
    minhash: MinHash,
    schema: str = "n_shingles bigint, set_digest binary, signature binary, bands array<bigint>",
) -> DataFrame:
    def compute_sketches(texts: pa.Array) -> dict:
        shingles, offsets = compute_shingle_sets(texts, shingle_words)
        minima = minhash.minima(shingles, offsets)
        row_offsets = np.arange(len(offsets))
        signatures = minhash.signatures(minima)
        return {
            "n_shingles": np.diff(offsets),
            "set_digest": [
                hashlib.sha256(shingles[start:end]).digest()[:16]
                for start, end in pairwise(offsets)
            ],
            "signature": pack_binary(
                signatures.ravel(), row_offsets * signatures[0].size
            ),
            "bands": pa.ListArray.from_arrays(
                row_offsets * minhash.bands, minhash.band_keys(minima).ravel()
            ),
            "shingles": pack_binary(shingles, offsets),
        }

    return with_arrow_columns(docs, text_or_empty(), compute_sketches, schema)


def _make_candidate_predicate(minhash: MinHash, threshold: float) -> LinkPredicate:
    min_estimate = minhash.least_estimate(threshold)

    def prepare(rows: pa.StructArray) -> Callable[[int, np.ndarray], np.ndarray]:
        signatures = unpack_binary(rows.field("signature"), "u8")[0].reshape(
            len(rows), minhash.bits, -1
        )
        return (
            lambda row, others: minhash.estimates(signatures[row], signatures[others])
            >= min_estimate
        )

    return prepare


def _make_jaccard_predicate(
    candidate_predicate: LinkPredicate, threshold: float
) -> LinkPredicate:
    numerator, denominator = Fraction(threshold).limit_denominator().as_integer_ratio()

    def prepare(rows: pa.StructArray) -> Callable[[int, np.ndarray], np.ndarray]:
        shingles, offsets = unpack_binary(rows.field("shingles"), "u8")
        shingle_sets = np.split(shingles, offsets[1:-1])
        sizes = np.diff(offsets)
        is_candidate = candidate_predicate(rows)
        # A set's overlap with all other sets in the batch is an upper bound on its overlap with any one of them.
        max_overlap = segment_sums(pd.Index(shingles).duplicated(keep=False), offsets)

        def meets_threshold(
            overlap: np.ndarray, row: int, others: np.ndarray
        ) -> np.ndarray:
            return denominator * overlap >= numerator * (
                sizes[row] + sizes[others] - overlap
            )

        def is_linked(row: int, others: np.ndarray) -> np.ndarray:
            mask = meets_threshold(
                np.minimum(max_overlap[row], max_overlap[others]), row, others
            )
            mask[mask] = is_candidate(row, others[mask])
            if mask.any():
                row_shingles, others = shingle_sets[row], others[mask]
                other_shingles = np.concatenate(
                    [shingle_sets[other] for other in others.tolist()]
                )
                overlap = segment_sums(
                    row_shingles.take(
                        row_shingles.searchsorted(other_shingles), mode="clip"
                    )
                    == other_shingles,
                    lengths_to_offsets(sizes[others]),
                )
                mask[mask] = meets_threshold(overlap, row, others)
            return mask

        return is_linked

    return prepare
