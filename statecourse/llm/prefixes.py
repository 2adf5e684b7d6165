"""Exact prefix and positional filters (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection").

Shingles are ordered globally, rarest first. The overlap of two sets is at most the length of either set's suffix
starting at their first common shingle. For similar sets, that shingle must therefore lie in a short prefix of both, and
its position in each bounds the size of the other. A page's unique text fills its prefix ahead of any template text, so
pages that share only a template are never compared. The filters produce no false negatives.

Pairs are not enumerated: each document containing a shingle is checked against aggregate bounds for that shingle.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    row_number,
    struct,
    xxhash64,
)

from statecourse.llm.batches import unpack_binary, with_arrow_columns
from statecourse.llm.components import connected_components
from statecourse.operators.joins import salted_join
from statecourse.operators.summaries import count_by, summarise
from statecourse.sources.scratch import materialise


def find_prefix_matches(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return (shingle, doc_id, size, leader) candidates from a table of ``doc_id`` and packed ``shingles``.

    Any two sets with a Jaccard similarity of at least ``threshold`` appear together under some shingle. A shingle's
    ``leader`` is the id of its smallest set, which is the one that can match the most others.
    """
    numerator, denominator = Fraction(threshold).limit_denominator().as_integer_ratio()

    def unpack_shingles(packed: pa.Array) -> dict:
        shingles, offsets = unpack_binary(packed, "i8")
        return {"shingles": pa.ListArray.from_arrays(offsets, shingles)}

    unpacked = with_arrow_columns(
        shingle_sets.select("doc_id", "shingles"),
        col("shingles"),
        unpack_shingles,
        "shingles array<bigint>",
    )
    postings = materialise(unpacked).selectExpr(
        "doc_id", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    # Shingles that occur in only one set sort first, so dropping them does not change any other's suffix length.
    shared_postings = salted_join(
        postings, count_by(postings, ["shingle"]).filter("n > 1"), ["shingle"]
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("doc_id").orderBy(desc("n"), desc("shingle")))
        .cast("bigint")
    )
    prefix = shared_postings.withColumn("remaining", suffix_length).filter(
        f"{denominator} * remaining >= {numerator} * size"
    )
    max_partner_size = (
        f"{numerator + denominator} * remaining DIV {numerator} - size AS reach"
    )
    prefix = materialise(
        prefix.selectExpr("shingle", "doc_id", "size", max_partner_size)
    )

    # The smaller set of a pair must allow a partner at least as large as itself.
    smaller_side = prefix.filter("reach >= size")
    bounds = summarise(
        smaller_side,
        ["shingle"],
        best=F.min(struct("size", "doc_id")),
        widest=F.max("reach"),
    )
    matches = salted_join(prefix, bounds, ["shingle"]).filter(
        "size BETWEEN best.size AND widest AND reach >= best.size"
    )
    return matches.selectExpr("shingle", "doc_id", "size", "best.doc_id AS leader")


def cluster_prefix_matches(matches: DataFrame) -> DataFrame:
    """Return the connected components of the matches as (doc_id, group, leads), flagging each one's smallest set."""
    components = connected_components(
        matches.filter("doc_id != leader").select("doc_id", "leader").distinct()
    )
    sizes = summarise(matches, ["doc_id"], size=F.min("size"))
    members = materialise(components.toDF("doc_id", "group").join(sizes, "doc_id"))
    leaders = summarise(
        members, ["group"], leader=F.min(struct("size", "doc_id"))["doc_id"]
    )
    return salted_join(members, leaders, ["group"]).selectExpr(
        "doc_id", "group", "doc_id = leader AS leads"
    )


def group_by_shingle(matches: DataFrame) -> DataFrame:
    """Return overlapping groups (doc_id, group, leads), one per shingle, merging groups with identical members."""
    members_hash = bit_xor(xxhash64("doc_id"))
    distinct_matches = materialise(matches.drop("size").distinct())
    groups = summarise(
        distinct_matches, ["shingle"], group=members_hash, n=count("*")
    ).filter("n > 1")
    return (
        salted_join(distinct_matches, groups, ["shingle"])
        .selectExpr("doc_id", "group", "doc_id = leader AS leads")
        .distinct()
    )
