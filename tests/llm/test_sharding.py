"""Test rendezvous hashing against a Python reference and check its invariants."""

import math
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from statecourse.llm.corpus import SCHEMAS
from statecourse.llm.queries import shard_assignments
from statecourse.llm.sharding import (
    find_reassigned_rows,
    assign_shard,
    with_shards,
    write_shards,
)
from tests.builders import make_arrow_table, table, collect_sorted_tuples
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
)

# Spark's xxhash64 starts from this seed, seeds each subsequent column with the running hash, and skips nulls.
SEED = 42


def key_hash(key):
    return SEED if key is None else xxh64_intdigest(str(key).encode(), SEED)


def reference_shard(key, weights):
    def compute_score(shard):
        hash_value = xxh64_intdigest(
            struct.pack("<i", shard),
            xxh64_intdigest(struct.pack("<Q", key_hash(key)), SEED),
        )
        return weights[shard] / -math.log(((hash_value >> 12) + 0.5) / 2**52)

    return max(range(len(weights)), key=compute_score)


def test_assigns_shard_with_highest_weighted_score(spark):
    weights = [1, 0, 2.5, 0.5, 1]
    actual = collect_sorted_tuples(
        spark.range(2000).select("id", assign_shard("id", weights))
    )
    assert actual == [(key, reference_shard(key, weights)) for key in range(2000)]


def test_query_matches_reference_with_equal_keys_in_adjacent_slots(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS * 60, -100), *[(None, None), (777, "é")] * 3]
    records = [{"doc_id": key, "text": text} for key, text in rows]
    pq.write_table(
        make_arrow_table(records, SCHEMAS["documents"]), tmp_path / "documents.parquet"
    )
    expected, shard_sizes = Counter(), Counter()
    for key, text in sorted(rows, key=lambda row: key_hash(row[0]) ^ 2**63):
        data = (text or "").encode()
        shard = reference_shard(key, [1] * 40)
        scaled_out_shard = reference_shard(key, [1] * 41)
        expected[
            key,
            len(data) + 16,
            zlib.crc32(data),
            "key",
            shard,
            shard_sizes[shard],
            scaled_out_shard,
        ] += 1
        shard_sizes[shard] += 1
    assert (
        Counter(collect_sorted_tuples(shard_assignments(spark, str(tmp_path))))
        == expected
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        spark.range(40_000)
        .groupBy(assign_shard("id", [1, 0, 2.5, 0.5]))
        .count()
        .collect()
    )
    assert counts == pytest.approx({0: 10_000, 2: 25_000, 3: 5_000}, rel=0.04)


@pytest.mark.parametrize(
    ("after", "routes", "share"),
    [
        pytest.param(
            [1, 1, 1, 1], {(0, 3), (1, 3), (2, 3)}, 1 / 4, id="a shard is added"
        ),
        pytest.param([1, 0, 1], {(1, 0), (1, 2)}, 1 / 3, id="a shard is retired"),
        pytest.param([2, 1, 1], {(1, 0), (2, 0)}, 1 / 6, id="a shard grows"),
    ],
)
def test_resharding_moves_only_necessary_rows(spark, after, routes, share):
    move_counts = Counter(
        collect_sorted_tuples(
            find_reassigned_rows(spark.range(20_000), "id", [1, 1, 1], after).drop("id")
        )
    )
    assert set(move_counts) == routes
    assert move_counts.total() / 20_000 == pytest.approx(share, abs=0.015)


def test_shard_depends_only_on_key_and_slots_are_contiguous(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(n, "same") for n in range(10, 15_000)],
        *[(None, "x")] * 8000,
        (3, "again"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "shard", "slot", "place", "draw"
    )
    sharded_df = with_shards(docs_df, "doc_id", [1] * 5).filter("place = 'mine'")
    assert sharded_df.columns == [
        name for name in docs_df.columns if name not in ("shard", "slot")
    ] + ["shard", "slot"]
    actual = collect_sorted_tuples(sharded_df.select("shard", "slot", "doc_id"))
    shard_sizes = Counter(shard for shard, _, _ in actual)
    assert [row[:2] for row in actual] == [
        (shard, slot) for shard in range(5) for slot in range(shard_sizes[shard])
    ]
    int_key_df = docs_df.selectExpr("int(doc_id) AS doc_id").select(
        "doc_id", assign_shard("doc_id", [1] * 5)
    )
    assert Counter((doc_id, shard) for shard, _, doc_id in actual) == Counter(
        collect_sorted_tuples(int_key_df)
    )


def test_write_shards_preserves_all_rows(spark, tmp_path):
    rows = list(enumerate(EDGE_CASE_TEXTS * 3))
    store = write_shards(
        table(spark, rows, DOCUMENT_SCHEMA), "doc_id", [1, 1], str(tmp_path)
    )
    assert collect_sorted_tuples(store.read().drop("shard")) == rows
    assert store.read([(1,)]).filter(assign_shard("doc_id", [1, 1]) != 1).isEmpty()
    assert len(store.current_folders()) == 2


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert with_shards(table(spark, [], DOCUMENT_SCHEMA), "doc_id", [1]).count() == 0
    for weights in ([], [0, 0], [1, -1]):
        with pytest.raises(ValueError, match="weights"):
            assign_shard("doc_id", weights)
