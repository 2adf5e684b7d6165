"""Test MinHash signatures, tiled comparisons and connected components against brute-force references."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list, lit, sort_array

from statecourse.llm import near_duplicates as operator
from statecourse.llm.components import connected_components
from statecourse.llm.linking import link_within_groups
from statecourse.llm.minhash import MinHash, compute_shingle_sets
from statecourse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from statecourse.llm.prefixes import (
    cluster_prefix_matches,
    group_by_shingle,
    find_prefix_matches,
)
from statecourse.session import changed_settings
from statecourse.sources.scratch import materialise
from tests.builders import table, collect_sorted_tuples
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

SHINGLE_SCHEMA = "doc_id bigint, shingles binary"


def plain_set(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


@pytest.mark.parametrize("bits", [1, 4])
def test_estimates_are_corrected_for_collisions(bits):
    minhash = MinHash(bits=bits)
    spans = [(0, 104), (0, 79), (75, 179), (200, 304)]
    texts = [make_numbered_words(f"w{n}x", *span) for n in range(200) for span in spans]
    minima = minhash.minima(*compute_shingle_sets(pa.array(texts), 5))
    signatures = minhash.signatures(minima).reshape(200, 4, bits, -1)
    bands = minhash.band_keys(minima).reshape(200, 4, -1)
    estimates = np.array(
        [
            minhash.estimates(trial_signatures[0], trial_signatures)
            for trial_signatures in signatures
        ]
    )
    assert estimates.mean(axis=0) == pytest.approx([1, 0.75, 25 / 175, 0], abs=0.015)
    assert estimates[:, 1].min() > minhash.least_estimate(0.75) > estimates[:, 2].max()
    assert (bands[:, 0] == bands[:, 1]).mean() == pytest.approx(
        0.75**minhash.rows, abs=0.02
    )


@pytest.mark.parametrize("docs_per_tile", [256, 6])
def test_groups_match_all_pairs_comparison(spark, docs_per_tile):
    base_text = generate_text(0, 120)
    shared_passage = generate_text(1, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b c",
        "a  b\nC",
        "a b c d",
    ]
    texts += [
        make_numbered_words("a", 0, 104),
        make_numbered_words("a", 0, 79),
        make_numbered_words("b", 0, 104),
        make_numbered_words("b", 0, 78),
    ]
    texts += [
        make_numbered_words("chain", 10 * step, 10 * step + 100) for step in range(12)
    ]
    texts += [
        apply_random_edits(base_text, seed, 1 + seed % 5) for seed in range(60)
    ] + [base_text] * 40
    texts += [
        f"{generate_text(seed, 10 + seed % 20)} {shared_passage}"
        for seed in range(100, 130)
    ]
    # Templated pages chained together by snippets that each appear on two pages. Every fifth page has a near duplicate.
    templated_pages = [
        f"{generate_text(2, 40)} {make_numbered_words('t', 30 * page, 30 * page + 60)} page{page}"
        for page in range(30)
    ]
    texts += templated_pages + [f"{text} again" for text in templated_pages[::5]]
    random.Random(0).shuffle(texts)
    shingle_sets = list(map(plain_set, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    components = reference_connected_components(range(len(texts)), edges)
    result_df = find_near_duplicates(
        make_documents(spark, texts), docs_per_tile=docs_per_tile
    ).drop("text_hash")
    assert collect_sorted_tuples(result_df) == [
        (n, len(shingles), components[n], components[n] == n)
        for n, shingles in enumerate(shingle_sets)
    ]


def test_comparisons_scale_linearly_for_large_duplicate_group(spark):
    comparison_counter = spark.sparkContext.accumulator(0)

    def make_match_all_predicate(rows):
        def match_all(row, candidates):
            comparison_counter.add(len(candidates))
            return np.ones(len(candidates), bool)

        return match_all

    ids_df = spark.range(20_000).toDF("doc_id")
    edges_df = link_within_groups(
        ids_df.withColumns({"group": lit(2**40), "load": lit(0.01)}),
        make_match_all_predicate,
    )
    assert collect_sorted_tuples(
        connected_components(edges_df).groupBy("component").count()
    ) == [(0, 20_000)]
    assert comparison_counter.value < 30_000


def test_prefix_filters_have_no_false_negatives(spark):
    rng = random.Random(0)
    shingle_sets = [
        set(rng.sample(range(n % 9 * 6, n % 9 * 6 + 14), rng.randint(1, 12)))
        for n in range(250)
    ]
    shingle_sets += [
        set(range(100, 130)) | set(range(1000 * n, 1000 * n + n % 14))
        for n in range(1, 60)
    ]
    shingles_df = table(
        spark,
        [
            (n, np.array(sorted(shingles)).tobytes())
            for n, shingles in enumerate(shingle_sets)
        ],
        SHINGLE_SCHEMA,
    )
    similar_pairs = {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 4 * len(a & b) >= 3 * len(a | b)
    }
    matches_df = materialise(find_prefix_matches(shingles_df, 0.75))
    for groups_df in (cluster_prefix_matches(matches_df), group_by_shingle(matches_df)):
        members = (
            groups_df.groupBy("group").agg(sort_array(collect_list("doc_id"))).collect()
        )
        candidate_pairs = {
            pair for _, doc_ids in members for pair in combinations(doc_ids, 2)
        }
        assert len(similar_pairs) > 500 and similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < len(shingle_sets) ** 2 / 10


def test_comparisons_scale_linearly_for_templated_pages(spark, monkeypatch):
    comparison_counter = spark.sparkContext.accumulator(0)

    def link_with_counter(members, make_predicate, *args, **kwargs):
        def make_counting_predicate(rows):
            predicate = make_predicate(rows)
            return lambda row, candidates: comparison_counter.add(
                len(candidates)
            ) or predicate(row, candidates)

        return link_within_groups(members, make_counting_predicate, *args, **kwargs)

    def count_comparisons(n_pages):
        """Count the comparisons needed to deduplicate three templated sites with one near duplicate each.

        Page similarities are 0.5, 0.67, and 0.5 to 0.72 on the site where adjacent pages share a snippet.
        """
        sites = [(0, 50, 50), (1, 25, 25), (2, 25, 50)]
        texts = [
            f"{make_numbered_words(f'site{site}x', 0, 104)} {make_numbered_words(f'own{site}x', step * page, step * page + length)}"
            for site, step, length in sites
            for page in range(n_pages)
        ]
        initial_count = comparison_counter.value
        docs_df = make_documents(
            spark, texts + [f"{text} again" for text in texts[::n_pages]]
        )
        duplicates_df = (
            find_near_duplicates(docs_df, docs_per_tile=32)
            .filter("NOT kept")
            .select("doc_id", "component_id")
        )
        assert collect_sorted_tuples(duplicates_df) == [
            (3 * n_pages + site, site * n_pages) for site in range(3)
        ]
        return comparison_counter.value - initial_count

    monkeypatch.setattr(operator, "link_within_groups", link_with_counter)
    assert count_comparisons(1600) < 2.5 * count_comparisons(800)


def test_connected_components_with_small_edge_batches(spark):
    rng = random.Random(0)
    path = rng.sample(range(-50, 150), 200)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(500, 560)),
        (7, 7),
        (300, 301),
        (301, 300),
    ]
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 25}):
        actual = dict(
            collect_sorted_tuples(
                connected_components(
                    table(spark, edges, "a bigint, b bigint"), links_at_once=25
                )
            )
        )
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    base_text = generate_text(0, 200)
    rows = [
        (5, base_text),
        (2, apply_random_edits(base_text, 0, 1)),
        (2, apply_random_edits(base_text, 0, 1)),
        (None, base_text),
        (7, None),
        (8, None),
        (9, "x"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "kept", "signature", "group", "load"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(
        deduplicated_df.filter("kept = 'mine'").select("doc_id")
    ) == [(None,), (2,), (7,), (8,), (9,)]


def test_rows_sharing_an_id_merge_their_components(spark):
    result_df = find_near_duplicates(
        table(
            spark,
            [(1, "first"), (5, "first"), (5, "second"), (2, "second")],
            DOCUMENT_SCHEMA,
        )
    )
    assert collect_sorted_tuples(result_df.select("doc_id", "component_id")) == [
        (1, 1),
        (2, 1),
        (5, 1),
        (5, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [], DOCUMENT_SCHEMA)).count() == 0
