"""Test quality metrics against a Python reference, and rules, policies and ablations on injected defects."""

import random
import re
from collections import Counter

import pytest

from statecourse.llm.quality import (
    BASE_POLICY,
    RULE_BITS,
    WEB_POLICY,
    QualityPolicy,
    compute_rule_ablation,
    apply_policy,
    write_quality_metrics,
)
from tests.builders import table, collect_sorted_tuples
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

# Each case pairs a text with the quality rules it is expected to fail.
QUALITY_TEST_CASES = [
    (generate_text(0, 50), []),
    (generate_text(0, 49), ["too_few_words"]),
    (None, ["too_few_words"]),
    (generate_text(0, 50) + " same" * 50, []),
    (generate_text(0, 50) + " same" * 51, ["repeated_phrases"]),
    (generate_text(0, 100_001), ["too_many_words"]),
    (generate_text(0, 60).replace(" ", "lengthening "), ["odd_word_length"]),
    (generate_text(0, 60) + "#" * 6, []),
    (generate_text(0, 60) + "#" * 7, ["too_many_symbols"]),
    (
        "\n".join(f"{generate_text(n, 2)}\nreadfurtherhere" for n in range(30)),
        ["repeated_lines"],
    ),
    (
        generate_text(0, 30) + "".join(f" {n}" for n in range(1000, 1030)),
        ["too_few_letters"],
    ),
    (generate_text(0, 60).upper(), ["shouting"]),
    (generate_text(0, 20).upper(), ["too_few_words", "shouting"]),
]


def reference_quality_metrics(text):
    def split_words(value):
        return re.findall(r"[^\x20\x09-\x0d]+", value)

    words = split_words(text)
    lines = list(filter(split_words, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum(map(len, lines)) - sum(map(len, set(lines))),
        sum(any(map(str.isalpha, word)) for word in words),
        sum(word.isupper() and len(word) > 1 for word in words),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    return write_quality_metrics(
        make_documents(spark, [text for text, _ in QUALITY_TEST_CASES]),
        str(tmp_path_factory.mktemp("ledger")),
    )


def test_metrics_match_reference_on_edge_case_and_random_rows(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "É", "#", "<|", "\n", "\r\n", "\t", "\xa0", "😀"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(1000)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "n_words", "failure_bits"
    )
    actual = collect_sorted_tuples(
        write_quality_metrics(docs_df, str(tmp_path)).drop("failure_bits")
    )
    assert Counter(actual) == Counter(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows
    )


def test_each_rule_sets_its_own_bit(ledger):
    expected = [
        sum(RULE_BITS[name] for name in failed_rules)
        for _, failed_rules in QUALITY_TEST_CASES
    ]
    assert collect_sorted_tuples(ledger.select("doc_id", "failure_bits")) == list(
        enumerate(expected)
    )


def test_policies_apply_as_bitmasks_over_same_metrics(ledger):
    def collect_passing_ids(df):
        return [
            doc_id
            for (doc_id,) in collect_sorted_tuples(df.filter("kept").select("doc_id"))
        ]

    assert collect_passing_ids(apply_policy(ledger)) == [0, 3, 5, 7]
    assert collect_passing_ids(apply_policy(apply_policy(ledger), WEB_POLICY)) == [
        0,
        3,
        7,
    ]
    assert collect_passing_ids(apply_policy(ledger, BASE_POLICY)) == [
        0,
        3,
        *range(5, 12),
    ]
    with pytest.raises(KeyError):
        apply_policy(ledger, QualityPolicy("typo-1", ("too_few",)))


def test_ablation_matches_toggling_each_rule(ledger):
    enforced_rules = {"too_few_words", "shouting"}
    ablation_by_rule = {
        row.rule: row
        for row in compute_rule_ablation(
            ledger, QualityPolicy("test-1", tuple(enforced_rules))
        ).collect()
    }
    assert set(ablation_by_rule) == set(RULE_BITS)
    for name, row in ablation_by_rule.items():
        toggled_rules = enforced_rules ^ {name}
        affected_texts = [
            text
            for text, failed_rules in QUALITY_TEST_CASES
            if enforced_rules.isdisjoint(failed_rules)
            != toggled_rules.isdisjoint(failed_rules)
        ]
        n_failing = sum(name in failed_rules for _, failed_rules in QUALITY_TEST_CASES)
        n_words = sum(len((t or "").split()) for t in affected_texts)
        assert row[1:5] == (
            name in enforced_rules,
            n_failing,
            len(affected_texts),
            n_words,
        )
    assert (
        compute_rule_ablation(ledger.filter("doc_id = 12"))
        .filter("rule = 'shouting'")
        .first()
        .implied_bits
        == 1
    )


def test_empty_input_returns_no_metrics(spark, tmp_path):
    metrics_df = write_quality_metrics(table(spark, [], DOCUMENT_SCHEMA), str(tmp_path))
    assert (
        apply_policy(metrics_df).count()
        == compute_rule_ablation(metrics_df).count()
        == 0
    )
