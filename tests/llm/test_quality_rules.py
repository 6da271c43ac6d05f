"""Tests for the quality rule ledger against a pure Python reference."""

import random
import re
from collections import Counter

from cartilha.llm import quality_rules
from cartilha.llm.quality_rules import (
    BASE_POLICY,
    Rule,
    compute_rule_ablations,
    apply_policy,
    build_ledger,
)
from tests.llm import corpus
from tests.support import assert_rows, physical_plan

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_ledger_measures_match_reference(spark):
    rng = random.Random(0)
    parts = ["a ", "b ", "a ", "b\n", "a\t", " \r\n", "\xa0", "<é😀> ", "\v"]
    random_texts = [
        "".join(rng.choices(parts[: rng.randint(1, 9)], k=rng.randint(0, 90)))
        for _ in range(200)
    ]
    long_text = corpus.random_sentence(rng, 100_000)
    texts = [
        *random_texts,
        *corpus.EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{long_text} {long_text[:5000]}",
    ]
    assert_rows(
        build_ledger(corpus.make_documents(spark, texts)).select("doc_id", *MEASURES),
        [(doc_id, *reference_measures(text)) for doc_id, text in enumerate(texts)],
    )


def test_each_rule_sets_its_own_bit_and_values_at_threshold_pass(spark):
    words = corpus.random_words(random.Random(1), 100)
    cases = [
        (words[:20], Rule(0)),
        (words[:19], Rule.TOO_FEW_WORDS),
        (words[:85] + words[:15], Rule(0)),
        (words[:84] + words[:15], Rule.REPEATED_PASSAGES),
        ([word + "#" for word in words], Rule.MANY_SYMBOLS),
        ([word * 4 for word in words], Rule.ODD_WORD_LENGTH),
        (words + ["\nmenu \n"] * 4, Rule.REPEATED_LINES),
        ([word.upper() for word in words], Rule.SHOUTING),
        (sorted(words * 2), Rule.STUTTERING),
        ([str(1000 + i) for i in range(30)], Rule.FEW_LETTERS),
    ]
    ledger_df = build_ledger(
        corpus.make_documents(spark, [" ".join(parts) for parts, _ in cases])
    )
    assert_rows(
        apply_policy(ledger_df, BASE_POLICY).select(
            "doc_id", "failed_rules", "kept", "policy"
        ),
        [
            (i, int(rule), not rule & BASE_POLICY.rules, "v1")
            for i, (_, rule) in enumerate(cases)
        ],
    )


def test_ablations_count_documents_affected_by_toggling_each_rule(spark):
    short = Rule.TOO_FEW_WORDS
    repeated = Rule.REPEATED_PASSAGES
    symbols = Rule.MANY_SYMBOLS
    rows = [
        (0, 1),
        (short, 2),
        (short, 4),
        (short | repeated, 8),
        (symbols, 16),
        (short | symbols, 32),
    ]
    ledger_df = corpus.make_dataframe(
        spark, "failed_rules bigint, n_words bigint", rows
    )
    assert_rows(
        compute_rule_ablations(ledger_df, BASE_POLICY).filter("failing > 0"),
        [
            ("too_few_words", True, 4, 3, 38),
            ("repeated_passages", True, 1, 0, 0),
            ("many_symbols", False, 2, 1, 16),
        ],
    )


def test_drop_rejected_preserves_columns_and_computes_measures_once(spark):
    valid_rows = [
        (doc_id, corpus.random_prose(random.Random(2))) for doc_id in (None, 1, 1)
    ]
    valid_df = quality_rules.drop_rejected(
        corpus.make_dirty_documents(spark, [*valid_rows, (2, None), (3, "")])
    )
    assert_rows(valid_df, corpus.make_dirty_documents(spark, valid_rows).collect())
    plan = physical_plan(valid_df)
    assert plan.count("regexp_replace(") == 1
    assert "Exchange" not in plan and "Python" not in plan
