"""Tests for benchmark decontamination, checking pigeonhole matching against edit distance."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.llm.decontamination import LeakSearchConfig, drop_contaminated, find_leaks
from cartilha.llm.edit_matching import Matcher, find_best_match
from cartilha.llm.words import fold
from cartilha.sources.scratch import Scratch
from tests.llm import corpus
from tests.support import assert_rows, physical_plan

ITEM_SCHEMA = "item_id bigint, text string"


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text)[0] == corpus.edit_distance(
        pattern, text, anywhere=True
    )


@pytest.mark.parametrize("error_rate", [0, 0.02, 0.06, 0.1, 0.25])
def test_matcher_finds_exactly_the_items_within_edit_budget(error_rate):
    rng = random.Random(0)

    def random_letters(count):
        return "".join(rng.choices("abcé", k=count))

    def apply_edits(text):
        for _ in range(rng.randint(0, int(len(text) * error_rate) + 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + random_letters(rng.randint(0, 1))
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    items = [random_letters(length) for length in (1, 9, 10, 21, 30, 64, 110)]
    texts = [
        random_letters(rng.choice([0, 15])) + apply_edits(item) + random_letters(i % 3)
        for i, item in enumerate(items * 6)
    ]
    for text, matches in zip(
        texts, Matcher(items, error_rate, None).find(texts), strict=True
    ):
        distances = [corpus.edit_distance(item, text, anywhere=True) for item in items]
        in_budget = [
            i for i, item in enumerate(items) if distances[i] <= len(item) * error_rate
        ]
        assert [(match.pattern, match.distance) for match in matches] == [
            (i, distances[i]) for i in in_budget
        ]
        for match in matches:
            span = text[match.start : match.end]
            assert corpus.edit_distance(items[match.pattern], span) == match.distance


def test_matcher_finds_long_excerpts_and_ignores_short_ones():
    rng = random.Random(1)
    [item] = fold([corpus.random_sentence(rng, 60)]).texts()
    matcher = Matcher([item], 0.1, 72)
    starts = range(len(item) - 119)
    long_matches = matcher.find(
        [f"0000 {item[start : start + 120]} 0000" for start in starts]
    )
    assert all(len(matches) == 1 and not matches[0].whole for matches in long_matches)
    assert not any(
        matcher.find([f"0000 {item[start : start + 55]} 0000" for start in starts])
    )


@pytest.mark.parametrize("error_rate, edits", [(0, 0), (0.06, 4), (0.1, 0), (0.1, 7)])
def test_matcher_finds_minimum_length_excerpt_at_any_offset(error_rate, edits):
    rng = random.Random(6)
    item = "".join(corpus.random_words(rng, 50))

    # Synthetic edits: replace a character with a digit, insert a digit after it, or delete it.
    def apply_edits(passage):
        positions = rng.sample(range(len(passage)), edits)
        return "".join(
            rng.choice(["0", char + "0", ""]) if pos in positions else char
            for pos, char in enumerate(passage)
        )

    texts = [
        f"0000 {apply_edits(item[i : i + 72])} 0000" for i in range(len(item) - 71)
    ]
    results = Matcher([item], error_rate, 72).find(texts)
    assert [[match.whole for match in matches] for matches in results] == [
        [False]
    ] * len(texts)


def test_matches_do_not_cross_text_boundaries():
    item = corpus.random_sentence(random.Random(2), 8)
    assert Matcher([item], 0.1, None).find([item[:25], item[25:]]) == [[], []]


@pytest.mark.parametrize("shard_chars", [10, 10**6])
def test_find_leaks_reports_spans_regardless_of_shard_size(spark, shard_chars):
    rng = random.Random(3)
    first, second, unused = (corpus.random_sentence(rng, 8)[:-1] for _ in range(3))
    items = [(1, first), (1, first), (None, second), (3, unused), (4, None), (5, "?!")]
    filler = corpus.random_sentence(rng, 150_000)
    reformatted = second.upper().replace(" ", ",\n ")
    texts = [
        f"😀 {first[:9]}Q{first[10:]}!",
        f"{filler} {reformatted} {first}",
        *corpus.EDGE_CASE_TEXTS,
    ]
    start = len(filler) + 1
    expected_leaks = [
        [(1, True, 1, 2, 2 + len(first))],
        [
            (None, True, 0, start, start + len(reformatted)),
            (1, True, 0, start + len(reformatted) + 1, len(texts[1])),
        ],
        *[[]] * len(corpus.EDGE_CASE_TEXTS),
    ]
    config = LeakSearchConfig(shard_chars=shard_chars)
    leaks_df = find_leaks(
        corpus.make_documents(spark, texts),
        corpus.make_dataframe(spark, ITEM_SCHEMA, items),
        config,
    )
    assert sorted(leaks_df.collect()) == list(enumerate(expected_leaks))


def test_drop_contaminated_preserves_clean_rows_and_evaluates_udf_once(spark):
    item = corpus.random_sentence(random.Random(4))
    clean_rows = [(1, "harmless"), (1, "harmless"), (None, None), (2, "")]
    input_df = corpus.make_dirty_documents(
        spark, [*clean_rows, (None, item), (1, f"see {item}")]
    )
    clean_df = drop_contaminated(
        input_df, corpus.make_dataframe(spark, ITEM_SCHEMA, [(1, item)])
    )
    assert_rows(clean_df, corpus.make_dirty_documents(spark, clean_rows).collect())
    plan = physical_plan(clean_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert (
        drop_contaminated(
            input_df, corpus.make_dataframe(spark, ITEM_SCHEMA, [])
        ).count()
        == 6
    )


def test_sharded_search_materializes_only_leaks_between_passes(spark, monkeypatch):
    rng = random.Random(5)
    original_keep = Scratch.keep
    materialized = []
    items = [corpus.random_sentence(rng) for _ in range(3)]
    clean_rows = [(1, "harmless"), (1, "harmless"), (None, None), (2, "")]
    contaminated_rows = [
        (doc_id, f"see {item}") for item in items for doc_id in (None, 1, 1, 3)
    ]

    def spy_keep(scratch, frame):
        materialized_df = original_keep(scratch, frame)
        materialized.append((materialized_df.columns, materialized_df.count()))
        return materialized_df

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    clean_df = drop_contaminated(
        corpus.make_dirty_documents(spark, clean_rows + contaminated_rows),
        corpus.make_dataframe(spark, ITEM_SCHEMA, enumerate(items)),
        LeakSearchConfig(shard_chars=10),
    )
    assert_rows(clean_df, corpus.make_dirty_documents(spark, clean_rows).collect())
    assert materialized == [(["digest", "leaks"], 1)] * 2 + [(["digest", "earlier"], 2)]
