"""Tests for fuzzy line deduplication against a brute-force reference."""

import random
import string
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cartilha.llm import line_dedup, line_pieces
from cartilha.llm.line_dedup import are_similar, deduplicate_lines, drop_repeated_lines
from cartilha.llm.line_pieces import find_candidate_pairs
from cartilha.sources.scratch import Scratch
from tests.llm import corpus
from tests.support import assert_rows, physical_plan


def is_similar(left, right, similarity=0.85):
    max_length = max(len(left), len(right))
    return corpus.edit_distance(left, right) <= max_length * (1 - similarity) + 1e-6


def test_fingerprints_match_reference_weighted_block_simhash(spark):
    rng = random.Random(0)
    lines = [
        corpus.random_words(rng, count)
        for count in (1, 2, 3, 10, 60, 700, 2500, 50_000)
    ]
    vocabulary_df = corpus.make_documents(
        spark, {word for line in lines for word in line}
    )
    hashes = dict(vocabulary_df.select("text", F.xxhash64("text")).collect())

    def reference_simhash(words):
        votes = [0] * 64
        for word in set(words):
            for bit in range(16):
                weight = len(word.encode())
                votes[(hashes[word] >> 16 & 3) * 16 + bit] += weight * (
                    hashes[word] >> bit & 1 or -1
                )
        bits = sum(1 << bit for bit, score in enumerate(votes) if score > 0)
        return int.from_bytes(bits.to_bytes(8), signed=True)

    fingerprints_df = line_dedup.fingerprint_lines(
        corpus.make_documents(spark, map(" ".join, lines))
    )
    assert_rows(
        fingerprints_df.select("document.doc_id", "simhash"),
        enumerate(map(reference_simhash, lines)),
    )
    assert "Python" not in physical_plan(fingerprints_df)


def test_same_words_have_same_fingerprint_regardless_of_raw_length(spark):
    words = corpus.random_words(random.Random(8), 1000)
    lines = [" ".join(words), " -- ".join(words)]
    fingerprints_df = line_dedup.fingerprint_lines(corpus.make_documents(spark, lines))
    plain, dashed = fingerprints_df.select("digest", "simhash", "letters").collect()
    assert plain == dashed


def test_are_similar_fast_paths_match_reference(spark):
    rng = random.Random(1)
    pairs = [("a" * 17 + "bbb", "a" * 20), ("a" * 16 + "bbbb", "a" * 20)]
    for count in [*range(1, 25)] * 6 + [140] * 4:
        vocabulary = corpus.random_words(rng, rng.choice([2, 5, 1000]))
        original = rng.choices(vocabulary, k=count)
        edited = list(original)
        for _ in range(rng.randint(0, 1 + count // 5)):
            pos = rng.randrange(len(edited) + 1)
            edited[pos : pos + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 1)
            )
        pairs.append((" ".join(original), " ".join(edited or ["x"])))
    pairs_df = corpus.make_dataframe(spark, "a string, b string", pairs)
    expected = [(*pair, is_similar(*pair)) for pair in pairs]
    assert 30 < sum(similar for *_, similar in expected) < len(pairs) - 30
    assert_rows(
        pairs_df.withColumn("similar", are_similar(pairs_df.a, pairs_df.b, 0.85)),
        expected,
    )


def test_duplicate_clusters_match_brute_force(spark):
    rng = random.Random(2)
    originals = [" ".join(corpus.random_words(rng, 10)) for _ in range(3)]
    edited = [
        corpus.replace_words(rng, original, 1 + i % 2)
        for original in originals
        for i in range(20)
    ]
    # Reordered lines share the hub line's fingerprint, but by edit distance only match each other.
    reordered = " ".join(reversed(originals[0].split()))
    lines = [
        *originals,
        *edited,
        *[f"{reordered} {index}" for index in range(8)],
        originals[1],
    ]
    documents_df = corpus.make_documents(spark, lines)
    pairs = combinations(range(len(lines)), 2)
    edges = [(a, b) for a, b in pairs if is_similar(lines[a], lines[b])]
    labels = corpus.connected_component_labels(len(lines), edges)

    duplicates_df = line_dedup.find_repeated_lines(documents_df, tile_lines=3).select(
        "document.doc_id"
    )
    assert_rows(
        duplicates_df,
        [(index,) for index, label in enumerate(labels) if label != index],
    )
    assert 4 <= len(set(labels)) < len(lines) // 2


def test_detects_duplicates_up_to_max_edits_regardless_of_words_changed(spark):
    rng = random.Random(5)
    originals = [
        " ".join(corpus.random_words(rng, count)) for count in (10, 30, 100, 300) * 5
    ]

    # Evenly spaced synthetic edits. The originals have no digits, so each digit is exactly one edit.
    def substitute_chars(line, digit, extra_edits):
        num_edits = len(line) * 15 // 100 + extra_edits
        positions = {len(line) * i // num_edits for i in range(num_edits)}
        return "".join(
            digit if pos in positions else char for pos, char in enumerate(line)
        )

    within_limit = [substitute_chars(line, "0", 0) for line in originals]
    over_limit = [substitute_chars(line, "1", 1) for line in originals]
    documents_df = corpus.make_documents(
        spark, map("\n".join, (originals, within_limit, over_limit))
    )
    duplicates_df = line_dedup.find_repeated_lines(documents_df).select(
        "document.doc_id", "line"
    )
    assert_rows(duplicates_df, [(1, line) for line in range(len(originals))])


@pytest.mark.parametrize("similarity", [0.6, 0.85, 0.95])
def test_every_similar_pair_is_a_candidate_exactly_once(spark, similarity):
    rng, lines = random.Random(6), []
    # Synthetic chains of random insertions, deletions and substitutions.
    for length in (3, 6, 7, 13, 14, 20, 27, 32, 40, 64):
        line = rng.choices("abcdé日😀", k=length)
        for _ in range(12):
            lines.append("".join(line) or "a")
            pos = rng.randrange(len(line) + 1)
            line[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abcdé日😀", k=rng.randint(0, 1)
            )
    rows = [(node, node, line) for node, line in enumerate(lines)]
    lines_df = corpus.make_dataframe(
        spark, "node bigint, component bigint, content string", rows
    )
    candidates = [
        tuple(sorted(pair))
        for pair in find_candidate_pairs(lines_df, similarity, 1500).collect()
    ]
    pairs = list(combinations(range(len(lines)), 2))
    assert {
        (a, b) for a, b in pairs if is_similar(lines[a], lines[b], similarity)
    } <= set(candidates)
    assert len(set(candidates)) == len(candidates) < len(pairs) // 2


def make_lines_df(spark, lines):
    rows = [(node, node, line) for node, line in enumerate(lines)]
    return corpus.make_dataframe(
        spark, "node bigint, component bigint, content string", rows
    )


def test_common_word_produces_no_false_positive_candidates(spark):
    rng = random.Random(10)

    def random_letters(count):
        return "".join(rng.choices(string.ascii_lowercase, k=count))

    lines = [f"{random_letters(30)} that {random_letters(30)}" for _ in range(60)]
    lines.append(lines[0][:-1])
    assert_rows(find_candidate_pairs(make_lines_df(spark, lines), 0.85), [(0, 60)])


@pytest.mark.parametrize(
    "similarity, draws", [(0.5, 1), (0.7, 8), (0.85, 8), (0.97, 8), (1.0, 8)]
)
def test_no_pair_is_lost_wherever_a_full_budget_of_edits_falls(
    spark, similarity, draws
):
    rng, lines = random.Random(11), []
    # Synthetic edits of every type: evenly spaced, in adjacent pairs, random, or all at one end.
    for length in [*range(1, 150), 400, 401, 1500] * draws:
        line = rng.choices(string.ascii_lowercase + " éж日😀\x00\x85", k=length)
        max_edits = int(length * (1 - similarity) + 1e-6)
        edit_layouts = (
            [length * i // max_edits for i in range(max_edits)],
            [length * (i // 2 * 2) // max_edits + i % 2 for i in range(max_edits)],
            rng.sample(range(length), max_edits),
            range(max_edits),
            range(length - max_edits, length),
        )
        edit_ops = rng.choice(
            [[("0", 1)], [("", 1)], [("0", 0)], [("0", 1), ("", 1), ("0", 0)]]
        )
        edited = list(line)
        for pos in sorted(rng.choice(edit_layouts), reverse=True):
            inserted, num_deleted = rng.choice(edit_ops)
            edited[pos : pos + num_deleted] = inserted
        lines += ["".join(line), "".join(edited)]
        lines += [
            "".join(line),
            "0" * (max_edits // 2) + "".join(line[: length - (max_edits + 1) // 2]),
        ]
    candidates_df = find_candidate_pairs(make_lines_df(spark, lines), similarity)
    candidates_df = candidates_df.filter("longer DIV 2 = shorter DIV 2").selectExpr(
        "longer DIV 2"
    )
    assert_rows(candidates_df, [(pair_id,) for pair_id in range(len(lines) // 2)])


@pytest.mark.parametrize(
    "similarity, draws", [(0.5, 1), (0.7, 4), (0.85, 8), (0.97, 4)]
)
def test_full_recall_when_all_pieces_are_common_and_split_across_tasks(
    spark, monkeypatch, similarity, draws
):
    monkeypatch.setattr(line_pieces, "_COMMON_COPIES", 0)
    monkeypatch.setattr(line_pieces, "_MOST_COMMON", 1_000_000)
    monkeypatch.setattr(line_pieces, "_TASK_CHARS", 500 * draws)
    monkeypatch.setattr(line_pieces, "_CELL_WEIGHT", 12_000 * draws)
    test_no_pair_is_lost_wherever_a_full_budget_of_edits_falls(spark, similarity, draws)


def make_lines_with_phrase(phrase, count):
    """Return `count` random 60-character lines containing `phrase` at the same offset."""
    rng = random.Random(12)
    lines = ["".join(rng.choices(string.ascii_lowercase, k=60)) for _ in range(count)]
    return [line[:24] + phrase + line[24 + len(phrase) :] for line in lines]


def test_common_phrase_produces_few_false_positive_candidates(spark):
    lines = make_lines_with_phrase(" as well as ", 100)
    candidates = find_candidate_pairs(
        make_lines_df(spark, [*lines, lines[0][:-1]]), 0.85
    ).collect()
    assert (0, 100) in candidates and len(candidates) < 2 * len(lines)


def test_common_piece_does_not_cause_join_explosion(spark, monkeypatch):
    original_shares = line_pieces._shares
    join_row_counts = []

    def count_join_rows(*args):
        for pieces_df, windows_df in original_shares(*args):
            join_row_counts.append(pieces_df.join(windows_df, ["part", "key"]).count())
            yield pieces_df, windows_df

    monkeypatch.setattr(line_pieces, "_shares", count_join_rows)
    lines = make_lines_with_phrase(" that ", 1000)
    assert (0, 1000) in find_candidate_pairs(
        make_lines_df(spark, [*lines, lines[0][:-1]]), 0.85
    ).collect()
    assert len(lines) < sum(join_row_counts) < 20 * len(lines)


def test_long_repetitive_lines_are_paired(spark):
    lines = ["0 " * 200_000, "0 " * 190_000 + "1", "1 " * 200_000]
    assert_rows(find_candidate_pairs(make_lines_df(spark, lines), 0.85), [(0, 1)])


def test_tiles_run_in_small_batches_and_materialize_exactly_the_similar_pairs(
    spark, monkeypatch
):
    rng = random.Random(9)
    lines = ["".join(rng.choices("ab", k=14)) for _ in range(96)]
    rows = [(node, node, line) for node, line in enumerate(lines)]
    lines_df = corpus.make_dataframe(
        spark, "node bigint, component bigint, content string", rows
    )
    original_tiles = line_pieces._tiles
    original_keep_all = Scratch.keep_all
    row_counts = []
    plans = []

    def count_tile_rows(*args):
        join_sides = original_tiles(*args)
        row_counts.append(sum(side_df.count() for side_df in join_sides))
        return join_sides

    def capture_plan(scratch, batches):
        batches = list(batches)
        plans.append(physical_plan(batches[0]))
        return original_keep_all(scratch, batches)

    monkeypatch.setattr(line_pieces, "_tiles", count_tile_rows)
    monkeypatch.setattr(Scratch, "keep_all", capture_plan)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    edges_df = find_candidate_pairs(
        lines_df, 0.85, 3000, lambda a, b: are_similar(a, b, 0.85)
    )
    pairs = combinations(range(len(lines)), 2)
    expected = [(a, b) for a, b in pairs if is_similar(lines[a], lines[b])]
    assert_rows(edges_df, expected)
    assert len(expected) > 20
    assert sum(row_counts) == 8 * len(lines) and max(row_counts) < 3 * len(lines)
    assert "ENSURE_REQUIREMENTS" not in plans[0]


def test_batch_plan_has_one_broadcast_and_no_aqe_or_line_repacking(spark, monkeypatch):
    original_keep_all, plans = Scratch.keep_all, []

    def capture_plans(scratch, batches):
        batches = list(batches)
        plans.extend(
            batch_df._jdf.queryExecution().executedPlan().toString()
            for batch_df in batches
        )
        return original_keep_all(scratch, batches)

    monkeypatch.setattr(Scratch, "keep_all", capture_plans)
    monkeypatch.setattr(line_pieces, "_TASK_CHARS", 60)
    lines = make_lines_with_phrase("", 20)
    with Scratch(spark) as scratch:
        materialized_df = line_pieces.materialize_by_length(
            scratch, make_lines_df(spark, [*lines, lines[0][:-1]])
        )
        assert_rows(find_candidate_pairs(materialized_df, 0.85), [(0, 20)])
    (plan,) = plans
    assert "AdaptiveSparkPlan" not in plan and "conv(" not in plan
    assert (
        plan.count("ShuffledHashJoin") == 3 and plan.count("- BroadcastExchange") == 1
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_finished_plans_are_released_before_each_batch(spark, monkeypatch):
    original_tiles, calls = line_pieces._tiles, []

    def record_batch(*args):
        calls.append("wave")
        return original_tiles(*args)

    monkeypatch.setattr(line_pieces, "_tiles", record_batch)
    monkeypatch.setattr(
        line_pieces, "release_finished_plans", lambda _: calls.append("release")
    )
    monkeypatch.setattr(line_pieces, "_TASKS_PER_CORE", 0)
    lines = ["a" * 20, "a" * 19 + "b", "c" * 40, "c" * 39 + "d"]
    assert_rows(
        find_candidate_pairs(make_lines_df(spark, lines), 0.85), [(0, 1), (2, 3)]
    )
    assert calls == ["release", "wave"] * 2


def test_phrase_shifted_beyond_edit_limit_produces_no_candidate(spark):
    first, second, third = make_lines_with_phrase("", 3)
    shifted_prefix = second[:4] + first[:18] + second[22:]
    shifted_suffix = third[:38] + first[-18:] + third[-4:]
    lines_df = make_lines_df(spark, [first, shifted_prefix, shifted_suffix, first[9:]])
    assert_rows(find_candidate_pairs(lines_df, 0.85).filter("longer = 0"), [(0, 3)])


def test_is_link_matches_reference_for_short_and_long_lines(spark):
    rng, pairs = random.Random(13), []
    # Synthetic edits. The originals have no digits, so each digit is exactly one edit.
    for length in (7, 60, 199, 200, 201, 400):
        line = "".join(rng.choices("abcdé日😀", k=length))
        for num_edits in (length * 15 // 100, length * 15 // 100 + 1):
            pairs += [
                (line, "0" * num_edits + line[num_edits:]),
                (line, line[:-num_edits]),
            ]
    pairs_df = corpus.make_dataframe(spark, "a string, b string", pairs)
    result_df = pairs_df.withColumn(
        "similar", line_dedup.is_link(pairs_df.a, pairs_df.b, 0.85)
    )
    assert_rows(result_df, [(*pair, is_similar(*pair)) for pair in pairs])


def test_short_lines_with_one_edit_match_brute_force(spark):
    rng, lines = random.Random(7), ["contact", "contct", "search", "starch"]
    # Synthetic typos: a single-character substitution, insertion or deletion.
    for count in [*range(1, 9)] * 2:
        for inserted, num_deleted in (("q", 1), ("q", 0), ("", 1)):
            line = " ".join(corpus.random_words(rng, count))
            pos = rng.randrange(1, len(line) - 1)
            lines += [line, line[:pos] + inserted + line[pos + num_deleted :]]
    pairs = combinations(range(len(lines)), 2)
    edges = [(a, b) for a, b in pairs if is_similar(lines[a], lines[b])]
    labels = corpus.connected_component_labels(len(lines), edges)

    duplicates_df = line_dedup.find_repeated_lines(
        corpus.make_documents(spark, lines)
    ).select("document.doc_id")
    assert_rows(
        duplicates_df,
        [(index,) for index, label in enumerate(labels) if label != index],
    )
    assert labels[:4] == [0, 0, 2, 3] and len(edges) > 40


def test_removes_duplicates_with_typos_and_keeps_unrelated_lines(spark):
    rng = random.Random(3)
    originals = [corpus.random_sentence(rng, rng.randint(8, 60)) for _ in range(200)]
    typos = [line[:2] + "q" + line[3:] for line in originals]
    texts = ["\n".join(originals), "\n".join(typos)]
    original_doc, typo_doc = sorted(
        deduplicate_lines(corpus.make_documents(spark, texts)).collect()
    )
    assert original_doc == (0, texts[0], [])
    assert len(typo_doc.removed_lines) >= 196


def test_drop_repeated_lines_handles_edge_cases(spark):
    rng = random.Random(4)
    shared_line, unique_line, other_line = (
        corpus.random_sentence(rng) for _ in range(3)
    )
    long_line = " ".join(corpus.random_words(rng, 50_000))
    rows = [
        (None, f"{shared_line}\n---\n\n{shared_line}"),
        (1, f"---\n{shared_line.upper()}!\n\n{unique_line}"),
        (2, other_line),
        (2, other_line),
        (3, f"  {other_line}\t"),
        (4, None),
        (5, ""),
        (6, long_line),
        (7, long_line + " more"),
    ]
    input_df = corpus.make_dirty_documents(spark, rows).withColumn("n_chars", F.lit(-1))
    result_df = drop_repeated_lines(input_df)
    assert result_df.dtypes == input_df.dtypes
    changed_rows = [(None, f"{shared_line}\n---\n"), (1, f"---\n\n{unique_line}")]
    assert_rows(
        result_df.select("doc_id", "text", "n_chars", "line"),
        [(*row, len(row[1]), "line") for row in changed_rows]
        + [(*rows[index], -1, "line") for index in (2, 3, 5, 6, 7)],
    )
