"""Document quality rules, recorded as a ledger of failure bitmasks using built-in Spark functions.

Scanning the text is the only expensive step, so each rule is evaluated once and its result is
stored as one bit alongside the text metrics. A policy is a mask over those bits, so applying a
different policy or running a rule ablation only requires the ledger.
"""

from dataclasses import dataclass
from enum import IntFlag

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.literals import literal
from cartilha.functions.numeric import sum_columns, sum_or_zero
from cartilha.llm.expressions import bind, drop_first, text_or_empty

WINDOW_WORDS = 8
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


class Rule(IntFlag):
    """Bit flag for each rule. Stored ledgers rely on these, so a changed rule needs a new bit."""

    TOO_FEW_WORDS = 1 << 0
    REPEATED_PASSAGES = 1 << 1
    MANY_SYMBOLS = 1 << 2
    ODD_WORD_LENGTH = 1 << 3
    REPEATED_LINES = 1 << 4
    SHOUTING = 1 << 5
    STUTTERING = 1 << 6
    FEW_LETTERS = 1 << 7
    TOO_MANY_WORDS = 1 << 8


_FAILURE_CONDITIONS = {
    Rule.TOO_FEW_WORDS: "n_words < 20",
    Rule.REPEATED_PASSAGES: "100 * n_repeat_words > 30 * n_words",
    Rule.MANY_SYMBOLS: "100 * n_symbols > 25 * n_words",
    Rule.ODD_WORD_LENGTH: "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    Rule.REPEATED_LINES: "100 * n_dup_lines > 50 * n_lines",
    Rule.SHOUTING: "100 * n_capitals > 60 * n_letters",
    Rule.STUTTERING: "100 * n_stutters > 30 * n_words",
    Rule.FEW_LETTERS: "100 * n_letters < 40 * word_chars",
    Rule.TOO_MANY_WORDS: "n_words > 100000",
}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: str
    rules: Rule

    def rejects(self) -> Column:
        """Return a predicate that is true for ledger rows that fail this policy."""
        return F.col("failed_rules").bitwiseAND(int(self.rules)) != 0


BASE_POLICY = Policy("v1", Rule.TOO_FEW_WORDS | Rule.REPEATED_PASSAGES)
CURRENT_POLICY = Policy("v2", ~Rule.TOO_MANY_WORDS)
POLICIES = {policy.version: policy for policy in (BASE_POLICY, CURRENT_POLICY)}


def build_ledger(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, text metrics and a `failed_rules` bitmask per row, including duplicates.

    Words are delimited by ASCII whitespace, and lengths are in code points.

    - `n_words`, `word_chars`, `n_letters`, `n_capitals`: counts over the whole text.
    - `n_symbols`: characters in `#*$%&|<>`.
    - `n_lines`, `n_dup_lines`: non-blank lines, and how many of them duplicate an earlier line.
    - `n_repeat_words`: words covered by an eight-word window that occurs more than once.
    - `n_stutters`: words equal to the previous word.

    A null or empty text has all-zero metrics and fails `TOO_FEW_WORDS`. A metric exactly at its
    threshold passes. No shuffle is required.
    """
    return _with_ledger_columns(documents, F.col("doc_id"))


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add a `kept` flag and the `policy` version to each ledger row."""
    return ledger.withColumns(
        {"kept": ~policy.rejects(), "policy": F.lit(policy.version)}
    )


def drop_rejected(documents: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Filter out the rows that `policy` rejects, in a single pass with no shuffle."""
    ledger = _with_ledger_columns(documents, F.struct("*").alias("row"))
    return apply_policy(ledger, policy).filter("kept").select("row.*")


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Report the impact of each `rule` under `policy`. An empty ledger yields no rows.

    `failing` counts the documents that fail the rule. `decisive` counts those whose outcome would
    change if only this rule were removed from the policy, or added if it is not `enforced`.
    `decisive_words` is the total word count of those documents.
    """
    mask_counts = ledger.groupBy("failed_rules").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        {"rule": rule.name.lower(), "bit": rule, "others": policy.rules & ~rule}
        for rule in Rule
    ]
    mask_rule_pairs = mask_counts.select(
        "*",
        F.inline(
            literal(rules, "array<struct<rule: string, bit: bigint, others: bigint>>")
        ),
    )
    fails_rule = F.expr("failed_rules & bit != 0")
    is_decisive = fails_rule & F.expr("failed_rules & others = 0")
    is_enforced = F.col("bit").bitwiseAND(int(policy.rules)) != 0
    return mask_rule_pairs.groupBy("rule", is_enforced.alias("enforced")).agg(
        sum_or_zero(F.when(fails_rule, F.col("documents"))).alias("failing"),
        sum_or_zero(F.when(is_decisive, F.col("documents"))).alias("decisive"),
        sum_or_zero(F.when(is_decisive, F.col("words"))).alias("decisive_words"),
    )


def _with_ledger_columns(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    # The generator blocks predicate pushdown. If a filter were pushed below a plain projection,
    # each rule would recompute the text metrics.
    metrics = documents.select(
        passthrough_col, F.inline(F.array(_compute_text_metrics(text_or_empty())))
    )
    bitmask = sum_columns(
        F.expr(condition).cast("bigint") * int(rule)
        for rule, condition in _FAILURE_CONDITIONS.items()
    )
    return metrics.withColumn("failed_rules", bitmask)


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        equals_next = F.zip_with(
            words,
            drop_first(words, 1),
            lambda word, next_word: word.eqNullSafe(next_word),
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": bind(_window_hashes(words), _count_repeated_words),
            "n_lines": F.size(lines),
            "n_letters": F.length(text)
            - F.length(F.regexp_replace(text, r"\p{L}+", "")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stutters": F.size(F.array_remove(equals_next, False)),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in counts.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return bind(
        all_words,
        lambda words: bind(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _window_hashes(words: Column) -> Column:
    """Return a 64-bit hash of each sliding window, doubling the window width at each step."""

    def merge_adjacent_windows(hashes: Column, width: int) -> Column:
        return bind(
            hashes,
            lambda halves: F.zip_with(
                halves, drop_first(halves, width), lambda a, b: F.xxhash64(a, b)
            ),
        )

    hashes = words
    for step in range(WINDOW_WORDS.bit_length() - 1):
        hashes = merge_adjacent_windows(hashes, 2**step)
    return F.slice(hashes, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0)))


def _count_repeated_words(windows: Column) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        duplicate_pairs = F.zip_with(
            sorted_windows,
            drop_first(sorted_windows, 1),
            lambda a, b: F.when(
                a["hash"] == b["hash"], F.array(a["start"], b["start"])
            ),
        )
        return F.sort_array(F.flatten(F.array_compact(duplicate_pairs)))

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.zip_with(
            starts,
            drop_first(starts, 1),
            lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)

    indexed_windows = F.transform(
        windows, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))
    )
    starts = bind(F.sort_array(indexed_windows), find_duplicate_starts)
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(has_duplicates, bind(starts, count_covered_words)).otherwise(0)
