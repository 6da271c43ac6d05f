"""Detect secrets and use ownership counts to distinguish live credentials from examples.

A key that appears in a few places under one owner is probably live, while a key shared by many
owners was copied from documentation. Only built-in Spark functions are used. Plaintext secrets
never leave the task that read them: only their SHA-256 digests are shuffled, stored or returned.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.llm.expressions import bind, text_or_empty
from cartilha.operators.joins import lookup
from cartilha.sources.scratch import materialize


class Detector(NamedTuple):
    """A regex detector that finds the leftmost non-overlapping matches of `pattern`.

    `group` captures the secret and must end where the match ends. Secrets shorter than
    `min_length` are ignored. A detector that is not `certain` also matches ids and checksums, so
    its matches are reported only if they are classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    certain: bool = True


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
    # Documented token prefixes for GitHub, GitLab, Slack, Stripe and Google.
    Detector(
        "vendor",
        r"\b(?:gh[pousr]_|glpat-|xox[abpr]-|[sr]k_live_|AIza)[\w-]{16,}",
        certain=False,
    ),
    Detector(
        "random",
        r"(?<![\w+-])(?=[\w+-]{20})(?=[\w+-]*?\d)(?=[\w+-]*?[a-z])(?=[\w+-]*?[A-Z])[\w+-]+",
        certain=False,
    ),
)
# Common placeholder values in documentation and templates.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|x{4}|123456|abcdef"
_MIN_DISTINCT_CHARACTERS = 6


@dataclass(frozen=True)
class OwnershipThresholds:
    """Thresholds for treating a value as widely copied.

    A value qualifies if it reaches `owners`, or if it has at least two owners and reaches
    `repositories`. A value with a single owner never qualifies, whatever its repository count.
    """

    owners: int = 3
    repositories: int = 10

    def widely_copied(self) -> Column:
        """Return a predicate applying the thresholds to the `owners` and `repositories` columns."""
        is_widespread = (F.col("owners") > 1) & (
            F.col("repositories") >= self.repositories
        )
        return (F.col("owners") >= self.owners) | is_widespread


def find_secrets(
    documents: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    thresholds: OwnershipThresholds = OwnershipThresholds(),
) -> DataFrame:
    """Return `doc_id` and its `secrets` for each row, including duplicates.

    Secrets are sorted by start offset, then by detector. Each has a `kind`, a `start` and an
    exclusive `end` in code points, the `digest` of its value, corpus-wide counts of the distinct
    `repositories` and `owners` with that value, and a `verdict`: `example` if widely copied,
    otherwise `placeholder` if it does not look random, otherwise `live`. An uncertain match is
    dropped if a certain match has the same span. The full match, which includes the variable name
    for an assignment, spans `match_start` to `end`.

    A null owner or repository counts as one distinct value. A null or empty text has no secrets.
    Owners are counted with a two-stage aggregation to handle skew, so a value may appear in any
    fraction of the documents.
    """
    scanned = materialize(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.col(owner_col).alias("owner"),
            F.col(repository_col).alias("repository"),
            F.concat(
                *[_find_matches(text_or_empty(), detector) for detector in DETECTORS]
            ).alias("found"),
        )
    )
    candidates = _locate_candidates(scanned)
    distinct_locations = candidates.select("digest", "owner", "repository").distinct()
    ownership_counts = (
        distinct_locations.groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.sum("count").alias("repositories"), F.count("*").alias("owners"))
    )
    verdict = (
        F.when(thresholds.widely_copied(), "example")
        .when(F.col("looks_random"), "live")
        .otherwise("placeholder")
    )
    classified = lookup(candidates, ownership_counts, ["digest"]).withColumn(
        "verdict", verdict
    )
    span_cols = "start", "place", "end", "kind"
    secret = F.struct(
        *span_cols, "digest", "repositories", "owners", "verdict", "match_start"
    )
    sorted_secrets = F.transform(
        F.sort_array(F.collect_list(secret)), lambda x: x.dropFields("place")
    )
    secrets_by_row = (
        classified.filter("certain OR verdict = 'live'")
        .groupBy("row")
        .agg(sorted_secrets.alias("all"))
    )
    return scanned.join(secrets_by_row, "row", "left").select(
        "doc_id", F.coalesce("all", F.array()).alias("secrets")
    )


def _find_matches(text: Column, detector: Detector) -> Column:
    """Return all matches of any length, each with its end offset relative to the previous end.

    Spark does not return match positions, so they are derived from the gaps left by splitting on
    the same pattern.
    """
    pattern = F.lit(detector.pattern)

    def build_match_struct(match: Column, gap: Column) -> Column:
        value = match
        if detector.group:
            value = F.regexp_extract(match, detector.pattern, detector.group)
        n_distinct_chars = F.size(F.array_distinct(F.split(value, "")))
        looks_random = (n_distinct_chars >= _MIN_DISTINCT_CHARACTERS) & ~value.rlike(
            _PLACEHOLDER_PATTERN
        )
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.certain).alias("certain"),
            (F.length(gap) + F.length(match)).alias("advance"),
            F.length(match).alias("match_length"),
            F.length(value).alias("length"),
            (F.length(value) >= detector.min_length).alias("long_enough"),
            F.sha2(value, 256).alias("digest"),
            looks_random.alias("looks_random"),
        )

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        return F.zip_with(
            matches,
            F.when(F.size(matches) > 0, gaps).otherwise(matches),
            build_match_struct,
        )

    return bind(F.regexp_extract_all(text, pattern, 0), zip_with_gaps)


def _locate_candidates(scanned: DataFrame) -> DataFrame:
    """Return one row per candidate with its span. Window partitions never cross documents."""
    matches = scanned.select(
        "row", "owner", "repository", F.posexplode("found").alias("place", "it")
    )
    matches = matches.select("*", "it.*").drop("it").repartition("row")
    end = F.sum("advance").over(Window.partitionBy("row", "kind").orderBy("place"))
    spans = matches.withColumn("end", end).filter("long_enough")
    spans = spans.withColumn("start", F.col("end") - F.col("length"))
    spans = spans.withColumn("match_start", F.col("end") - F.col("match_length"))
    first_match_index = F.min("place").over(Window.partitionBy("row", "start", "end"))
    return spans.withColumn("first_find", first_match_index).filter(
        "certain OR place = first_find"
    )
