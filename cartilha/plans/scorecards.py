"""The four indicator tables, derived from the output of `build_student_stats`.

The student stats retain null keys, and each table drops nulls only in its own grouping keys: a
student without a municipality still counts towards the state and national totals. Targets and
official results are joined after aggregation, never at student level.

A lookup with multiple matches duplicates the indicator row, so that source conflicts stay visible.
With `guard` set, this join fan-out raises an error instead.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.indicators import flag, gap, required_growth, risk_flag
from cartilha.functions.numeric import round2
from cartilha.operators.frames import filter_not_null
from cartilha.operators.joins import lookup, lookup_all, require_no_fan_out
from cartilha.operators.tallies import (
    roll_up_stats,
    mean_score,
    published_rate,
    aggregate_student_stats,
    explode_network_pools,
)
from cartilha.plans.silver import MUNICIPAL_KEY, OFFICIAL_RATE
from cartilha.programme import Programme
from cartilha.schemas import PUBLIC, target_column

RATE = "taxa_real_calculada"
STATE_KEY = ("ano", "sigla_uf", "rede")
UNIT_KEY = ("id_municipio", "rede")


def build_student_stats(students: DataFrame) -> DataFrame:
    """Aggregate students by year, state, municipality and network in gold's only student scan.

    The official rate is preserved for integrated students, as it is constant within each group.
    """
    passthrough_columns = [OFFICIAL_RATE] if OFFICIAL_RATE in students.columns else []
    return aggregate_student_stats(
        students, "sigla_uf", *MUNICIPAL_KEY, *passthrough_columns
    )


def compute_metrics(
    stats: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute the literacy rate, mean score and identified student count per non-null key."""
    return roll_up_stats(filter_not_null(stats, *keys), *keys, **aggregates).select(
        *keys,
        published_rate().alias(RATE),
        round2(mean_score()).alias("media_proficiencia_lp"),
        F.col("identified").alias("total_alunos_avaliados"),
        *aggregates,
    )


def build_network_scorecard(stats: DataFrame) -> DataFrame:
    """Build national metrics per year and network."""
    return compute_metrics(stats, ["ano", "rede"])


def build_municipal_scorecard(
    stats: DataFrame, targets: DataFrame, programme: Programme, guard: bool = False
) -> DataFrame:
    """Build the scorecard per year, municipality and network.

    Includes the metrics, state, targets, gap to target, risk flag and required annual growth.
    """
    df = compute_metrics(stats, MUNICIPAL_KEY, **{OFFICIAL_RATE: F.max(OFFICIAL_RATE)})
    df = _join_with_guard(
        df, stats.select("id_municipio", "sigla_uf").distinct(), ["id_municipio"], guard
    )
    renames = {
        target_column(year): f"meta_mun_alf_{year}" for year in programme.target_years
    }
    df = _join_with_guard(
        df,
        _select_measures(targets, MUNICIPAL_KEY, renames),
        MUNICIPAL_KEY,
        guard,
        lookup_all,
    )

    rate = F.col(RATE)
    years_left = (programme.horizon - F.col("ano")).cast("int")
    target = F.col(f"meta_mun_alf_{programme.target_year}")
    final_target = F.col(f"meta_mun_alf_{programme.horizon}")
    return df.withColumns(
        {
            f"gap_meta_{programme.target_year}": gap(rate, target),
            "flag_risco": risk_flag(rate, programme.risk_rate),
            "anos_restantes": years_left,
            "crescimento_anual_necessario": required_growth(
                rate, final_target, years_left
            ),
        }
    )


def compute_municipal_rates_by_state(stats: DataFrame) -> DataFrame:
    """List municipal rates by state, each over all the municipality's students in any state."""
    rates = compute_metrics(stats, MUNICIPAL_KEY)
    state_municipalities = filter_not_null(stats, "sigla_uf").select(
        "sigla_uf", *MUNICIPAL_KEY
    )
    return state_municipalities.join(rates, list(MUNICIPAL_KEY))


def compute_municipal_spread(stats: DataFrame) -> DataFrame:
    """Compute the max, min and range of municipal rates per year, state and network."""
    max_rate, min_rate = F.max(RATE), F.min(RATE)
    return (
        compute_municipal_rates_by_state(stats)
        .groupBy(*STATE_KEY)
        .agg(
            max_rate.alias("max_taxa_municipio"),
            min_rate.alias("min_taxa_municipio"),
            gap(max_rate, min_rate).alias("desigualdade_interna"),
        )
    )


def build_state_scorecard(
    stats: DataFrame,
    results: DataFrame,
    targets: DataFrame,
    programme: Programme,
    guard: bool = False,
) -> DataFrame:
    """Combine metrics, official results, targets and municipal spread per year, state and network.

    State targets apply to the public network as a whole, so it gets its own aggregate row. That
    row has a null spread, because no municipal rates exist under the public network label.
    """
    result_renames = {
        name: f"uf_{name}" for name in ("taxa_alfabetizacao", "media_portugues")
    }
    years = (programme.target_year, programme.horizon)
    target_renames = {target_column(year): f"meta_uf_alf_{year}" for year in years}

    df = compute_metrics(
        explode_network_pools(stats, {PUBLIC: programme.public_networks}), STATE_KEY
    )
    for lookup_df, renames in ((results, result_renames), (targets, target_renames)):
        df = _join_with_guard(
            df, _select_measures(lookup_df, STATE_KEY, renames), STATE_KEY, guard
        )
    target = F.col(f"meta_uf_alf_{programme.target_year}")
    df = df.withColumn(f"gap_meta_{programme.target_year}", gap(F.col(RATE), target))
    return lookup(df, compute_municipal_spread(stats), STATE_KEY)


def build_evolution(
    rates: DataFrame, targets: DataFrame, programme: Programme, guard: bool = False
) -> DataFrame:
    """Pivot `rates` by year per municipality and network, and compare both years to one target."""
    rate_by_year = {
        year: F.max(F.when(F.col("ano") == year, F.col(RATE)))
        for year in programme.years
    }
    df = rates.groupBy(*UNIT_KEY).agg(
        *[rate.alias(f"taxa_{year}") for year, rate in rate_by_year.items()]
    )

    target = f"meta_mun_alf_{programme.target_year}"
    current_targets = targets.filter(F.col("ano") == programme.target_edition)
    renames = {target_column(programme.target_year): target}
    df = _join_with_guard(
        df,
        _select_measures(current_targets, UNIT_KEY, renames),
        UNIT_KEY,
        guard,
        lookup_all,
    )

    change = gap(
        F.col(f"taxa_{programme.current_year}"), F.col(f"taxa_{programme.base_year}")
    )
    target_met_flags = {
        f"atingiu_meta_{year}": flag(F.col(f"taxa_{year}") >= F.col(target))
        for year in rate_by_year
    }
    return df.withColumns(
        {"variacao": change, **target_met_flags, "melhorou": flag(change > 0)}
    )


def _select_measures(
    df: DataFrame, keys: Sequence[str], renames: Mapping[str, str]
) -> DataFrame:
    return df.select(
        *keys, *[F.col(name).alias(alias) for name, alias in renames.items()]
    )


def _join_with_guard(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    guard: bool,
    join_fn: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    lookup_df = filter_not_null(lookup_df, *join_keys)
    if guard:
        require_no_fan_out(df, lookup_df, join_keys)
    return join_fn(df, lookup_df, join_keys)
