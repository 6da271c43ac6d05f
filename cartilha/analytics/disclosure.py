"""Statistical disclosure control: suppress published results for very small groups of students."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.analytics.dashboards import indicator_rollup, get_network_subtotals
from cartilha.errors import DisclosureError
from cartilha.functions.indicators import risk_flag
from cartilha.functions.numeric import round2, sum_or_zero
from cartilha.operators.frames import union_by_name, union_with_label
from cartilha.operators.joins import lookup
from cartilha.operators.tallies import explode_network_pools
from cartilha.plans.inputs import RATED_NETWORKS, Source
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.sources.lake import Lake
from cartilha.sources.scratch import Scratch

PUBLISHABLE_TABLE = "gold/indicadores_publicaveis"

_CELL_KEY = ("ano", "rede", "sigla_uf", "id_municipio")


def small_cell_suppression(
    spark: SparkSession,
    source: Source,
    lake_root: str | None = None,
    fewest_students: int = 10,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Write and return the rollup, suppressing metrics for groups smaller than `fewest_students`.

    A cell's `status` is `shown`, `small` (primary suppression) or `complement` (complementary
    suppression, which prevents deriving small cells from a total). Nothing is written unless
    `require_no_disclosure` passes.
    """
    subtotals = get_network_subtotals(programme)
    metrics = {
        "rate": F.col("rate"),
        "mean_score": F.col("mean_score"),
        "flag_risco": risk_flag(round2(F.col("rate")), programme.risk_rate),
    }
    masked_metrics = [
        F.when(F.col("status") == "shown", expr).alias(name)
        for name, expr in metrics.items()
    ]
    with Scratch(spark) as scratch:
        cells = scratch.keep(indicator_rollup(spark, source, programme))
        cells = scratch.keep(with_suppression_status(cells, subtotals, fewest_students))
        require_no_disclosure(cells, subtotals, fewest_students)
        publishable = cells.select(
            "nivel",
            "ano",
            "sigla_uf",
            "id_municipio",
            "rede",
            "students",
            "status",
            *masked_metrics,
        )
        return Lake.at(spark, lake_root).replace_years(
            PUBLISHABLE_TABLE, publishable, programme.years
        )


def with_suppression_status(
    cells: DataFrame, subtotals: Mapping[str, Sequence[str]], min_students: int
) -> DataFrame:
    """Add a suppression `status` column to the cells of a materialized rollup.

    If a network's small cells under a state or the country sum to fewer than `min_students`, the
    smallest remaining sibling is also suppressed. A state suppressed this way could be derived by
    summing its municipalities, so its smallest municipality is suppressed too, unless one is
    already small. Ties are broken by lowest code. A subtotal is suppressed wherever any of its
    networks is.
    """
    is_small = F.col("students") < min_students
    sort_key = F.struct("students", "sigla_uf", "id_municipio")
    network_cells = cells.filter(F.col("rede").isin(*RATED_NETWORKS))
    sibling_groups = (
        network_cells.filter("nivel != 'brasil'")
        .groupBy("ano", "rede", _parent_state())
        .agg(
            sum_or_zero(F.when(is_small, F.col("students"))).alias("in_small_cells"),
            F.min(F.when(~is_small, sort_key)).alias("smallest"),
        )
    )

    def select_smallest_cells(groups: DataFrame) -> DataFrame:
        return groups.filter("smallest IS NOT NULL").select("ano", "rede", "smallest.*")

    complements = select_smallest_cells(
        sibling_groups.filter(F.col("in_small_cells").between(1, min_students - 1))
    )
    complement_states = complements.filter("id_municipio IS NULL").select(
        "ano", "rede", "sigla_uf"
    )
    derivable_states = lookup(
        sibling_groups.filter("in_small_cells = 0"),
        complement_states,
        _CELL_KEY[:3],
        "semi",
    )
    suppressed = union_by_name(
        [
            network_cells.filter(is_small),
            complements,
            select_smallest_cells(derivable_states),
        ]
    ).select(*_CELL_KEY)
    suppressed = (
        explode_network_pools(suppressed, subtotals)
        .distinct()
        .withColumn("status", F.lit("complement"))
    )
    status = F.when(is_small, "small").otherwise(F.coalesce("status", F.lit("shown")))
    return lookup(cells, suppressed, _CELL_KEY).withColumn("status", status)


def require_no_disclosure(
    cells: DataFrame, subtotals: Mapping[str, Sequence[str]], min_students: int
) -> None:
    """Raise `DisclosureError` if a small group can be isolated by differencing.

    Checks each published total minus its published child areas, and minus its published networks.
    """
    suppressed = cells.filter("status != 'shown'")
    area_cells = suppressed.filter("nivel != 'brasil'").select(
        "ano", "rede", _parent_state(), "students"
    )
    network_cells = explode_network_pools(
        suppressed.filter(F.col("rede").isin(*RATED_NETWORKS)), subtotals
    )
    parts = union_with_label({"places": area_cells, "networks": network_cells}, "parts")
    remainders = parts.groupBy("parts", *_CELL_KEY).agg(
        F.sum("students").alias("remainder")
    )
    published_totals = cells.filter("status = 'shown'").select(*_CELL_KEY)
    if violation := lookup(
        remainders.filter(F.col("remainder") < min_students),
        published_totals,
        _CELL_KEY,
        "semi",
    ).first():
        raise DisclosureError(
            f"subtraction would isolate a small group: {violation.asDict()}"
        )


def _parent_state() -> Column:
    """Return the parent cell's state, or null if the parent is the national total."""
    return F.when(F.isnotnull("id_municipio"), F.col("sigla_uf")).alias("sigla_uf")
