"""Reconcile official municipal results with student records and with the republished results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.indicators import gap
from cartilha.functions.text import named
from cartilha.operators.frames import filter_not_null, union_with_label
from cartilha.operators.joins import lookup
from cartilha.operators.tallies import (
    roll_up_stats,
    published_rate,
    aggregate_student_stats,
    explode_network_pools,
)
from cartilha.plans.inputs import Source, read_clean_rows, read_public_students
from cartilha.plans.silver import MUNICIPAL_KEY
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.schemas import MUNICIPAL_RESULTS, PUBLIC
from cartilha.sources.extracts import read_extract


def official_reconciliation(
    spark: SparkSession,
    source: Source,
    tolerance: float = 5.0,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Compare official and recomputed municipal rates, flagging gaps above `tolerance` points."""
    stats_df = aggregate_student_stats(
        filter_not_null(read_public_students(spark, source, programme), "id_municipio"),
        *MUNICIPAL_KEY,
    )
    pooled_df = roll_up_stats(
        explode_network_pools(stats_df, {PUBLIC: programme.public_networks}),
        *MUNICIPAL_KEY,
    )
    computed_df = pooled_df.select(
        *MUNICIPAL_KEY, "students", published_rate().alias("computed_rate")
    )
    results_df = filter_not_null(
        read_clean_rows(spark, source, MUNICIPAL_RESULTS, programme.years),
        "taxa_alfabetizacao",
    )
    official_df = results_df.select(
        *MUNICIPAL_KEY, F.col("taxa_alfabetizacao").alias("official_rate")
    )
    difference = gap(F.col("computed_rate"), F.col("official_rate"))
    return lookup(
        official_df.distinct(), computed_df, MUNICIPAL_KEY, "inner"
    ).withColumns({"difference": difference, "suspect": F.abs(difference) > tolerance})


def compare_publications(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the (municipality, network) keys whose row sets differ between two publications."""
    combined_df = union_with_label({"old": old_df, "new": new_df}, "_side")
    distinct_df = combined_df.groupBy(
        *map(named, combined_df.drop("_side").columns)
    ).agg(
        *[
            F.bool_or(F.col("_side") == side).alias(f"_in_{side}")
            for side in ("old", "new")
        ]
    )
    in_old = F.col("_in_old")
    in_new = F.col("_in_new")
    rate = F.col("taxa_alfabetizacao")
    status = (
        F.when(~F.bool_or(in_old), "added")
        .when(~F.bool_or(in_new), "removed")
        .when(F.bool_or(in_old != in_new), "changed")
    )
    diff_df = distinct_df.groupBy("id_municipio", "rede").agg(
        status.alias("status"),
        F.count_if(in_old).alias("old_rows"),
        F.count_if(in_new).alias("new_rows"),
        F.max(F.when(in_old, rate)).alias("old_rate"),
        F.max(F.when(in_new, rate)).alias("new_rate"),
    )
    return filter_not_null(diff_df, "status")


def delivery_diff(
    spark: SparkSession, folder: str, programme: Programme = DEFAULT_PROGRAMME
) -> DataFrame:
    """Compare the original and republished municipal results for the current year."""
    old_df, new_df = (
        read_extract(spark, folder, name).filter(F.col("ano") == programme.current_year)
        for name in ("municipio", "municipio_reenvio")
    )
    return compare_publications(old_df, new_df)
