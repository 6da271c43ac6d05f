"""Vulnerability clustering and nearest-neighbour search for municipalities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.indicators import risk_flag
from cartilha.models.fitting import standardize
from cartilha.operators.frames import filter_not_null
from cartilha.operators.kmeans import kmeans
from cartilha.operators.neighbours import find_nearest_neighbours
from cartilha.operators.tallies import exact_rate, mean_score, aggregate_student_stats
from cartilha.plans import inputs
from cartilha.plans.inputs import Source
from cartilha.programme import DEFAULT_PROGRAMME, Programme
from cartilha.schemas import target_column

_FEATURES = ("rate", "gap", "risk", "growth")
_START_ORDER = ("rate", "id_municipio")


def vulnerability_features(
    spark: SparkSession, source: Source, programme: Programme
) -> DataFrame:
    """Compute unrounded rate, gap, risk flag and required growth per municipal network with targets."""
    target_col = target_column(programme.target_year)
    horizon_col = target_column(programme.horizon)
    targets = filter_not_null(
        inputs.read_municipal_targets(spark, source, programme), target_col, horizon_col
    )
    municipalities = aggregate_student_stats(
        inputs.read_municipal_students(spark, source, programme), "id_municipio"
    )
    rate = exact_rate()
    return municipalities.join(targets, "id_municipio").select(
        "id_municipio",
        rate.alias("rate"),
        (rate - F.col(target_col)).alias("gap"),
        risk_flag(rate, programme.risk_rate).cast("int").alias("risk"),
        (
            (F.col(horizon_col) - rate) / (programme.horizon - programme.current_year)
        ).alias("growth"),
    )


def vulnerability_clusters(
    spark: SparkSession,
    source: Source,
    levels: int = 4,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Group municipalities into `levels` vulnerability clusters; 1 has the lowest mean rate."""
    scaled, feature_cols = standardize(
        vulnerability_features(spark, source, programme), _FEATURES
    )
    levels = scaled.select(*feature_cols).distinct().limit(levels).count()
    cluster = (
        kmeans(scaled, feature_cols, _START_ORDER, [levels])[levels].label(feature_cols)
        if levels
        else F.lit(1)
    )
    return scaled.select("id_municipio", *_FEATURES, cluster.alias("cluster"))


def vulnerability_cluster_count(
    spark: SparkSession,
    source: Source,
    most: int = 8,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Run k-means for k from 2 to `most` and flag the k with the highest variance ratio."""
    scaled, feature_cols = standardize(
        vulnerability_features(spark, source, programme), _FEATURES
    )
    distinct_count = scaled.select(*feature_cols).distinct().limit(most + 1).count()
    models = kmeans(scaled, feature_cols, _START_ORDER, range(2, distinct_count))
    best_k = max(models, key=lambda k: models[k].variance_ratio(), default=None)
    candidates = [
        F.struct(
            F.lit(k),
            model.label(feature_cols),
            F.lit(model.variance_ratio()),
            F.lit(k == best_k),
        )
        for k, model in models.items()
    ]
    assignments = F.array(*candidates).cast(
        "array<struct<k:int, cluster:int, score:double, chosen:boolean>>"
    )
    return scaled.select("id_municipio", F.inline(assignments)).select(
        "k", "id_municipio", "cluster", "score", "chosen"
    )


def peer_municipalities(
    spark: SparkSession,
    source: Source,
    peers: int = 5,
    programme: Programme = DEFAULT_PROGRAMME,
) -> DataFrame:
    """Find each municipality's `peers` nearest neighbours by base-year rate, mean score and size."""
    students = filter_not_null(
        inputs.read_scored_students(spark, source, programme, programme.base_year),
        "id_municipio",
    )
    features = {
        "rate": exact_rate(),
        "score": mean_score(),
        "log_students": F.log("students"),
    }
    municipalities = (
        aggregate_student_stats(students, "id_municipio")
        .withColumns(features)
        .select("id_municipio", *features)
    )
    scaled, feature_cols = standardize(municipalities, list(features))
    return find_nearest_neighbours(scaled, "id_municipio", feature_cols, peers)
