"""Exact k-nearest-neighbour search for low-dimensional data, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.functions.literals import literal
from cartilha.functions.numeric import sum_columns, square
from cartilha.operators.joins import lookup
from cartilha.operators.ordered import get_top_n_per_group
from cartilha.operators.slicing import SAMPLES_PER_SLICE, RangeBoundaries
from cartilha.session import get_shuffle_partitions
from cartilha.sources.scratch import materialize

# Cells are at least 2^-30 wide. Search radii are padded so rounding error cannot exclude a cell.
_MIN_RADIUS = 2.0**-30
_PADDING = 1 + 1e-6
_MAX_CELLS_PER_AXIS = 3
_GRIDS_SCHEMA = "array<struct<level: bigint, strips: bigint, low: array<double>, high: array<double>>>"


def find_nearest_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], count: int
) -> DataFrame:
    """Return each point's `count` nearest neighbours as `peer_rank`, `peer_id` and `distance`.

    `points` should be materialized, with standardised coordinates on two to five `axes`.
    Self-matches are excluded, and ties are broken by ascending `key`.

    1. Among points with identical coordinates, keep only the lowest few keys as candidates, since
       the rest can never be neighbours. Each distinct location becomes one query point.
    2. Use each query point's neighbours along a Z-order curve to find a search radius that is
       guaranteed to contain enough candidates.
    3. Search the cells that overlap this radius, on the grid whose cell width is about equal to
       the radius. Dense regions use finer grids, so each cell has few query points.
    """
    num_candidates = count + 1
    if num_candidates > SAMPLES_PER_SLICE:
        raise ValueError(f"count must be below {SAMPLES_PER_SLICE}")
    candidates = materialize(
        get_top_n_per_group(
            points.select(key, *axes), axes, [key], num_candidates, "_copy"
        )
    )
    query_points = materialize(
        _compute_search_radii(candidates, key, axes, num_candidates)
    )

    peers = candidates.select(
        F.col(key).alias("peer_id"), F.struct(*axes).alias("_peer")
    )
    peers, query_points = assign_grid_cells(peers, query_points, axes)

    # Force a sort-merge join: Spark underestimates the exploded inputs and might broadcast one.
    pairs = peers.join(query_points.hint("merge"), "_cell")
    pairs_in_radius = pairs.withColumn(
        "distance", _euclidean_distance(F.col("_peer"), axes)
    ).filter("distance <= _reach")
    order_by = ["distance", "peer_id"]
    nearest = get_top_n_per_group(
        pairs_in_radius.select(*axes, *order_by),
        axes,
        order_by,
        num_candidates,
        "_rank",
    )
    neighbours = lookup(points, nearest, axes, "inner").filter(
        F.col(key) != F.col("peer_id")
    )
    ranked = get_top_n_per_group(neighbours, [key], order_by, count, "peer_rank")
    return ranked.select(key, "peer_rank", "peer_id", "distance")


def assign_grid_cells(
    peers: DataFrame, query_points: DataFrame, axes: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Replicate both sides to each `_cell` where they may match. A pair shares at most one cell.

    A peer is assigned only to grids whose bounding box contains it. A grid with few query points,
    such as an outlier's coarse grid, may have nearly all peers in one cell. Its cells are salted:
    peers are distributed across salt buckets, and query points are replicated to every bucket.
    """
    grids = _build_grid_specs(query_points, axes)

    def build_cell_key(
        level: Column, salt: Column, cell_indices: Sequence[Column]
    ) -> Column:
        return F.struct(
            level.alias("level"),
            salt.alias("strip"),
            F.array(*cell_indices).alias("steps"),
        )

    grid, peer = F.col("_grid"), F.col("_peer")
    peers = peers.withColumn("_grid", F.explode(grids))
    for i, axis in enumerate(axes):
        peers = peers.filter(peer[axis].between(grid["low"][i], grid["high"][i]))
    cell_indices = [F.floor(peer[axis] / F.pow(2.0, grid["level"])) for axis in axes]
    salt = F.pmod(F.xxhash64("peer_id"), grid["strips"])
    peers = peers.withColumn(
        "_cell", build_cell_key(grid["level"], salt, cell_indices)
    ).drop("_grid")

    level, radius = F.col("_level"), F.col("_reach")
    num_buckets = F.filter(grids, lambda spec: spec["level"] == level)[0]["strips"]
    replicated = query_points.withColumn(
        "_strip", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    for axis in axes:
        bounds = [
            F.floor((F.col(axis) + sign * radius) / F.pow(2.0, level))
            for sign in (-1, 1)
        ]
        replicated = replicated.withColumn(
            f"_step_{axis}", F.explode(F.sequence(*bounds))
        )
    query_cell = build_cell_key(
        level, F.col("_strip"), [F.col(f"_step_{axis}") for axis in axes]
    )
    return peers, replicated.select(*query_points.columns, query_cell.alias("_cell"))


def _build_grid_specs(query_points: DataFrame, axes: Sequence[str]) -> Column:
    """Return the bounding box and number of salt buckets for each grid level.

    Levels are base-2 exponents, so there are few to collect. Bucket counts are capped so that
    salting never replicates a grid's query points beyond the total number across all grids.
    """
    radius = F.col("_reach")
    low = F.array(*[F.min(F.col(axis) - radius) for axis in axes]).alias("low")
    high = F.array(*[F.max(F.col(axis) + radius) for axis in axes]).alias("high")
    regions = (
        query_points.groupBy("_level")
        .agg(F.count("*").alias("searchers"), low, high)
        .collect()
    )
    replication_budget = sum(
        region.searchers for region in regions
    ) // _MAX_CELLS_PER_AXIS ** len(axes)
    num_partitions = get_shuffle_partitions(query_points.sparkSession)
    grids = [
        {
            "level": level,
            "strips": min(max(replication_budget // num_queries, 1), num_partitions),
            "low": low,
            "high": high,
        }
        for level, num_queries, low, high in regions
    ]
    return literal(grids, _GRIDS_SCHEMA)


def _euclidean_distance(other: Column, axes: Sequence[str]) -> Column:
    return F.sqrt(sum_columns(square(F.col(axis) - other[axis]) for axis in axes))


def _z_order(axes: Sequence[str]) -> Column:
    """Interleave the bits of all axes, spacing them by parsing binary digits in a higher base."""
    bits, base = 60 // len(axes), 2 ** len(axes)
    quantised = [F.floor((F.atan(axis) / 4 + 0.5) * 2**bits) for axis in axes]
    spread_bits = [F.conv(F.bin(coord), base, 10).cast("bigint") for coord in quantised]
    return sum_columns(
        F.shiftleft(digits, shift) for shift, digits in enumerate(spread_bits)
    )


def _compute_search_radii(
    candidates: DataFrame, key: str, axes: Sequence[str], num_candidates: int
) -> DataFrame:
    """Compute the search radius (`_reach`) and grid `_level` for each distinct location.

    The radius covers at least `num_candidates` candidates, or all of them if there are fewer.
    """
    df = candidates.withColumn("_position", F.struct(_z_order(axes).alias("z"), key))
    boundaries = RangeBoundaries.sample(df, F.col("_position"))
    window = (
        Window.partitionBy("_slice")
        .orderBy("_position")
        .rowsBetween(-2 * num_candidates, 2 * num_candidates)
    )
    df = df.withColumn("_slice", boundaries.count_below(F.col("_position")))
    df = df.withColumn("_nearby", F.collect_list(F.struct(*axes)).over(window))
    distances = F.sort_array(
        F.transform("_nearby", lambda other: _euclidean_distance(other, axes))
    )
    radius = F.greatest(
        F.array_max(F.slice(distances, 1, num_candidates)) * _PADDING,
        F.lit(_MIN_RADIUS),
    )
    query_points = df.filter("_copy = 1").select(*axes, radius.alias("_reach"))
    return query_points.withColumn("_level", F.ceil(F.log2("_reach")))
