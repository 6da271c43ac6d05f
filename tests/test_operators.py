"""Tests for DataFrame operators against brute-force results and under data skew."""

import io
import pickle
import random
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartilha.operators.components import connected_components
from cartilha.operators.duplicates import count_duplicates, duplicate_examples
from cartilha.operators.frames import differs_from, union_by_name
from cartilha.operators.joins import (
    FanOut,
    FanOutError,
    lookup,
    lookup_all,
    require_no_fan_out,
    skew_join,
)
from cartilha.operators.kmeans import kmeans
from cartilha.operators.neighbours import find_nearest_neighbours, assign_grid_cells
from cartilha.operators.ordered import (
    exact_percentiles,
    get_latest_rows,
    with_running_totals,
    get_top_n_per_group,
)
from cartilha.operators.slicing import RangeBoundaries
from cartilha.sources.scratch import materialize
from tests.support import assert_rows, physical_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Build skewed data with some null keys and half the rows in one group, mostly of one value."""
    rng = random.Random(0)
    rows = [(0, 5.0) for _ in range(2000)] + [
        (0, rng.uniform(0, 10)) for _ in range(1000)
    ]
    rows += [
        (rng.choice([None, rng.randrange(1, 300)]), round(rng.gauss(0, 3), 2))
        for _ in range(3000)
    ]
    rng.shuffle(rows)
    rows_with_amount = [(*row, rng.randrange(5)) for row in rows]
    return materialize(
        spark.createDataFrame(
            rows_with_amount, "key int, value double, amount int"
        ).repartition(8)
    )


def test_running_totals_match_window_function(skewed):
    window = Window.partitionBy("key")
    expected = skewed.select(
        "*", F.sum("amount").over(window.orderBy("value")), F.sum("amount").over(window)
    )
    assert_rows(
        with_running_totals(skewed, ["key"], ["value"], amount=F.col("amount")),
        expected.collect(),
    )


def test_running_totals_distribute_hot_key_and_value_across_partitions(
    skewed, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    totals = with_running_totals(skewed, ["key"], ["value"], rows=F.lit(1))
    partition_sizes = Counter(
        row.task for row in totals.withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 0.2 * partition_sizes.total()


def test_running_totals_support_many_shuffle_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "10000")
    df = spark.range(500_000).withColumn("key", F.col("id") % 2)
    totals = with_running_totals(df, ["key"], ["id"], rows=F.lit(1))
    assert (
        totals.where("rows_through = id DIV 2 + 1 AND rows_total = 250000").count()
        == 500_000
    )


def test_range_buckets_are_monotonic_and_balanced(spark):
    skewed_df = spark.range(20000).select(F.pow(0.999, "id").alias("at"))
    bounds = RangeBoundaries.sample(skewed_df, F.col("at"))
    bucket_ids = [
        row.slice
        for row in sorted(
            skewed_df.withColumn("slice", bounds.count_below(F.col("at"))).collect()
        )
    ]
    assert bucket_ids == sorted(bucket_ids)
    assert max(Counter(bucket_ids).values()) < 4000


def test_percentiles_match_numpy(skewed):
    groups = skewed.toPandas().fillna(-1).groupby("key")["value"]
    expected = [
        (int(key), len(values), *np.quantile(values, [0, 0.1, 0.5, 1]).tolist())
        for key, values in groups
    ]
    quantiles = {"low": 0.0, "decile": 0.1, "median": 0.5, "high": 1.0}
    assert_rows(
        exact_percentiles(skewed, ["key"], "value", quantiles).fillna(-1),
        expected,
        1e-12,
    )


def test_top_n_applies_group_limit_before_shuffle(skewed):
    top = get_top_n_per_group(skewed, ["key"], [F.desc("value")], 3, "place")
    assert "row_number(), 3, Partial" in physical_plan(top)
    hot_values = sorted(
        (row.value for row in skewed.where("key = 0").collect()), reverse=True
    )
    assert [
        row.value for row in top.where("key = 0").orderBy("place").collect()
    ] == hot_values[:3]


def test_latest_row_preserves_nulls(spark):
    df = spark.createDataFrame(
        [(1, "old", 1, 9), (1, "tied", 2, 1), (1, None, 2, 2)],
        "key int, note string, day int, receipt int",
    )
    assert_rows(
        get_latest_rows(df, ["key"], ["day", "receipt"], seen=F.count("*")),
        [(1, None, 2, 2, 3)],
    )


@pytest.fixture
def hot_nulls(spark, configure):
    """Disable broadcast joins and return a DataFrame in which 80% of the keys are null."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    key = F.when(F.col("id") % 5 == 0, F.col("id"))
    return spark.range(60000, numPartitions=8).withColumn("key", key)


def test_lookup_splits_hot_key_when_aggregated_table_is_too_large_to_broadcast(
    hot_nulls,
):
    joined = lookup(hot_nulls, hot_nulls.groupBy("key").count(), ["key"])
    assert "SortMergeJoin(skew=true)" in physical_plan(joined)
    assert joined.where("key IS NULL AND count = 48000").count() == 48000


def test_lookup_all_splits_hot_key_in_lookup_table(spark, hot_nulls):
    joined = lookup_all(
        spark.createDataFrame([(None,), (5,), (6,)], "key bigint"), hot_nulls, ["key"]
    )
    assert "SortMergeJoin(skew=true)" in physical_plan(joined)
    assert_rows(
        joined.groupBy("key").agg(F.count("id")), [(None, 48000), (5, 1), (6, 0)]
    )


def test_fan_out_check_fails_only_on_matched_duplicate_keys(spark):
    lookup_df = spark.createDataFrame(
        [(1,), (2,), (2,), (None,), (None,), (None,)], "key int"
    )
    assert require_no_fan_out(
        spark.createDataFrame([(1,), (3,)], "key int"), lookup_df, ["key"]
    ) == FanOut(2, 2, 2, 0)
    with pytest.raises(FanOutError) as exc_info:
        require_no_fan_out(
            spark.createDataFrame([(1,), (None,), (None,)], "key int"),
            lookup_df,
            ["key"],
        )
    assert exc_info.value.fan_out == FanOut(3, 7, 2, 1)


def test_duplicate_counts_exclude_first_occurrence_and_treat_nulls_as_equal(spark):
    rows = [(None, "a"), (None, "a"), (None, "b"), (2, None), (2, None), (1, "a")]
    df = spark.createDataFrame(rows, "key int, `odd.name` string")
    assert_rows(count_duplicates(df, ["key"]), [(6, 2, 3)])
    assert_rows(
        duplicate_examples(df, ["key"], 4), [(1, 2), (2, 2), (3, None), (4, None)]
    )


def test_union_aligns_columns_by_name_and_differs_from_is_null_safe(spark):
    unioned = union_by_name(
        [spark.sql("SELECT 1 AS a, 2 AS b"), spark.sql("SELECT 3 AS c, 4 AS b")]
    )
    assert_rows(unioned, [(1, 2, None), (None, 4, 3)])
    assert_rows(unioned.where(differs_from("a", 1)), [(None, 4, 3)])


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [(node + 1, node) for node in range(-50, 250)]
    star = [(5000, node) for node in range(1000, 1300)]
    edges = spark.createDataFrame(
        [*chain, *star, (900, 900), (901, 902), (902, 901)], "a bigint, b bigint"
    )
    expected = [(node, -50) for node in range(-50, 251)] + [(901, 901), (902, 901)]
    expected += [(node, 1000) for node in (*range(1000, 1300), 5000)]
    assert_rows(connected_components(edges), expected)


def make_skewed_points():
    """Build a Gaussian blob, a dense line, duplicates, a lattice with ties and a far outlier."""
    rng = np.random.default_rng(0)
    line = np.column_stack([np.ones(300), rng.normal(size=300) / 1000, np.zeros(300)])
    lattice = [(x, y, -2) for x in range(6) for y in range(6)]
    return np.vstack(
        [
            rng.normal(size=(500, 3)),
            line,
            np.full((300, 3), 0.5),
            lattice,
            [(90, -70, 3)],
        ]
    )


@pytest.mark.parametrize(
    "spots",
    [make_skewed_points(), np.eye(3), np.zeros((1, 3))],
    ids=["crowded", "three", "one"],
)
def test_nearest_neighbours_match_brute_force(spark, spots):
    expected = []
    for key, point in enumerate(spots):
        distances = np.sqrt(np.square(spots - point).sum(axis=1))
        peers = [
            int(peer) for peer in np.argsort(distances, kind="stable") if peer != key
        ][:5]
        expected += [
            (key, rank, peer, float(distances[peer]))
            for rank, peer in enumerate(peers, start=1)
        ]
    rows = [(key, *point) for key, point in enumerate(spots.tolist())]
    points = materialize(
        spark.createDataFrame(rows, "key bigint, x double, y double, z double")
    )
    assert_rows(
        find_nearest_neighbours(points, "key", ["x", "y", "z"], 5), expected, 1e-12
    )


def test_grid_assignment_splits_outlier_cell_and_prunes_out_of_range_peers(spark):
    peers = spark.range(1000).selectExpr(
        "id peer_id", "struct(id / 1000 AS x, 0d AS y) _peer"
    )
    query_points = spark.createDataFrame(
        [(100.0, 0.0, 120.0, 7), (0.5, 0.0, 0.0105, -6)] + [(-9.0, 0.0, 1.0, 0)] * 100,
        "x double, y double, _reach double, _level bigint",
    )
    peer_cells, query_cells = assign_grid_cells(peers, query_points, ["x", "y"])
    cell_sizes = peer_cells.groupBy("_cell").count()
    assert cell_sizes.agg(F.max("count")).first()[0] < 200
    assert_rows(cell_sizes.groupBy("_cell.level").sum("count"), [(7, 1000), (-6, 21)])
    assert_rows(
        peer_cells.join(query_cells, "_cell").groupBy("x").count(),
        [(100.0, 1000), (0.5, 21)],
    )


def test_kmeans_has_no_empty_clusters_when_most_points_are_identical(spark):
    rows = [(key, 0.0) for key in range(60)] + [(60, 1.0), (61, 5.0), (62, 6.0)]
    points = materialize(spark.createDataFrame(rows, "key int, x double"))
    clusterings = kmeans(points, ["x"], ["x", "key"], [2, 4])
    assert sorted(clusterings[2].sizes) == [2, 61]
    assert_rows(
        points.select("x", clusterings[4].label(["x"])).distinct(),
        [(0.0, 1), (1.0, 2), (5.0, 3), (6.0, 4)],
    )


def test_kmeans_does_not_require_package_on_executors(spark, monkeypatch):
    class RestrictedUnpickler(pickle.Unpickler):
        def find_class(self, module, name):
            assert not module.startswith("cartilha")
            return super().find_class(module, name)

    points = spark.range(4).selectExpr("id", "double(id) AS x")
    original_map_in_arrow = type(points).mapInArrow

    def restricted_map_in_arrow(df, func, schema):
        unpickled_func = RestrictedUnpickler(io.BytesIO(cloudpickle.dumps(func))).load()
        return original_map_in_arrow(df, unpickled_func, schema)

    monkeypatch.setattr(type(points), "mapInArrow", restricted_map_in_arrow)
    assert kmeans(points, ["x"], ["id"], [2])[2].sizes == [2, 2]


def test_skew_join_does_not_broadcast_inputs_with_underestimated_size(spark):
    df = materialize(spark.range(200).selectExpr("id % 20 AS key", "id"))
    exploded = df.select("key", F.expr("explode(sequence(1, 16))").alias("copy"))
    counts = skew_join(exploded, df, ["key"], rows_per_tile=50).groupBy("key").count()
    assert_rows(counts, [(key, 160 * 10) for key in range(20)])
    assert "Broadcast" not in physical_plan(counts)
