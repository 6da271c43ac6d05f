"""Connected components from candidate buckets, without enumerating all pairs in a bucket.

The first pass compares each member only with its bucket's hub (the minimum node). This is linear
and links most true duplicates. Only unmatched members, those outside their bucket's largest
component, can add further edges, so the second pass compares just those with the rest. The result
is identical to an all-pairs comparison within each bucket.

Comparisons are partitioned into tiles of bounded weight to spread large buckets across tasks.
A tile DataFrame has one row per `tile` and `node`, with the node's current `component`. Each
`is_row` node must be compared with each `is_column` node in a different component. A pair of
unmatched nodes (flagged `stray`) appears in both orders, so one comparison can be skipped.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.operators.components import connected_components
from cartilha.operators.joins import lookup


def find_shared_buckets(members: DataFrame) -> DataFrame:
    """Return the `bucket`, `node` and `weight` rows of multi-node buckets, with their `hub`."""
    node_ranges = members.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    return lookup(
        members, node_ranges.filter("hub != last").drop("last"), ["bucket"], "inner"
    )


def find_verified_components(
    candidates: DataFrame, verify: Callable[[DataFrame], DataFrame], tile_weight: int
) -> DataFrame:
    """Return the `component` of every `node` that has a verified edge.

    `candidates` is the materialised output of `find_shared_buckets`. `verify` maps tiles to edges
    between components. Each side of a tile has a total weight of about `tile_weight`.
    """
    first_pass = connected_components(verify(_build_hub_tiles(candidates, tile_weight)))
    second_pass = connected_components(
        verify(_build_unmatched_tiles(candidates, first_pass, tile_weight))
    )
    merged = lookup(first_pass, second_pass.toDF("component", "joined"), ["component"])
    merged = merged.select("node", F.coalesce("joined", "component").alias("component"))
    return merged.unionByName(second_pass.join(first_pass, "node", "left_anti"))


def _blocks(weight: Column, tile_weight: int) -> Column:
    return F.ceil(weight / tile_weight)


def _block_of_node(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_col))


def _tile_key(group_col: str, tile_index: Column) -> Column:
    return F.struct(F.col(group_col).alias("group"), tile_index.alias("number")).alias(
        "tile"
    )


def _build_hub_tiles(candidates: DataFrame, tile_weight: int) -> DataFrame:
    def build_tile_side(df: DataFrame, node_col: str, tile_index: Column) -> DataFrame:
        return df.select(
            _tile_key("hub", tile_index),
            F.col(node_col).alias("node"),
            F.col(node_col).alias("component"),
            F.lit(node_col == "hub").alias("is_row"),
            F.lit(node_col != "hub").alias("is_column"),
            F.lit(False).alias("stray"),
        )

    hub_pairs = (
        candidates.filter("node != hub").select("hub", "node", "weight").distinct()
    )
    hubs = hub_pairs.groupBy("hub").agg(
        _blocks(F.sum("weight"), tile_weight).alias("blocks")
    )
    replicated_hubs = hubs.select(
        "hub", F.expr("explode(sequence(0, blocks - 1))").alias("number")
    )
    column_side = build_tile_side(
        lookup(hub_pairs, hubs, ["hub"]), "node", _block_of_node("blocks")
    )
    return build_tile_side(replicated_hubs, "hub", F.col("number")).unionByName(
        column_side
    )


def _build_unmatched_tiles(
    candidates: DataFrame, components: DataFrame, tile_weight: int
) -> DataFrame:
    members = lookup(candidates.filter("node != hub"), components, ["node"])
    members = members.withColumn("component", F.coalesce("component", "node"))
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    grids = component_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        _blocks(F.sum("weight") - F.max("weight"), tile_weight).alias("height"),
        _blocks(F.sum("weight"), tile_weight).alias("width"),
    )
    grid_positions = lookup(
        members, grids.filter("height > 0"), ["bucket"], "inner"
    ).withColumns(
        {
            "stray": F.col("component") != F.col("largest"),
            "row": _block_of_node("height"),
            "column": _block_of_node("width"),
        }
    )
    column_tiles = "sequence(column, height * width - 1, width)"
    row_tiles = "sequence(row * width, (row + 1) * width - 1)"
    tile_indices = F.expr(
        f"explode(if(stray, array_union({column_tiles}, {row_tiles}), {column_tiles}))"
    )
    return grid_positions.withColumn("number", tile_indices).select(
        _tile_key("bucket", F.col("number")),
        "node",
        "component",
        F.expr("stray AND number DIV width = row").alias("is_row"),
        F.expr("number % width = column").alias("is_column"),
        "stray",
    )
