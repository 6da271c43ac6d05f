"""Range partitioning into slices of roughly equal size, regardless of the value distribution."""

import json
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.literals import literal
from cartilha.session import get_shuffle_partitions

SAMPLES_PER_SLICE = 20
_SLICES_PER_PARTITION = 2
_MAX_SLICES = 20_000


@dataclass(frozen=True)
class RangeBoundaries:
    """Sorted boundaries between slices.

    Unlike the boundaries of `repartitionByRange`, these are literals in the query plan, so every
    branch of a query and every retried task assigns a row to the same slice.
    """

    values: list
    array: Column

    @classmethod
    def sample(cls, df: DataFrame, sort_key: Column) -> Self:
        """Choose boundaries from a sample whose size is independent of the size of `df`.

        Every slice, including the first and last, has at least `SAMPLES_PER_SLICE` sampled rows.
        """
        num_partitions = get_shuffle_partitions(df.sparkSession)
        sample_size = (
            min(num_partitions * _SLICES_PER_PARTITION, _MAX_SLICES) * SAMPLES_PER_SLICE
        )
        sample = df.select(sort_key.alias("at")).sample(
            sample_size / max(df.count(), sample_size), seed=0
        )
        boundaries = F.filter(
            F.sort_array(F.collect_list("at")),
            lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0,
        )
        values = json.loads(sample.agg(F.to_json(boundaries)).first()[0])[:-1]
        return cls(
            values,
            literal(values, f"array<{sample.schema['at'].dataType.simpleString()}>"),
        )

    def count_below(self, sort_key: Column) -> Column:
        """Count the boundaries below `sort_key` using binary search. Return null for a null key.

        The search must remain a loop. Unrolling it into projections would enable code generation,
        but optimizer rules inline each step into the next, so the plan would grow exponentially.
        """
        strides = [2**power for power in reversed(range(len(self.values).bit_length()))]

        def advance(acc: Column, stride: Column) -> Column:
            return F.when(self.at(acc + stride - 1) < sort_key, acc + stride).otherwise(
                acc
            )

        boundary_count = F.aggregate(literal(strides, "array<int>"), F.lit(0), advance)
        return F.when(sort_key.isNotNull(), boundary_count)

    def at(self, index: Column) -> Column:
        """Return the boundary at the zero-based `index`, or null if it is out of range."""
        return F.get(self.array, index)
