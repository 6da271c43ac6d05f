"""Approximate distinct counts in bounded memory, using HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8 percent.
_REGISTER_BITS = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate the distinct non-null values into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(value, _REGISTER_BITS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate a sketch's distinct count, independent of input order and duplicates.

    A sketch switches estimators on its first merge, which would change the count even with no new
    values. Merging it with itself ensures the post-merge estimator is always used.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
