"""Row-level cleaning and union helpers. None of these trigger a shuffle."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.text import quoted


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*[name.lower() for name in df.columns])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    columns = {quoted(name): dtype in ("double", "float") for name, dtype in df.dtypes}
    return df.selectExpr(
        *[
            f"if(isnan({name}), NULL, {name}) AS {name}" if is_float else name
            for name, is_float in columns.items()
        ]
    )


def differs_from(column: str, value: object) -> Column:
    """Return a null-safe `!=` condition, so that filtering out a value does not also drop nulls."""
    return ~F.col(column).eqNullSafe(value)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in `columns`. Unlike `dropna`, this is pushed down to Parquet."""
    return df.filter(reduce(and_, [F.col(column).isNotNull() for column in columns]))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
