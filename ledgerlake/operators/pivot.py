"""Long-to-wide reshaping with an explicit, caller-supplied column list.

A pivot whose columns depend on the data needs an extra job to find them and
gives a schema that changes from run to run; both pivots here take the values
and their output names up front, so the plan is one hash aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_mean(df: DataFrame, index: Sequence[str], column: str, value: str,
               values: Mapping[str, str]) -> DataFrame:
    """Mean of ``value`` per index and pivot cell; repeated cells are averaged.

    ``values`` maps each pivot value to its output column name.  Cells without
    rows are NULL; an index whose rows have no listed value keeps a row of NULLs.
    """
    aggs = [F.avg(F.when(F.col(column) == v, F.col(value))).alias(name)
            for v, name in values.items()]
    return df.groupBy(*index).agg(*aggs)


def pivot_unique(df: DataFrame, index: Sequence[str], column: str, value: str,
                 values: Mapping[str, str]) -> DataFrame:
    """Wide table where each cell must hold exactly one value; a repeated cell fails the job."""
    aggs = []
    for v, name in values.items():
        hit = F.col(column) == v
        n = F.count(F.when(hit, F.lit(1)))
        aggs.append(F.when(n <= 1, F.max(F.when(hit, F.col(value))))
                    .otherwise(F.raise_error(F.lit(f"pivot cell {name} holds several values")))
                    .alias(name))
    return (df.filter(F.col(column).isin(*values.keys()))
            .groupBy(*index).agg(*aggs))
