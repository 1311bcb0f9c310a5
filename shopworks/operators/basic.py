"""Small general-purpose operators: filtering, sorting, stacking, conditional update,
and running a user's Python function over a column."""


from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows satisfying ``predicate`` (a Column or a SQL condition); pushed to the scan when possible."""
    return df.filter(predicate)


def sorted_rows(df: DataFrame, by: Sequence[Column | str], n: int | None = None) -> DataFrame:
    """Rows sorted by ``by`` (NULLs last for ascending names); the first ``n`` when given.

    With ``n`` Spark plans a top-k (``TakeOrderedAndProject``) instead of a
    full sort.
    """
    keys = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in by]
    out = df.orderBy(*keys)
    return out.limit(n) if n is not None else out


def union_relations(dfs: Sequence[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Stack tables by column name; duplicates stay (UNION ALL)."""
    if not dfs:
        raise ValueError("nothing to stack")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=allow_missing)
    return out


def update_where(df: DataFrame, predicate: Column | str, values: Mapping[str, object]) -> DataFrame:
    """Set ``values`` (literals or Columns) on the rows matching ``predicate``; others unchanged."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.withColumns({
        name: F.when(cond, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(name))
        for name, v in values.items()})


def map_column(df: DataFrame, column: str, fn: Callable, return_type: T.DataType | str,
               out: str | None = None) -> DataFrame:
    """Apply a user's element-wise Python function to a column on the executors.

    The function receives single values; it is run over Arrow batches as a
    vectorised pandas UDF (``Series.map``), which is the slow path compared
    with built-in functions and meant for logic they cannot express. (This
    module keeps evaluated annotations because the UDF's type hints declare
    its kind.)
    """
    import pandas as pd

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else fn(v))

    return df.withColumn(out or column, apply(F.col(column)))
