"""DataFrame helpers for shaping query plans."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def select_once(df: DataFrame, *expressions: str) -> DataFrame:
    """Like ``selectExpr``, but evaluate each expensive expression exactly once per row.

    Predicate pushdown inlines a column's definition into any filter on it, so a message would be
    parsed again for every condition. A generator acts as an optimization barrier. It also starts
    a new codegen method, which keeps the generated methods small enough to compile.
    """
    return df.selectExpr(f"inline(array(struct({', '.join(expressions)})))")


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a batch input with few partitions across all cores, before costly per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() * 2 > num_cores:
        return df
    return df.repartition(num_cores)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, as a balanced tree to keep plan analysis fast."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:]))


def unnest(
    df: DataFrame, id_cols: Iterable[str], projections: Iterable[str]
) -> DataFrame:
    """Explode each row into one row per projection, a comma-separated list of named expressions."""
    structs = ", ".join(f"struct({projection})" for projection in projections)
    return df.selectExpr(*id_cols, f"inline(array({structs}))")
