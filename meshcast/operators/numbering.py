"""Dense, gap-free numbering of rows in a total order, without a single-task sort.

Ids that follow first arrival (dates, points, files) must be 1, 2, 3, ...
in a given order.  A global ``row_number()`` would pull every row into one
task, so large inputs are range-partitioned on the order instead: each
partition numbers its rows locally and adds the row count of all partitions
before it.  The tagged rows are written first so that positions never change
when a lost partition is recomputed.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshcast.session import stored


def _cols(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def dense_number(df: DataFrame, order: list, id_col: str, start: int | Column = 1,
                 partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order``, which must be a total order.

    ``start`` may be an int or a column of ``df`` (e.g. an offset per row).
    """
    order_cols = _cols(order)
    base = F.lit(start) if isinstance(start, int) else start
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols)
    part = F.spark_partition_id().cast("long")
    tagged = stored(ranged.select("*", part.alias("_part"),
                                  (F.monotonically_increasing_id() - F.shiftleft(part, 33)).alias("_pos")), "numbered")
    # One number per partition; as a literal, later uses of the ids need no join.
    counts = {r["_part"]: r["count"] for r in tagged.groupBy("_part").count().collect()}
    before = list(itertools.accumulate((counts.get(i, 0) for i in range(n_parts)), initial=0))
    return tagged.select(*[F.col(c) for c in df.columns],
                         (base + F.get(F.lit(before), F.col("_part").cast("int")) + F.col("_pos")).cast("long").alias(id_col))


def rank_within(df: DataFrame, groups: list[str], order: list, id_col: str) -> DataFrame:
    """Rank rows 1, 2, ... inside each group by ``order`` (a total order within groups).

    Skew-safe: the global dense numbering balances rows by range whatever the
    group sizes, and the group's smallest number comes from a partial
    aggregate, so one hot group never lands whole in one task.
    """
    numbered = dense_number(df, [*groups, *order], "_g")
    first = numbered.groupBy(*groups).agg(F.min("_g").alias("_g0"))
    first = first.select(*[F.col(g).alias(f"_k{i}") for i, g in enumerate(groups)], "_g0")
    cond = [numbered[g].eqNullSafe(first[f"_k{i}"]) for i, g in enumerate(groups)]
    out = numbered.join(first, cond)
    return out.select(*[numbered[c] for c in df.columns], (F.col("_g") - F.col("_g0") + 1).alias(id_col))


def dense_numbers(df: DataFrame, orders: dict, start: int = 0) -> DataFrame:
    """Several dense numberings of the same rows, one per ``{id_col: order}``, each a total order."""
    for name, order in orders.items():
        df = dense_number(df, order, name, start=start)
    return df
