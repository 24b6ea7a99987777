"""Top-k selection, globally and per group, without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-groups a group is cut into for the first selection pass.
DEFAULT_SPLITS = 64


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    pos_col: str = "pos", split_by: Column | None = None,
                    splits: int = DEFAULT_SPLITS) -> DataFrame:
    """Keep the first ``k`` rows of every group in ``order`` and number them ``pos`` 1..k.

    A group may be huge (one class, one user), so the rows are first spread over
    ``splits`` sub-groups by a hash of ``split_by`` (default: all columns), the top
    ``k`` of each sub-group is kept, and only those ``splits * k`` survivors per group
    meet in the final ranking.  ``order`` must be a total order for exact results.
    """
    group_cols = list(group_cols)
    salt = F.pmod(F.xxhash64(split_by if split_by is not None else F.struct(*df.columns)),
                  F.lit(splits))
    first = (df.withColumn("_split", salt)
             .withColumn("_r", F.row_number().over(Window.partitionBy(*group_cols, "_split").orderBy(*order)))
             .filter(F.col("_r") <= k).drop("_r", "_split"))
    return (first.withColumn(pos_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
            .filter(F.col(pos_col) <= k))


def top_k(df: DataFrame, order: Sequence[Column], k: int, pos_col: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered ``pos`` 1..k.

    ``orderBy().limit()`` plans as a distributed take-ordered: every partition keeps
    its own top ``k`` and only those reach the final merge.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)))
