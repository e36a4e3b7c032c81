"""Exact order statistics per group without gathering a group in one task.

``percentile_disc`` and sorted windows hold a whole group in one task, which
fails when a group (a device category, say) holds a large share of all rows.
:func:`kth_smallest` instead selects the k-th smallest value by radix: four passes,
each counting the candidate values of every group by their next 16 bits (a
partial aggregate with at most 65,536 rows per group) and narrowing each group to
the bucket holding rank k.  Intermediate state is one row per group and is
checkpointed between passes, so the plan never grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BITS = 16
_PASSES = 4


def kth_smallest(df: DataFrame, by: Sequence[str], value: str, k: str | Column, out: str = "kth") -> DataFrame:
    """Per group of ``by``: the ``k``-th smallest (1-based) of a non-negative long column.

    ``k`` is a column evaluated per group (for instance ``ceil(count / 2)`` for
    the lower median); groups whose ``k`` is out of range get NULL.  ``df``
    should be materialised (it is scanned once per pass).
    """
    from shopsight.runtime import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    by = list(by)
    kcol = F.col(k) if isinstance(k, str) else k
    vals = df.select(*by, F.col(value).cast("long").alias("_v")).where(F.col("_v").isNotNull())
    state = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).select(*by, "_n")
    state = state.withColumn("_k", kcol.cast("long")).select(*by, "_k", F.lit(0).cast("long").alias("_hi"))
    for p in range(_PASSES):
        shift = _BITS * (_PASSES - 1 - p)
        keyed = state.select(*[F.col(c).alias(f"_s_{c}") for c in by], "_k", "_hi")
        cond = [vals[c].eqNullSafe(keyed[f"_s_{c}"]) for c in by]
        cand = vals.join(keyed, cond).drop(*[f"_s_{c}" for c in by])
        if shift + _BITS < 64:
            cand = cand.where(F.shiftright("_v", shift + _BITS) == F.col("_hi"))
        buckets = cand.groupBy(*by, F.shiftright("_v", shift).bitwiseAND((1 << _BITS) - 1).alias("_b")).agg(
            F.count(F.lit(1)).alias("_c"), F.first("_k").alias("_k"), F.first("_hi").alias("_hi")
        )
        cum = F.sum("_c").over(Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0))
        ranked = buckets.withColumn("_cum", cum).where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
        state = ranked.select(
            *by,
            (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k"),
            (F.shiftleft("_hi", _BITS).bitwiseOR(F.col("_b"))).alias("_hi"),
        ).checkpoint()
    return state.select(*by, F.col("_hi").alias(out))
