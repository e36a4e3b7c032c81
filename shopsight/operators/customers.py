"""Whom to write to: value scores of buyers and products left in carts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.exprs import micros_to_date, money_units
from shopsight.operators.transactions import MONEY, kept_transactions
from shopsight.runtime import checkpoint_dir

USER = "user_pseudo_id"


def buyers(raw: DataFrame) -> DataFrame:
    """Per buyer: days since the latest transaction, number of transactions and revenue.

    Days count up to the UTC date of the latest event of any kind.  Re-sent purchases count once.
    """
    last = raw.agg(micros_to_date(F.max("event_timestamp")).alias("d")).first()["d"]
    kept = kept_transactions(raw).where(F.col(USER).isNotNull())
    return kept.groupBy(USER).agg(
        F.datediff(F.lit(last), F.max("event_date")).cast("long").alias("recency_days"),
        F.count(F.lit(1)).alias("transactions"),
        F.round(F.sum(money_units("revenue")) / F.lit(MONEY), 2).alias("revenue"),
    )


def score_limits(rows: DataFrame, measures: dict[str, Column], scores: int = 5) -> dict[str, list[float]]:
    """Per measure, the values from which on a row scores 2, 3, ... up to ``scores``.

    A row's score is 1 plus the whole part of ``scores * w / n``, ``n`` being all rows and ``w``
    those with a smaller value; scores that no row has are left out at the end of a list.
    Equal values are counted first, and the counts are added up within ranges of values and
    across them, so no task sees all rows or all values of a measure.
    """
    checkpoint_dir(rows.sparkSession)
    named = F.array(*(F.struct(F.lit(n).alias("measure"), c.cast("double").alias("value")) for n, c in measures.items()))
    counts = rows.select(F.inline(named)).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    ranged = counts.repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = ranged.groupBy("measure", "part").agg(F.sum("n").alias("size"))
    in_order = Window.partitionBy("measure").orderBy("part")
    parts = parts.withColumns(
        {
            "before": F.sum("size").over(in_order) - F.col("size"),
            "total": F.sum("size").over(Window.partitionBy("measure")),
        }
    ).drop("size")
    # One row per range, of which there are as many as partitions.
    placed = ranged.join(F.broadcast(parts), ["measure", "part"])
    within = F.sum("n").over(Window.partitionBy("measure", "part").orderBy("value"))
    worse = F.col("before") + within - F.col("n")
    reached = placed.withColumn("score", F.floor(scores * worse / F.col("total")) + 1)
    first = reached.groupBy("measure", "score").agg(F.min("value").alias("value")).collect()
    return {m: [min((r["value"] for r in first if r["measure"] == m and r["score"] >= s), default=float("inf")) for s in range(2, scores + 1)] for m in measures}


def customer_value_scores(raw: DataFrame) -> DataFrame:
    """Every buyer with scores from 1 (worst) to 5 (best) for recency, frequency and revenue.

    A score tells which fifth of all buyers is strictly worse; buyers with equal values get
    equal scores.
    """
    checkpoint_dir(raw.sparkSession)
    found = buyers(raw).checkpoint()
    measures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("transactions"),
        "revenue_score": F.col("revenue"),
    }
    limits = score_limits(found, measures)
    scores = {
        name: sum((F.when(value >= F.lit(limit), 1).otherwise(0) for limit in limits[name]), F.lit(1)).cast("long")
        for name, value in measures.items()
    }
    return found.withColumns(scores)


def cart_reminders(raw: DataFrame) -> DataFrame:
    """Products that users put into their carts and neither removed nor followed by a purchase.

    A removal closes its product and a purchase closes everything put in up to its time, the
    same moment included.  ``price`` is the largest one given when the product was last added.
    """
    events = raw.where(F.col("event_name").isin("add_to_cart", "remove_from_cart", "purchase") & F.col(USER).isNotNull())
    bought = F.col("event_name") == "purchase"
    nothing = F.array(F.struct(F.lit(None).cast("string").alias("item_id"), F.lit(None).cast("double").alias("price")))
    listed = F.transform("items", lambda i: F.struct(i["item_id"].alias("item_id"), i["price"].alias("price")))
    rows = events.select(USER, "event_name", F.col("event_timestamp").alias("ts"), F.inline(F.when(bought, nothing).otherwise(listed)))

    def latest(name: str, value: str | Column = "ts") -> Column:
        return F.max(F.when(F.col("event_name") == name, value if isinstance(value, Column) else F.col(value)))

    # One row per user and product, and one without a product for the user's purchases.
    state = rows.where(bought | F.col("item_id").isNotNull()).groupBy(USER, "item_id").agg(
        latest("add_to_cart", F.struct("ts", "price")).alias("added"),
        latest("remove_from_cart").alias("removed"),
        latest("purchase").alias("bought"),
    )
    closed = F.greatest("removed", F.max("bought").over(Window.partitionBy(USER)))
    return (
        state.withColumn("closed", closed)
        .where(F.col("added").isNotNull() & (F.col("closed").isNull() | (F.col("closed") < F.col("added.ts"))))
        .select(USER, "item_id", F.timestamp_micros("added.ts").alias("added_at"), F.col("added.price").alias("price"))
    )
