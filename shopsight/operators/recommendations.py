"""Products that share viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.operators.joins import small_side
from shopsight.runtime import checkpoint_dir

USER = "user_pseudo_id"
#: Products of one viewer that are paired within a task.
ITEMS_AT_ONCE = 500


def item_viewers(raw: DataFrame) -> DataFrame:
    """``item_id`` and user of every product somebody viewed, each pair once."""
    views = raw.where((F.col("event_name") == "view_item") & F.col(USER).isNotNull())
    viewed = views.select(USER, F.explode("items.item_id").alias("item_id"))
    return viewed.where(F.col("item_id").isNotNull()).distinct()


def shared_viewers(viewers: DataFrame, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """``a``, ``b`` (``a`` before ``b``) and ``shared``, the viewers that both products have.

    Only products with a viewer in common are paired.  The products of a viewer of very many
    are dealt into groups, and every two groups meet in a task of their own.
    """
    sizes = viewers.groupBy(USER).agg(F.ceil(F.count(F.lit(1)) / at_once).cast("int").alias("groups")).where("groups > 1")
    dealt = viewers.join(sizes, USER, "left").fillna(1, ["groups"]).withColumn("own", F.pmod(F.xxhash64("item_id"), F.col("groups")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    left = dealt.select(USER, F.col("item_id").alias("a"), F.col("own").alias("x"), every.alias("y"))
    right = dealt.select(USER, F.col("item_id").alias("b"), every.alias("x"), F.col("own").alias("y"))
    pairs = left.join(right, [USER, "x", "y"]).where("a < b")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))


def product_recommendations(raw: DataFrame, most: int = 10, least_shared: int = 2) -> DataFrame:
    """For each product, up to ``most`` others that share the largest part of its viewers.

    ``score`` is the number of shared viewers over that of viewers of either product; of equal
    scores the smaller product id comes first.  Each task passes on only its best partners
    of a product.
    """
    checkpoint_dir(raw.sparkSession)
    viewers = item_viewers(raw).checkpoint()
    views = small_side(viewers.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")))
    pairs = shared_viewers(viewers).where(F.col("shared") >= least_shared)
    counted = pairs.join(views.select(F.col("item_id").alias("a"), F.col("n").alias("n_a")), "a").join(
        views.select(F.col("item_id").alias("b"), F.col("n").alias("n_b")), "b"
    )
    scored = counted.withColumn("score", F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared")))
    ways = F.array(*(F.struct(F.col(i).alias("item_id"), F.col(j).alias("recommended_item_id")) for i, j in ("ab", "ba")))
    both = scored.select(F.inline(ways), F.col("shared").alias("shared_viewers"), "score")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "recommended_item_id")
    return (
        both.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= most)
        .select("item_id", F.col("rank").cast("long").alias("rank"), "recommended_item_id", "shared_viewers", "score")
    )
