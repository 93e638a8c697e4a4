"""Products that are bought together in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_BASKETS = 2
# A basket of more products is dealt over several tasks.
BLOCK_PRODUCTS = 200


def bought_together(items: DataFrame, min_baskets: int = DEFAULT_MIN_BASKETS,
                    block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Ordered product pairs that share at least ``min_baskets`` orders, with confidence and lift.

    Returns (product_a, product_b, orders_together, confidence, lift): how many orders hold
    both, their share of the orders with ``product_a``, and that share relative to the share of
    all orders that hold ``product_b``.  An order counts a product once; lines without a product
    don't count.

    Products in fewer than ``min_baskets`` orders can't be in a pair and are left out first.
    The products of an order are cut into blocks, and each pair of blocks meets under a key of
    its own, so a huge order doesn't put all its pairs into one task.
    """
    lines = items.where("product_id is not null").select("order_id", "product_id").distinct()
    total = lines.select(F.count_distinct("order_id")).scalar()
    support = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_baskets)
    frequent = lines.join(support.select("product_id"), "product_id")
    blocks = F.ceil(F.count(F.lit(1)) / block_products).cast("int").alias("blocks")
    sized = frequent.join(frequent.groupBy("order_id").agg(blocks), "order_id")
    own = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = sized.select("order_id", F.col("product_id").alias("low"), own.alias("row"), every.alias("column"))
    right = sized.select("order_id", F.col("product_id").alias("high"), own.alias("column"), every.alias("row"))
    pairs = (left.join(right, ["order_id", "row", "column"]).where("low < high")
             .groupBy("low", "high").agg(F.count(F.lit(1)).alias("orders_together"))
             .where(F.col("orders_together") >= min_baskets))
    both = F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("high").alias("b")),
                             F.struct(F.col("high").alias("a"), F.col("low").alias("b")))).alias("pair")
    pairs = pairs.select(both, "orders_together").select(F.col("pair.a").alias("product_a"), F.col("pair.b").alias("product_b"), "orders_together")
    a, b = support.toDF("product_a", "orders_a"), support.toDF("product_b", "orders_b")
    together = F.col("orders_together")
    # One product of whole numbers before the division makes the lift equal in both directions.
    lift = (together * total).cast("double") / (F.col("orders_a") * F.col("orders_b")).cast("double")
    return (pairs.join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", "orders_together", (together / F.col("orders_a")).alias("confidence"), lift.alias("lift")))


# -- SQL statement of the same result, for checking the job --------------------------------

BOUGHT_TOGETHER_SQL = """
WITH lines AS (SELECT DISTINCT order_id, product_id FROM fact_order_items WHERE product_id IS NOT NULL),
support AS (SELECT product_id, count(*) AS orders FROM lines GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id HAVING count(*) >= 2)
SELECT product_a, product_b, orders_together,
       orders_together::DOUBLE / a.orders AS confidence,
       (orders_together::DOUBLE / a.orders) / (b.orders::DOUBLE / (SELECT count(DISTINCT order_id) FROM lines)) AS lift
FROM pairs JOIN support a ON a.product_id = product_a JOIN support b ON b.product_id = product_b
"""
