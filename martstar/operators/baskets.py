"""Products that are bought together more often than chance suggests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.operators.analytics import delivered_lines
from martstar.plans.model_sql import with_model

BLOCK_PRODUCTS = 256


def basket_pairs(baskets: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """How many orders hold each pair of products: product_a < product_b, orders_together.

    ``baskets`` has one row per order_id and product_id. An order of more than
    ``block_products`` products is dealt into blocks by product: each block meets
    the whole order once, so its pairs are spread over as many tasks and none is
    lost. All other orders are one block.
    """
    large = baskets.groupBy("order_id").count().where(F.col("count") > block_products)
    blocks = large.select("order_id", F.ceil(F.col("count") / block_products).alias("blocks"))
    dealt = baskets.join(blocks, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    one = dealt.select("order_id", F.pmod(F.xxhash64("product_id"), "blocks").alias("block"), F.col("product_id").alias("product_a"))
    every = dealt.select("order_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.col("product_id").alias("product_b"))
    pairs = one.join(every, ["order_id", "block"]).where("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))


def product_affinity(w, min_orders: int = 2, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Pairs of products that at least ``min_orders`` delivered orders hold together, with a lift above 1.

    Lift compares the orders that hold both with what independent purchases
    would give. Products in fewer than ``min_orders`` orders can be in no such
    pair and are left out before pairs are made.
    """
    products = w.dim_product.select("product_key", "product_id")
    baskets = delivered_lines(w).join(products, "product_key").select("order_id", "product_id").distinct()
    counts = baskets.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    total = baskets.agg(F.count_distinct("order_id").alias("all_orders"))
    pairs = basket_pairs(baskets.join(counts, "product_id", "left_semi"), block_products).where(F.col("orders_together") >= min_orders)
    side = lambda name: counts.select(F.col("product_id").alias(f"product_{name}"), F.col("orders").alias(f"orders_{name}"))
    double = lambda name: F.col(name).cast("double")
    lift = double("orders_together") * double("all_orders") / (double("orders_a") * double("orders_b"))
    return (
        pairs.join(side("a"), "product_a")
        .join(side("b"), "product_b")
        .crossJoin(F.broadcast(total))
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
        .where("lift > 1")
    )


PRODUCT_AFFINITY_SQL = with_model("""
, baskets AS (SELECT DISTINCT l.order_id, p.product_id FROM delivered_lines l JOIN g_product p USING (product_key)),
counts AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b
WHERE lift > 1
""")
