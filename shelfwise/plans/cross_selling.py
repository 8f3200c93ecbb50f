"""Which products share their buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.keys import assign_surrogate_keys
from shelfwise.plans.warehouse import Warehouse
from shelfwise.session import scratch_path, stored

#: Products of one customer that are paired with each other in one go.
BLOCK = 256
#: About as many pairs are counted by one task.
TASK_PAIRS = 2_000_000


def bought_together(wh: Warehouse, n: int = 5) -> DataFrame:
    """For each product the ``n`` others whose buyers overlap most with its
    own, for cross-selling.

    A buyer is a known customer with a sale of more than 0 units.  ``overlap``
    is the number of customers who bought both products, divided by those who
    bought at least one.  Ties go to more common buyers, then to the smaller
    name.  Products that share no buyer aren't listed.

    Each customer is reduced to a set of products, so repeated purchases cost
    nothing.  Pairs are counted where they arise, and only counts are shuffled.
    Until the best are found, a product is one number: its place in the order
    of names, and in the lower 32 bits its buyers.  So pairs need no join.
    """
    bought = wh.fact_sales.where("quantity_sold > 0 and customer_id is not null").select("customer_id", "product_id").distinct()
    bought = stored(bought, scratch_path(bought.sparkSession, "bought"))
    buyers = wh.with_names(bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")))
    products = assign_surrogate_keys(buyers, "place", ["product_name"]).select(
        "product_id", "product_name", F.shiftleft("place", 32).bitwiseOR(F.col("buyers")).alias("product"))
    baskets = bought.join(products, "product_id").groupBy("customer_id").agg(F.sort_array(F.collect_list("product")).alias("products"))
    common = _pairs(stored(baskets, scratch_path(bought.sparkSession, "baskets"))).groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_buyers"))

    both_ways = common.select(F.inline(F.array(F.struct(F.col("a").alias("one"), F.col("b").alias("other")), F.struct(F.col("b").alias("one"), F.col("a").alias("other")))), "common_buyers")
    one_buyers, other_buyers = (F.col(c).bitwiseAND(F.lit((1 << 32) - 1)) for c in ("one", "other"))
    overlap = F.col("common_buyers") / (one_buyers + other_buyers - F.col("common_buyers"))
    best = Window.partitionBy("one").orderBy(F.desc("overlap"), F.desc("common_buyers"), "other")
    return (
        both_ways.withColumn("overlap", overlap).withColumn("position", F.row_number().over(best)).where(F.col("position") <= n)
        .join(products.select(F.col("product").alias("one"), "product_name"), "one")
        .join(products.select(F.col("product").alias("other"), F.col("product_name").alias("other_product_name")), "other")
        .select("product_name", "position", "other_product_name", "common_buyers", "overlap")
    )


def _pairs(baskets: DataFrame) -> DataFrame:
    """Every two products ``a`` < ``b`` of each basket, whose products are in order.

    Baskets are cut into blocks of ``BLOCK`` products.  The pairs of blocks are
    dealt out to as many tasks as the number of pairs asks for, so that a task
    holds no more counts when there are more customers.
    """
    products, size = F.col("products"), F.size("products")
    total = baskets.agg(F.sum(size.cast("long") * (size - 1) / 2)).first()[0] or 0
    blocks = F.transform(F.sequence(F.lit(0), F.floor((size - 1) / BLOCK).cast("int")), lambda i: F.slice(products, i * BLOCK + 1, BLOCK))
    return (
        baskets.where(size > 1).select(blocks.alias("blocks"))
        .select("blocks", F.posexplode("blocks").alias("i", "left"))
        .select("left", F.explode(F.slice("blocks", F.col("i") + 1, F.size("blocks"))).alias("right"))
        .repartition(1 + int(total / TASK_PAIRS))
        .select("right", F.explode("left").alias("a")).select("a", F.explode("right").alias("b")).where("a < b")
    )


# Reference SQL (DuckDB) over current sales.
BOUGHT_TOGETHER_SQL = """
with bought as (
    select distinct product_name, customer_id from current_sales
    where product_name is not null and order_date is not null and customer_id is not null and quantity_sold > 0),
buyers as (select product_name, count(*) as n from bought group by product_name),
common as (
    select a.product_name as one, b.product_name as other, count(*) as n
    from bought a join bought b using (customer_id) where a.product_name <> b.product_name group by all),
ranked as (
    select one, other, common.n as n, common.n / (x.n + y.n - common.n) as overlap
    from common join buyers x on x.product_name = one join buyers y on y.product_name = other)
select one, row_number() over (partition by one order by overlap desc, n desc, other) as position, other, n, overlap
from ranked qualify position <= 5
"""
