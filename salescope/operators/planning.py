"""Sales-force planning: whom to visit, what to offer together, and why a team's sales changed.

Money is summed as decimals, so results do not depend on how rows are spread. Every step
groups before it joins; what one task holds is bounded by products, years or partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import checkpoint


def customer_deciles(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each customer's sales and decile, a decile standing for a tenth of all positive sales.

    The largest customers have 10, the smallest 1, and those without positive sales 0. Equal
    totals share a decile. Sales of unknown customers do not count.
    """
    sums = fact.groupBy("customer_id").agg(F.sum("sales").alias("s"))
    totals = checkpoint(dim_customer.select("customer_id").join(sums, "customer_id", "left").select(
        "customer_id", F.coalesce("s", F.lit(0)).cast("decimal(22,2)").alias("total_sales")))
    amounts = totals.where("total_sales > 0").groupBy("total_sales").agg(
        F.sum("total_sales").cast("decimal(30,2)").alias("amount"))
    # Ranges of totals, largest first: each task sums its own, and the ranges' sums do the rest.
    tasks = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpoint(amounts.repartitionByRange(tasks, F.desc("total_sales")).withColumn("part", F.spark_partition_id()))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(F.sum("amount").alias("in_part")).select(
        "part", F.sum("in_part").over(earlier.orderBy("part")).alias("before"),
        F.sum("in_part").over(Window.partitionBy()).alias("whole"))
    within = F.sum("amount").over(earlier.partitionBy("part").orderBy(F.desc("total_sales")))
    ahead = (F.coalesce(F.col("within"), F.lit(0)) + F.coalesce("before", F.lit(0))).cast("decimal(30,2)")
    placed = ranged.withColumn("within", within).join(F.broadcast(parts), "part").select(
        "total_sales", ahead.alias("ahead"), F.col("whole").cast("decimal(30,2)").alias("whole")).select(
        "total_sales", F.expr("cast(10 - (10 * ahead) div whole as int)").alias("decile"))
    # At most ten rows: the smallest total of each decile, which settles every customer's.
    least = placed.groupBy("decile").agg(F.min("total_sales").alias("least"))
    bounds = least.agg(F.collect_list(F.struct("decile", "least")).alias("bounds"))
    reached = F.transform(F.filter("bounds", lambda b: b["least"] <= F.col("total_sales")), lambda b: b["decile"])
    return totals.withColumn("bounds", bounds.scalar()).select(
        "customer_id", "total_sales", F.coalesce(F.array_max(reached), F.lit(0)).alias("decile"))


def product_affinity(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Products that customers buy in the same month, and how much more often than by chance.

    A basket is what one customer buys in one month. Each pair of names that shares a basket
    gives a row, with the smaller name first. Sales without a customer, month or known product
    do not count. A basket holds each product once, so the product list bounds its pairs, and
    pairs are counted where they arise.
    """
    bought = fact.where("customer_id is not null and date_id is not null").select(
        "customer_id", "date_id", "product_id").distinct().join(dim_product.select("product_id", "product_name"), "product_id")
    baskets = checkpoint(bought.groupBy("customer_id", "date_id").agg(F.sort_array(F.collect_set("product_name")).alias("names")))
    single = baskets.select(F.explode("names").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("held"))
    pairs = baskets.select(F.explode(F.flatten(F.transform("names", lambda a, i: F.transform(
        F.slice("names", i + 2, F.size("names")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))).alias("pair"))
    both = pairs.groupBy("pair.product_a", "pair.product_b").agg(F.count(F.lit(1)).alias("baskets"))
    named = both.join(single.toDF("product_a", "in_a"), "product_a").join(single.toDF("product_b", "in_b"), "product_b")
    together, whole = F.col("baskets").cast("double"), baskets.agg(F.count(F.lit(1))).scalar()
    return named.select("product_a", "product_b", "baskets", (together / F.col("in_a")).alias("share_of_a"),
                        (together / F.col("in_b")).alias("share_of_b"),
                        (together * whole / (F.col("in_a").cast("double") * F.col("in_b"))).alias("lift"))


def sales_change_drivers(fact: DataFrame, dim_sales_rep: DataFrame, dim_date: DataFrame) -> DataFrame:
    """What changed each team's sales from its previous year: volume, price, mix, products gained or lost.

    Products with a positive quantity in both years give the first three effects: all of them
    growing alike, each one's price, and the shift between dear and cheap ones. The others'
    sales are gained or lost. Sales without a product count as one product.
    """
    keyed = fact.groupBy("rep_id", "date_id", "product_id").agg(F.sum("quantity").alias("q"), F.sum("sales").alias("s"))
    yearly = checkpoint(keyed.join(dim_sales_rep.select("rep_id", "sales_team"), "rep_id").join(
        dim_date.select("date_id", "year"), "date_id").groupBy("sales_team", "year", "product_id").agg(
        F.sum("q").alias("q"), F.sum("s").cast("decimal(22,2)").alias("s")))
    # A team's years: bounded by the calendar.
    years = yearly.select(F.col("sales_team").alias("team"), F.col("year").alias("from_year")).distinct().withColumn(
        "next_year", F.lead("from_year").over(Window.partitionBy("team").orderBy("from_year")))
    follows = yearly["sales_team"].eqNullSafe(years["team"]) & (yearly["year"] == years["from_year"])
    none = F.lit(0)
    before = yearly.join(years.where("next_year is not null"), follows).select(
        "sales_team", F.col("next_year").alias("year"), "product_id", F.col("q").alias("q0"), F.col("s").alias("s0"),
        none.alias("q1"), none.alias("s1"))
    now = yearly.select("sales_team", "year", "product_id", none.alias("q0"), none.alias("s0"), F.col("q").alias("q1"),
                        F.col("s").alias("s1"))
    compared = before.unionByName(now).groupBy("sales_team", "year", "product_id").agg(
        *[F.sum(c).alias(c) for c in ("q0", "s0", "q1", "s1")]).withColumn("stays", (F.col("q0") > 0) & (F.col("q1") > 0))

    def total(column: str, stays: bool):
        return F.coalesce(F.sum(F.when(F.col("stays") == stays, F.col(column))), none).cast("double")

    at_old_price = F.when(F.col("stays"), F.col("q1") * F.col("s0").cast("double") / F.col("q0"))
    sums = compared.groupBy("sales_team", "year").agg(
        (F.sum("s1") - F.sum("s0")).cast("double").alias("sales_change"),
        *[total(c, True).alias(c) for c in ("q0", "s0", "q1", "s1")], F.coalesce(F.sum(at_old_price), none).alias("repriced"),
        total("s1", False).alias("gained_sales"), total("s0", False).alias("lost_sales"))
    first = years.groupBy(F.col("team").alias("first_team")).agg(F.min("from_year").alias("first_year"))
    later = sums["sales_team"].eqNullSafe(first["first_team"]) & (sums["year"] > first["first_year"])
    growth = F.coalesce(F.try_divide("q1", "q0"), none)
    return sums.join(first, later).select(
        "sales_team", F.col("year").cast("int"), "sales_change", (F.col("s0") * growth - F.col("s0")).alias("volume_effect"),
        (F.col("s1") - F.col("repriced")).alias("price_effect"), (F.col("repriced") - F.col("s0") * growth).alias("mix_effect"),
        "gained_sales", "lost_sales")
