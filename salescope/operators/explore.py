"""Exploratory aggregates over clean sales. None of them rounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.money import per_unit


def sales_by(clean: DataFrame, keys: Sequence[str], name: str = "total_sales") -> DataFrame:
    """Exact sum of sales per key tuple (null keys are groups), as double, largest first."""
    return (clean.groupBy(*keys).agg(F.sum("sales").alias("__s"))
            .orderBy(F.desc("__s"), *[F.asc_nulls_last(k) for k in keys])
            .select(*keys, F.col("__s").cast("double").alias(name)))


def sales_by_country(clean: DataFrame) -> DataFrame:
    return sales_by(clean, ["country"])


def sales_by_channel(clean: DataFrame) -> DataFrame:
    return sales_by(clean, ["channel"])


def sales_by_rep(clean: DataFrame) -> DataFrame:
    return sales_by(clean, ["sales_rep", "sales_team"])


def sales_by_product_class(clean: DataFrame) -> DataFrame:
    return sales_by(clean, ["product_class"])


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Sales per sale month in date order; months without clean rows are absent."""
    return (clean.groupBy("date").agg(F.sum("sales").alias("__s")).orderBy("date")
            .select("date", F.col("__s").cast("double").alias("total_sales")))


def team_stats(clean: DataFrame) -> DataFrame:
    """Total, mean deal size, distinct reps and sales count per team."""
    agg = clean.groupBy("sales_team").agg(
        F.sum("sales").alias("__s"), F.countDistinct("sales_rep").alias("num_reps"),
        F.count("sales").alias("num_transactions"))
    return agg.orderBy(F.desc("__s"), F.asc_nulls_last("sales_team")).select(
        "sales_team", F.col("__s").cast("double").alias("total_sales"),
        per_unit(F.col("__s"), F.col("num_transactions")).cast("double").alias("avg_deal_size"),
        F.col("num_reps").cast("long"), F.col("num_transactions").cast("long"))


def top_cities(clean: DataFrame, n: int = 15) -> DataFrame:
    """The n (city, country) pairs with the largest sales; ties go to the smaller city, then country.

    orderBy + limit plans as a per-partition top-n merged once, never a full sort.
    """
    agg = clean.groupBy("city", "country").agg(F.sum("sales").alias("__s"))
    return (agg.orderBy(F.desc("__s"), F.asc_nulls_last("city"), F.asc_nulls_last("country"))
            .limit(n).select("city", "country", F.col("__s").cast("double").alias("total_sales")))


def rep_coverage_exact(clean: DataFrame) -> DataFrame:
    """Per rep: distinct cities, the decimal total and the decimal ratio `__spc`."""
    agg = clean.groupBy("sales_rep").agg(
        F.countDistinct("city").cast("long").alias("cities_covered"), F.sum("sales").alias("__s"))
    return agg.withColumn("__spc", per_unit(F.col("__s"), F.col("cities_covered")))


def rep_coverage(clean: DataFrame) -> DataFrame:
    """Distinct cities, total and unrounded sales per city for each rep."""
    return rep_coverage_exact(clean).orderBy(F.desc_nulls_last("__spc"), F.asc_nulls_last("sales_rep")).select(
        "sales_rep", "cities_covered", F.col("__s").cast("double").alias("total_sales"),
        F.col("__spc").cast("double").alias("sales_per_city"))


def territory_exclusivity(clean: DataFrame) -> DataFrame:
    """Per (city, country): distinct reps, exact sales, and the leading rep with its share of them.

    Sums per rep come first, so a large city is never in one task. Rows without a rep count
    for the city but cannot lead it; of equal reps the smaller name leads.
    """
    per_rep = clean.groupBy("city", "country", "sales_rep").agg(F.sum("sales").alias("s"))
    named = F.when(F.col("sales_rep").isNotNull(), F.struct((-F.col("s")).alias("k"), "sales_rep", "s"))
    cities = per_rep.groupBy("city", "country").agg(
        F.count("sales_rep").alias("reps"), F.sum("s").cast("double").alias("total_sales"), F.min(named).alias("lead"))
    return cities.select("city", "country", "reps", "total_sales", F.col("lead.sales_rep").alias("lead_rep"),
                         F.try_divide(F.col("lead.s").cast("double"), F.col("total_sales")).alias("lead_share"))


def _spread(members: DataFrame, name: str, value: Column, dimension: str) -> DataFrame:
    m = members.select(F.col(name).alias("m"), value.alias("v")).filter(
        F.col("m").isNotNull() & F.col("v").isNotNull())
    a = m.agg(
        F.min_by(F.struct("m", "v"), F.struct((-F.col("v")).alias("k"), F.col("m"))).alias("top"),
        F.min_by(F.struct("m", "v"), F.struct(F.col("v").alias("k"), F.col("m"))).alias("bottom"))
    return a.select(
        F.lit(dimension).alias("dimension"),
        F.col("top.m").alias("top_member"), F.col("top.v").cast("double").alias("top_value"),
        F.col("bottom.m").alias("bottom_member"), F.col("bottom.v").cast("double").alias("bottom_value"),
        F.try_divide((F.col("top.v").cast("double") - F.col("bottom.v").cast("double")) * 100,
                     F.col("bottom.v").cast("double"))
        .alias("gap_pct"))


def performance_spread(clean: DataFrame) -> DataFrame:
    """Top and bottom team (total), rep (sales per city) and class (total), with the gap in percent."""
    teams = clean.groupBy("sales_team").agg(F.sum("sales").alias("__s"))
    classes = clean.groupBy("product_class").agg(F.sum("sales").alias("__s"))
    reps = rep_coverage_exact(clean)
    return (_spread(teams, "sales_team", F.col("__s"), "sales_team")
            .unionByName(_spread(reps, "sales_rep", F.col("__spc"), "sales_rep"))
            .unionByName(_spread(classes, "product_class", F.col("__s"), "product_class")))
