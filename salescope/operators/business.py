"""Business questions over the warehouse star.

Each function takes the fact and the dimensions it needs and returns one
aggregated DataFrame. Money is summed as decimals and turned into doubles at
the end; `total_sales` is rounded half away from zero to a whole number unless
a function says it is unrounded. Joins are inner equi-joins on surrogate keys;
the planner broadcasts a dimension only when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.ids import rank_desc
from salescope.functions.money import growth_pct, per_unit

DEFAULT_REP = "Dorota P. B. Brandt"


def _whole(c):
    return F.round(c, 0).cast("double")


def _by_keys(fact: DataFrame, *keys: str) -> DataFrame:
    """Sales (s) and rows (n) per foreign keys: what dimensions are joined to, in place of every sale."""
    return fact.groupBy(*keys).agg(F.sum("sales").alias("s"), F.count(F.lit(1)).alias("n"))


def _total() -> Column:
    """The sum of `_by_keys` sums, as the decimal that summing the sales themselves gives."""
    return F.sum("s").cast("decimal(22,2)").alias("s")


def country_overview(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Sales count, rounded total and rounded mean deal size per customer country."""
    rows = _by_keys(fact, "customer_id").join(dim_customer.select("customer_id", "country"), "customer_id")
    agg = rows.groupBy("country").agg(F.sum("n").alias("n"), _total())
    return agg.select(
        "country", F.col("n").cast("long").alias("num_transactions"),
        _whole(F.col("s")).alias("total_sales"),
        _whole(per_unit(F.col("s"), F.col("n"))).alias("avg_deal_size"),
    ).orderBy(F.desc("total_sales"), "country")


def rep_leaderboard(fact: DataFrame, dim_sales_rep: DataFrame) -> DataFrame:
    """Reps ranked by unrounded total overall and within their team; ties share a rank."""
    rows = fact.select("rep_id", "sales").join(
        dim_sales_rep.select("rep_id", "sales_rep", "sales_team"), "rep_id")
    per_rep = rows.groupBy("sales_rep", "sales_team").agg(F.sum("sales").alias("s"))
    ranked = rank_desc(per_rep, "s", "overall_rank")
    ranked = rank_desc(ranked, "s", "team_rank", partition_by=["sales_team"])
    return ranked.select(
        "sales_rep", "sales_team", _whole(F.col("s")).alias("total_sales"),
        "overall_rank", "team_rank",
    ).orderBy("overall_rank", "sales_rep", "sales_team")


def team_performance(fact: DataFrame, dim_sales_rep: DataFrame) -> DataFrame:
    """Distinct reps, rounded total and rounded sales per rep for each team."""
    rows = fact.select("rep_id", "sales").join(
        dim_sales_rep.select("rep_id", "sales_rep", "sales_team"), "rep_id")
    agg = rows.groupBy("sales_team").agg(
        F.countDistinct("sales_rep").alias("num_reps"), F.sum("sales").alias("s"))
    return agg.select(
        "sales_team", F.col("num_reps").cast("long"),
        _whole(F.col("s")).alias("total_sales"),
        _whole(per_unit(F.col("s"), F.col("num_reps"))).alias("avg_sales_per_rep"),
    ).orderBy(F.desc("total_sales"), "sales_team")


def rep_efficiency_totals(fact: DataFrame, dim_sales_rep: DataFrame,
                          dim_customer: DataFrame) -> DataFrame:
    """Per rep name: distinct customer cities and the exact (decimal) sales total."""
    rows = (_by_keys(fact, "rep_id", "customer_id")
            .join(dim_sales_rep.select("rep_id", "sales_rep"), "rep_id")
            .join(dim_customer.select("customer_id", "city"), "customer_id"))
    return rows.groupBy("sales_rep").agg(
        F.countDistinct("city").cast("long").alias("cities_covered"), _total())


def rep_efficiency(fact: DataFrame, dim_sales_rep: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Cities covered, total and sales per city for each rep, best ratio first."""
    agg = rep_efficiency_totals(fact, dim_sales_rep, dim_customer)
    return agg.select(
        "sales_rep", "cities_covered", _whole(F.col("s")).alias("total_sales"),
        _whole(per_unit(F.col("s"), F.col("cities_covered"))).alias("sales_per_city"),
    ).orderBy(F.desc_nulls_last("sales_per_city"), "sales_rep")


def mom_growth(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly totals with the previous present month and growth in percent."""
    rows = fact.select("date_id", "sales").join(
        dim_date.select("date_id", "year", "month_num"), "date_id")
    monthly = rows.groupBy("year", "month_num").agg(F.sum("sales").alias("s"))
    # One row per calendar month present: the window input is bounded by the calendar.
    prev = F.lag("s").over(Window.orderBy("year", "month_num"))
    out = monthly.withColumn("p", prev)
    return out.select(
        F.col("year").cast("int"), F.col("month_num").cast("int"),
        F.col("s").cast("double").alias("total_sales"),
        F.col("p").cast("double").alias("prev_month_sales"),
        growth_pct(F.col("s"), F.col("p")).cast("double").alias("mom_growth_pct"),
    ).orderBy("year", "month_num")


def top_products_per_country(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                             n: int = 3) -> DataFrame:
    """The n best-selling product names per country; ties go to the smaller name.

    The row_number filter becomes a partial top-n before the shuffle, so a
    large country sends at most n rows per map task.
    """
    rows = (_by_keys(fact, "customer_id", "product_id")
            .join(dim_customer.select("customer_id", "country"), "customer_id")
            .join(dim_product.select("product_id", "product_name"), "product_id"))
    pairs = rows.groupBy("country", "product_name").agg(_total())
    w = Window.partitionBy("country").orderBy(F.desc("s"), F.asc_nulls_last("product_name"))
    top = pairs.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n)
    return top.select("country", "product_name", _whole(F.col("s")).alias("total_sales")) \
        .orderBy(F.asc_nulls_last("country"), F.desc("total_sales"), "product_name")


def product_class_share(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Rounded total per class and its percent of every fact row's sales."""
    grand = fact.agg(F.sum("sales")).scalar()
    rows = fact.select("product_id", "sales").join(
        dim_product.select("product_id", "product_class"), "product_id")
    agg = rows.groupBy("product_class").agg(F.sum("sales").alias("s"))
    return agg.select(
        "product_class", _whole(F.col("s")).alias("total_sales"),
        F.round(F.try_divide(F.col("s") * 100, grand), 2).cast("double").alias("pct_of_total"),
    ).orderBy(F.desc("total_sales"), "product_class")


def channel_segmentation(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Sales count and rounded total per (channel, sub_channel)."""
    rows = _by_keys(fact, "customer_id").join(
        dim_customer.select("customer_id", "channel", "sub_channel"), "customer_id")
    agg = rows.groupBy("channel", "sub_channel").agg(F.sum("n").alias("n"), _total())
    return agg.select(
        "channel", "sub_channel", F.col("n").cast("long").alias("num_transactions"),
        _whole(F.col("s")).alias("total_sales"),
    ).orderBy(F.desc("total_sales"), "channel", "sub_channel")


def rep_running_total(fact: DataFrame, dim_sales_rep: DataFrame, dim_date: DataFrame,
                      rep: str = DEFAULT_REP) -> DataFrame:
    """One rep's monthly sales and never-resetting running total."""
    reps = dim_sales_rep.filter(F.col("sales_rep") == F.lit(rep)).select("rep_id")
    rows = (fact.select("rep_id", "date_id", "sales").join(reps, "rep_id")
            .join(dim_date.select("date_id", "year", "month_num"), "date_id"))
    monthly = rows.groupBy("year", "month_num").agg(F.sum("sales").alias("s"))
    # One rep's months: bounded by the calendar.
    w = Window.orderBy("year", "month_num").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        F.lit(rep).alias("sales_rep"), F.col("year").cast("int"), F.col("month_num").cast("int"),
        F.col("s").cast("double").alias("monthly_sales"),
        F.sum("s").over(w).cast("double").alias("running_total"),
    ).orderBy("year", "month_num")


def team_yoy_growth(fact: DataFrame, dim_sales_rep: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Yearly team totals with the team's previous present year and growth in percent."""
    rows = (fact.select("rep_id", "date_id", "sales")
            .join(dim_sales_rep.select("rep_id", "sales_team"), "rep_id")
            .join(dim_date.select("date_id", "year"), "date_id"))
    yearly = rows.groupBy("sales_team", "year").agg(F.sum("sales").alias("s"))
    # Rows per team = its years: small and bounded by the calendar.
    prev = F.lag("s").over(Window.partitionBy("sales_team").orderBy("year"))
    out = yearly.withColumn("p", prev)
    return out.select(
        "sales_team", F.col("year").cast("int"),
        F.col("s").cast("double").alias("total_sales"),
        F.col("p").cast("double").alias("prev_year_sales"),
        growth_pct(F.col("s"), F.col("p")).cast("double").alias("yoy_growth_pct"),
    ).orderBy(F.asc_nulls_first("sales_team"), "year")


# Approximate distinct counts: HyperLogLog++ sketches merged across tasks,
# constant memory per group however many rows a hot rep holds. rsd 0.02 gives
# 4096 registers (standard error about 1.6%, so a 5% bound is about three
# standard errors; small counts are counted almost exactly). Finer settings
# widen every aggregation buffer and slow the aggregate several times over.
APPROX_RSD = 0.02


def approx_rep_reach(fact: DataFrame, dim_sales_rep: DataFrame, dim_customer: DataFrame,
                     log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct customers and cities per rep name.

    With 2**14 buckets the standard error is below 1%, so thousands of reps all stay
    within 5%.
    """
    rows = (fact.select("rep_id", "customer_id").distinct()
            .join(dim_sales_rep.select("rep_id", "sales_rep"), "rep_id")
            .join(dim_customer.select("customer_id", "city"), "customer_id"))
    return rows.groupBy("sales_rep").agg(
        *[F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, log2_buckets)), F.lit(0)).cast("double").alias(name)
          for column, name in (("customer_id", "approx_customers"), ("city", "approx_cities"))],
    ).orderBy(F.asc_nulls_last("sales_rep"))


def approx_kpi_distincts(fact: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Exact fact rows and estimated distinct customer, product and rep ids (orphans included)."""
    return fact.agg(
        F.count(F.lit(1)).cast("long").alias("sales_rows"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
        F.approx_count_distinct("product_id", rsd).cast("double").alias("approx_products"),
        F.approx_count_distinct("rep_id", rsd).cast("double").alias("approx_reps"),
    )


def rep_scorecard(fact: DataFrame, dim_sales_rep: DataFrame, dim_customer: DataFrame,
                  forecast_log: DataFrame) -> DataFrame:
    """Rep efficiency with its rank and the rep's mean forecast error from the log."""
    agg = rep_efficiency_totals(fact, dim_sales_rep, dim_customer).withColumn(
        "__spc", per_unit(F.col("s"), F.col("cities_covered")))
    ranked = rank_desc(agg, "__spc", "efficiency_rank")
    errors = forecast_log.groupBy("sales_rep").agg(F.avg("abs_error_rf").alias("mean_abs_error_rf")) \
        .withColumnRenamed("sales_rep", "__rep")
    joined = ranked.join(errors, ranked["sales_rep"] == errors["__rep"], "left")
    return joined.orderBy(F.asc_nulls_last("efficiency_rank"), F.asc_nulls_last("sales_rep")).select(
        "sales_rep", "cities_covered", _whole(F.col("s")).alias("total_sales"),
        _whole(F.col("__spc")).alias("sales_per_city"), "efficiency_rank", "mean_abs_error_rf")
