"""Pricing opportunities: undercut best sellers, assortment gaps and repricing proposals."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from pricelens.functions.dates import day
from pricelens.functions.money import AMOUNT_TOTAL, PRICE, QUANTITY_TOTAL, total
from pricelens.functions.text import last_pack_size, pack_amount, pack_unit
from pricelens.operators.prices import (
    PRODUCT_KEY,
    is_undercut,
    get_non_null_prices,
    compute_market_stats,
    shop_display_name,
)
from pricelens.operators.ranking import with_position
from pricelens.operators.report import report_order
from pricelens.partitioning import join_lookup
from pricelens.settings import Shops

_CENT = Decimal("0.01")


def _join_positive_revenue(gaps: DataFrame, title_revenue: DataFrame) -> DataFrame:
    return join_lookup(gaps, title_revenue.filter(col("revenue") > 0), "title", "inner")


def undercut_best_sellers(
    gaps: DataFrame, title_revenue: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each manufacturer's `top_n` undercut products by revenue, from one run of `compute_price_gaps`.

    Spark also applies the limit before the shuffle, so a large manufacturer is never fully sorted.
    """
    position = row_number().over(
        Window.partitionBy("manufacturer").orderBy(*report_order())
    )
    price_cols = ["own_price", "cheapest_shop", "min_price", "gap_pct"]
    return (
        _join_positive_revenue(gaps.filter(is_undercut()), title_revenue)
        .select(
            "manufacturer",
            position.alias("position"),
            "title",
            "sku",
            "revenue",
            *price_cols,
        )
        .filter(col("position") <= top_n)
    )


def compute_revenue_at_risk(gaps: DataFrame, title_revenue: DataFrame) -> DataFrame:
    """Compute the revenue from undercut SKUs and the cost of matching the lowest price, per manufacturer.

    Each SKU is counted once per manufacturer, using the worst gap among its titles.
    """
    gap, revenue = col("gap_pct"), col("revenue")
    # Sum in whole basis points, because the product of two fractional decimals would be rounded.
    match_cost = when(
        gap < 0, revenue.cast("decimal(19,0)") * (gap * -100).cast("decimal(18,0)")
    )
    return (
        _join_positive_revenue(gaps, title_revenue)
        .groupBy("manufacturer", "sku", "revenue")
        .agg(F.min(gap).alias("gap_pct"))
        .groupBy("manufacturer")
        .agg(
            count("*").alias("n_skus"),
            F.sum(revenue).alias("revenue"),
            count_if(gap < 0).alias("n_undercut"),
            total(when(gap < 0, revenue), "bigint").alias("undercut_revenue"),
            total(when(gap.isNull(), revenue), "bigint").alias("unknown_revenue"),
            (total(match_cost, "decimal(33,0)") * Decimal("0.0001"))
            .cast("decimal(38,4)")
            .alias("match_cost"),
        )
    )


def find_unlisted_best_sellers(
    offers: DataFrame, skus: DataFrame, revenue: DataFrame, latest_run: date | None
) -> DataFrame:
    """Rank SKUs with positive revenue and no matching title in `latest_run`, with the date they were last listed."""
    listed_titles = offers.groupBy("title").agg(F.max("run_date").alias("last_listed"))
    listed_skus = (
        listed_titles.join(skus, "title")
        .groupBy("sku")
        .agg(F.max("last_listed").alias("last_listed"))
    )
    unlisted_skus = (
        revenue.filter(col("revenue") > 0)
        .join(listed_skus, "sku", "left")
        .filter(col("last_listed").isNull() | (col("last_listed") < day(latest_run)))
        .select("sku", "revenue", "last_listed")
    )
    return with_position(unlisted_skus, [desc("revenue"), "sku"])


def find_assortment_gaps(
    offers: DataFrame, latest_run: date | None, shops: Shops, min_shops: int = 2
) -> DataFrame:
    """Return products priced by at least `min_shops` shops in `latest_run` that have no own-shop price.

    Includes the most recent own-shop price and its date, if any.
    """
    missing_products = compute_market_stats(
        get_non_null_prices(offers.filter(col("run_date") == day(latest_run)), shops)
    ).filter((col("n_shops") >= min_shops) & ~array_contains("quotes.shop", shops.own))
    latest_offer = F.max(struct("run_date", (-col("price")).alias("negated_price")))
    last_own_prices = (
        offers.filter(
            (shop_display_name(shops) == shops.own)
            & col("price").isNotNull()
            & (col("run_date") < day(latest_run))
        )
        .groupBy(*PRODUCT_KEY)
        .agg(
            latest_offer.run_date.alias("last_own_date"),
            (-latest_offer.negated_price).alias("last_own_price"),
        )
    )
    return missing_products.join(last_own_prices, list(PRODUCT_KEY), "left").select(
        *PRODUCT_KEY,
        "n_shops",
        get("quotes", 0).price.alias("min_price"),
        "median_price",
        "last_own_date",
        "last_own_price",
    )


def repricing_proposals(
    prices: DataFrame, max_change_ratio: Decimal = Decimal("0.10")
) -> DataFrame:
    """Propose a price one cent below the competitor's for `get_own_and_competitor_prices` rows.

    The change is capped at `max_change_ratio` times the current own-shop price.
    """
    own_price = col("own_price")
    target_price = greatest(col("rival_price") - _CENT, lit(_CENT))
    max_change = floor(own_price * max_change_ratio, lit(2))
    return (
        prices.dropna(subset=["own_price", "rival_price"])
        .select(*PRODUCT_KEY, "own_price", "rival_price")
        .withColumn(
            "new_price",
            least(
                greatest(target_price, own_price - max_change), own_price + max_change
            ).cast(PRICE),
        )
        .filter(col("new_price") != own_price)
        .withColumn("limited", col("new_price") != target_price)
    )


def compute_unit_prices(prices: DataFrame) -> DataFrame:
    """Compute prices per millilitre, gram or piece for products whose title includes a pack size.

    Expects the output of `get_own_and_competitor_prices`.
    """
    prices_with_size = prices.withColumn("size", last_pack_size(col("title")))
    return (
        prices_with_size.withColumn("pack_size", pack_amount(col("size")))
        .filter(col("pack_size") > 0)
        .select(
            *PRODUCT_KEY,
            "pack_size",
            pack_unit(col("size")).alias("pack_unit"),
            (col("own_price") / col("pack_size")).alias("own_per_unit"),
            (col("rival_price") / col("pack_size")).alias("rival_per_unit"),
        )
    )


def aggregate_sales_by_price_position(
    sale_lines: DataFrame,
    catalog: DataFrame,
    gaps: DataFrame,
    skus: DataFrame,
    valid_days: int = 14,
) -> DataFrame:
    """Aggregate sales by SKU and its price position in the latest run less than `valid_days` before the sale.

    The as-of join is implemented as an equi-join on time buckets of `valid_days` days. Each gap is
    valid in at most two buckets, and sale lines are pre-aggregated by day before the join.
    """

    def date_bucket(date_col: str) -> Column:
        return floor(unix_date(date_col) / valid_days)

    gap = col("gap_pct")
    run_date = col("run_date")
    next_run = lead(run_date).over(Window.partitionBy("sku").orderBy(run_date))
    price_positions = (
        join_lookup(
            gaps.filter(gap.isNotNull()), skus.dropna(subset="sku"), "title", "inner"
        )
        .groupBy("sku", "run_date")
        .agg(F.min(gap).alias("gap_pct"))
        .withColumn(
            "last_day", date_sub(least(next_run, date_add(run_date, valid_days)), 1)
        )
        .select(
            "sku",
            when(gap < 0, "undercut")
            .when(gap == 0, "level")
            .otherwise("cheapest")
            .alias("standing"),
            "run_date",
            "last_day",
            explode(sequence(date_bucket("run_date"), date_bucket("last_day"))).alias(
                "span"
            ),
        )
    )
    return (
        sale_lines.groupBy("product_id", col("op_date").cast("date").alias("day"))
        .agg(
            count("*").alias("n_lines"),
            F.sum("quantity").alias("quantity"),
            F.sum("amount").alias("amount"),
        )
        .join(catalog, "product_id")
        .withColumn("span", date_bucket("day"))
        .join(price_positions, ["sku", "span"])
        .filter(col("day").between(run_date, col("last_day")))
        .groupBy("sku", "standing")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            total("quantity", QUANTITY_TOTAL).alias("sold_qty"),
            total("amount", AMOUNT_TOTAL).alias("sold_amount"),
        )
    )
