"""Build the price report: each product's prices, gap, SKU and revenue, ordered by revenue descending.

A report has one row per product, with shop prices nested in `prices`. For storage, `flatten_report` explodes
it to one row per product and shop, so that manufacturers with different shops share one schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_prepend,
    asc,
    coalesce,
    col,
    collect_list,
    desc_nulls_last,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from pricelens.functions.money import gap_percent
from pricelens.functions.urls import fill_url
from pricelens.operators.prices import PRODUCT_KEY
from pricelens.operators.ranking import with_position
from pricelens.partitioning import join_lookup
from pricelens.settings import Shops, Site

PRODUCT_COLUMNS = ("report_date", *PRODUCT_KEY, "position", "sku", "revenue", "gap_pct")

ROW_SCHEMA = (
    "report_date date, manufacturer string, title string, position int, sku string, revenue bigint, "
    "gap_pct decimal(18,2), shop string, price decimal(12,2), is_cheapest boolean"
)


def join_sku_price(products: DataFrame, own_prices: DataFrame, site: Site) -> DataFrame:
    """Add the `refreshed_price` from our shop's product page for each `sku`, or null if there is none."""
    prices = own_prices.select(
        col("url").alias("sku_url"), col("price").alias("refreshed_price")
    )
    products_with_url = products.withColumn(
        "sku_url", fill_url(site.own_product_url, col("sku"))
    )
    return join_lookup(products_with_url, prices, "sku_url").drop("sku_url")


def report_order() -> list[Column]:
    """Return the report sort order: revenue descending with nulls last, then title."""
    return [desc_nulls_last("revenue"), asc("title")]


def rank_products(products: DataFrame, overall: str | None = None) -> DataFrame:
    """Rank products by `report_order` within each run and manufacturer, renaming `run_date` to `report_date`."""
    renamed = products.withColumnRenamed("run_date", "report_date")
    ranked = with_position(
        renamed, report_order(), within=["report_date", "manufacturer"], overall=overall
    )
    return ranked.withColumn("position", col("position").cast("int"))


def _competitor_quotes(shops: Shops) -> Column:
    return F.filter(
        "quotes", lambda quote: (quote.shop != shops.own) & quote.price.isNotNull()
    )


def build_report(gaps: DataFrame, title_facts: DataFrame, shops: Shops) -> DataFrame:
    """Build the ranked report from `compute_price_gaps` output and each title's `sku`, `revenue` and `refreshed_price`.

    The refreshed price replaces our logged price, even when null, and is used to determine the cheapest
    shop. The gap is not recomputed. `line` is a global row number across all manufacturers.
    """
    own_quote = struct(
        lit(shops.own).alias("shop"), col("refreshed_price").alias("price")
    )
    report_quotes = array_prepend(
        transform(
            _competitor_quotes(shops), lambda quote: quote.dropFields("raw_shop")
        ),
        own_quote,
    )
    flagged_quotes = transform(
        "shown",
        lambda quote: quote.withField(
            "is_cheapest", (quote.price == col("lowest")).eqNullSafe(True)
        ),
    )
    products = (
        join_lookup(gaps, title_facts, "title")
        .withColumn("shown", report_quotes)
        .withColumn("lowest", array_min("shown.price"))
        .select(
            "run_date",
            *PRODUCT_KEY,
            "sku",
            "revenue",
            "gap_pct",
            flagged_quotes.alias("prices"),
        )
    )
    return rank_products(products, overall="line").select(
        *PRODUCT_COLUMNS, "prices", "line"
    )


def flatten_report(report: DataFrame) -> DataFrame:
    """Flatten the report to its storage format of one row per product and shop."""
    return report.select(*PRODUCT_COLUMNS, inline("prices"))


def report_from_rows(flat_report: DataFrame) -> DataFrame:
    """Rebuild the nested report from stored `flatten_report` output."""
    return flat_report.groupBy(*PRODUCT_COLUMNS).agg(
        collect_list(struct("shop", "price", "is_cheapest")).alias("prices")
    )


def with_line_numbers(report: DataFrame) -> DataFrame:
    """Recompute the `line` column from `build_report`, which is not stored."""
    numbered = with_position(
        report.withColumnRenamed("position", "rank"),
        ["report_date", "manufacturer", "rank"],
    )
    return numbered.withColumnRenamed("position", "line").withColumnRenamed(
        "rank", "position"
    )


def compare_refreshed_prices(
    gaps: DataFrame, title_facts: DataFrame, shops: Shops
) -> DataFrame:
    """Compare our logged price and gap for each product with its `refreshed_price` and recomputed gap."""
    logged = col("own_price")
    refreshed = col("refreshed_price")
    own_quote = get(F.filter("quotes", lambda quote: quote.shop == shops.own), 0)
    own_raw_id = coalesce(own_quote.raw_shop, lit(shops.own))
    # As in `compute_price_gaps`, a competitor that matches our price is included only if it wins the tie-break.
    eligible_quotes = F.filter(
        _competitor_quotes(shops),
        lambda quote: (quote.price != refreshed) | (quote.raw_shop < own_raw_id),
    )
    outcome = (
        when(logged == refreshed, "same")
        .when(logged != refreshed, "changed")
        .when(logged.isNotNull(), "erased")
        .when(refreshed.isNotNull(), "gained")
        .otherwise("unpriced")
    )
    return join_lookup(gaps, title_facts, "title").select(
        *PRODUCT_KEY,
        "sku",
        logged.alias("logged_price"),
        "refreshed_price",
        col("gap_pct").alias("logged_gap_pct"),
        gap_percent(refreshed, array_min(eligible_quotes.price)).alias(
            "refreshed_gap_pct"
        ),
        outcome.alias("outcome"),
    )


def build_historical_reports(
    gaps: DataFrame, skus: DataFrame, revenue_by_run: DataFrame
) -> DataFrame:
    """Build a ranked report for every run in `compute_price_gaps` output, using revenue as of each run date."""
    gaps_with_sku = join_lookup(gaps, skus, "title")
    gaps_with_revenue = join_lookup(
        gaps_with_sku,
        revenue_by_run.select("run_date", "sku", "revenue"),
        ["run_date", "sku"],
    )
    value_cols = ["sku", "revenue", "own_price", "cheapest_shop", "gap_pct"]
    ranked = rank_products(
        gaps_with_revenue.select("run_date", *PRODUCT_KEY, *value_cols)
    )
    return ranked.select("report_date", *PRODUCT_KEY, "position", *value_cols)
