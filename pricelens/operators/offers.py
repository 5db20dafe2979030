"""Build one priced offer per product and shop from listed products and parsed pages.

The comparison site is the price source for competitors only. Own-shop prices are read from the
shop's own pages, because the feed shown on the comparison site may be stale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exists, lit, size, when

from pricelens.functions.text import shop_from_onclick
from pricelens.functions.urls import fill_url
from pricelens.operators.extraction import page_offers
from pricelens.operators.prices import PRODUCT_KEY, shop_display_name
from pricelens.partitioning import join_lookup
from pricelens.settings import Shops, Site

OFFER_KEY = ("manufacturer", "page", "pos", "title", "url", "offer_pos", "shop")


def join_offer_pages(products: DataFrame, offer_pages: DataFrame) -> DataFrame:
    """Add `offers` and `fetched_at` from each product's parsed page, or nulls if the page is missing."""
    return join_lookup(products, offer_pages, "url").select(
        *products.columns, "fetched_at", "offers"
    )


def filter_products_with_offers(product_pages: DataFrame) -> DataFrame:
    """Keep products with at least one offer. All others are excluded from the report."""
    return product_pages.filter(size("offers") > 0)


def offer_reject_reason(shops: Shops) -> Column:
    """Return the reject reason for a `page_offers` row, or null if valid. Own-shop offers need no listed price."""
    is_missing_price = (col("shop") != shops.own) & col("listed_price").isNull()
    return when(col("shop").isNull(), "no_shop").when(is_missing_price, "bad_price")


def get_competitor_offers(product_pages: DataFrame, shops: Shops) -> DataFrame:
    """Return valid competitor offers at their listed price."""
    offers = page_offers(product_pages).filter(
        (col("shop") != shops.own) & col("listed_price").isNotNull()
    )
    return offers.select(
        *OFFER_KEY, col("listed_price").alias("price"), lit("listed").alias("origin")
    )


def get_linked_own_offers(product_pages: DataFrame, shops: Shops) -> DataFrame:
    """Return own-shop offers, using each offer's link as the `price_url` for the price lookup."""
    own_offers = page_offers(product_pages).filter(col("shop") == shops.own)
    return own_offers.select(
        *OFFER_KEY, col("href").alias("price_url"), lit("own_page").alias("origin")
    )


def build_searched_own_offers(
    product_pages: DataFrame, shops: Shops, site: Site
) -> DataFrame:
    """Build an own-shop offer for each product offered only by other shops, with a title search as `price_url`."""
    has_own_offer = exists(
        "offers", lambda offer: shop_from_onclick(offer.onclick).eqNullSafe(shops.own)
    )
    return (
        filter_products_with_offers(product_pages)
        .filter(~has_own_offer)
        .withColumns({"offer_pos": lit(0), "shop": lit(shops.own)})
        .select(
            *OFFER_KEY,
            fill_url(site.own_search_url, col("title")).alias("price_url"),
            lit("own_search").alias("origin"),
        )
    )


def get_own_offers(product_pages: DataFrame, shops: Shops, site: Site) -> DataFrame:
    """Return the union of linked and search-based own-shop offers."""
    return get_linked_own_offers(product_pages, shops).unionByName(
        build_searched_own_offers(product_pages, shops, site)
    )


def join_own_prices(offers: DataFrame, own_prices: DataFrame) -> DataFrame:
    """Left join own-shop offers to their prices on `price_url`. Unmatched offers get a null price."""
    prices = own_prices.select(col("url").alias("price_url"), "price")
    return join_lookup(offers, prices, "price_url").select(
        *OFFER_KEY, "price", "origin"
    )


def collect_offers(
    product_pages: DataFrame, own_prices: DataFrame, shops: Shops, site: Site
) -> DataFrame:
    """Return all offers for the products, with raw shop IDs. `origin` identifies the source of each price."""
    own_offers = join_own_prices(get_own_offers(product_pages, shops, site), own_prices)
    return get_competitor_offers(product_pages, shops).unionByName(own_offers)


def build_offer_log_entries(offers: DataFrame, product_pages: DataFrame) -> DataFrame:
    """Convert `collect_offers` rows to log entries.

    `seen_at` is the fetch time of the offer's page; `logged_at` is the latest fetch time of any page with offers.
    """
    fetch_times = product_pages.groupBy("url").agg(F.max("fetched_at").alias("seen_at"))
    logged_at = (
        filter_products_with_offers(product_pages)
        .select(F.max("fetched_at"))
        .scalar()
        .alias("logged_at")
    )
    return join_lookup(offers, fetch_times, "url").select(
        *PRODUCT_KEY, "url", "shop", "price", "seen_at", logged_at
    )


def find_feed_mismatches(
    offers: DataFrame, own_prices: DataFrame, shops: Shops
) -> DataFrame:
    """Return own-shop `page_offers` rows whose listed price differs from the price on the linked page."""
    page_prices = own_prices.select(
        col("url").alias("href"), col("price").alias("page_price")
    )
    return (
        join_lookup(
            offers.filter(col("shop") == shops.own), page_prices, "href", "inner"
        )
        .filter(col("listed_price") != col("page_price"))
        .withColumn("difference", col("listed_price") - col("page_price"))
        .select("url", "offer_pos", "href", "listed_price", "page_price", "difference")
    )


def compute_promotion_depth(offers: DataFrame, shops: Shops) -> DataFrame:
    """Count each shop's `page_offers` with a higher strikethrough price, and summarize the discount rates."""
    listed_price = col("listed_price")
    old_price = col("old_price")
    discount = when(
        old_price > listed_price,
        (old_price - listed_price).cast("double") / old_price.cast("double"),
    )
    return (
        offers.filter(col("shop").isNotNull() & (listed_price > 0))
        .select(shop_display_name(shops).alias("shop"), discount.alias("discount"))
        .groupBy("shop")
        .agg(
            count("*").alias("n_offers"),
            count("discount").alias("n_promoted"),
            avg("discount").alias("mean_discount"),
            F.max("discount").alias("max_discount"),
        )
    )
