"""Individual offer collection steps that show inputs alongside outputs, for debugging incorrect prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, posexplode, size

from pricelens.functions import text
from pricelens.functions.urls import fill_url
from pricelens.operators import extraction, listings, offers, page_store
from pricelens.partitioning import join_lookup
from pricelens.plans.collection.jobs import collect_crawl_offers, crawl_listings
from pricelens.plans.run import RunContext
from pricelens.settings import DEFAULTS, Settings


def scan_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show the current snapshot of every stored page, decoded as text."""
    return page_store.decode_latest_snapshots(
        page_store.union_page_tables(RunContext(spark, data_dir, settings).pages)
    )


def manufacturer_seeds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show the seed URL of each manufacturer's listing."""
    return listings.build_seed_urls(
        RunContext(spark, data_dir, settings).table("manufacturers"), settings.site
    )


def listing_page_count(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show the page count declared on each stored listing page."""
    return RunContext(spark, data_dir, settings).listings().select("url", "page_count")


def clean_title(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show the text fragments in each product cell and the resulting cleaned title."""
    pages = RunContext(spark, data_dir, settings).listings()
    cells = pages.select("url", posexplode("cells.pieces").alias("index", "pieces"))
    title = text.clean_title(col("pieces")).alias("title")
    return cells.select(
        col("url").alias("page_url"), (col("index") + 1).alias("pos"), "pieces", title
    )


def attach_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show each listed product with its page's offer count, or null if the page isn't stored."""
    pages = crawl_listings(RunContext(spark, data_dir, settings)).product_pages
    return pages.withColumn("n_offers", array_size("offers")).drop(
        "fetched_at", "offers"
    )


def pages_with_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show the product pages that have at least one offer, with their current fetch ID."""
    pages = offers.filter_products_with_offers(
        RunContext(spark, data_dir, settings).offer_pages()
    )
    return pages.select("url", "fetch_id", size("offers").alias("n_offers"))


def shop_from_onclick(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show each offer's `onclick` handler and the shop parsed from it."""
    offers_df = extraction.page_offers(
        RunContext(spark, data_dir, settings).offer_pages()
    )
    return offers_df.select("url", "offer_pos", "onclick", "shop")


def parse_euro_price(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show each offer's price text and the price parsed from it."""
    offers_df = extraction.page_offers(
        RunContext(spark, data_dir, settings).offer_pages()
    )
    return offers_df.select("url", "offer_pos", "price_text", "listed_price")


def to_price(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show each amount extracted from the own-shop pages and the price parsed from it."""
    prices = extraction.own_prices(
        RunContext(spark, data_dir, settings).page_table("shop"), settings.site
    )
    return prices.dropna(subset="amount").select("url", "amount", "price")


def route_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show the valid offers: competitor offers with their price, and own offers with their price lookup URL."""
    pages = crawl_listings(RunContext(spark, data_dir, settings)).product_pages
    own_offers = offers.get_linked_own_offers(pages, settings.shops)
    return offers.get_competitor_offers(pages, settings.shops).unionByName(
        own_offers, allowMissingColumns=True
    )


def resolve_own_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show the own offers on product pages, priced from the pages they link to."""
    run = RunContext(spark, data_dir, settings)
    linked_offers = offers.get_linked_own_offers(
        crawl_listings(run).product_pages, settings.shops
    )
    return offers.join_own_prices(linked_offers, run.own_prices())


def fill_missing_own_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show the fallback own offers for products with only competitor offers, priced from a title search."""
    run = RunContext(spark, data_dir, settings)
    fallback_offers = offers.build_searched_own_offers(
        crawl_listings(run).product_pages, settings.shops, settings.site
    )
    return offers.join_own_prices(fallback_offers, run.own_prices())


def union_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show the union of competitor, linked and fallback offers that feeds the report."""
    run = RunContext(spark, data_dir, settings)
    offers_df = collect_crawl_offers(run, crawl_listings(run), run.own_prices())
    return offers_df.select("manufacturer", "title", "url", "shop", "price")


def extract_sku_hits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show every hit in each current search response, numbered in page order."""
    searches = extraction.extract_search_hits(
        RunContext(spark, data_dir, settings).page_table("search"), settings.site
    )
    hits = searches.select("title", posexplode("hits").alias("index", "hit"))
    return hits.select("title", (col("index") + 1).alias("hit_pos"), "hit")


def first_hit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show the title and SKU for each search that returned a SKU."""
    return RunContext(spark, data_dir, settings).skus()


def build_urls(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show the listing, title search and SKU page URLs for each product in the offer log."""
    run = RunContext(spark, data_dir, settings)
    site = settings.site
    return join_lookup(
        run.offer_log.select("manufacturer", "title").distinct(), run.skus(), "title"
    ).select(
        "manufacturer",
        "title",
        fill_url(site.listing_url, col("manufacturer")).alias("listing_url"),
        fill_url(site.own_search_url, col("title")).alias("search_url"),
        fill_url(site.own_product_url, col("sku")).alias("sku_url"),
    )
