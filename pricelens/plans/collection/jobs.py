"""Jobs that process stored pages without making network requests."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricelens.functions.dates import day
from pricelens.operators import collection_audit, extraction, layouts, listings, offers
from pricelens.plans.run import RunContext
from pricelens.plans.stored_pages import PageStore
from pricelens.session import run_concurrently
from pricelens.settings import DEFAULTS, Settings
from pricelens.sources.schemas import PAGE_KEYS
from pricelens.workspace import materialize


class Crawl(NamedTuple):
    """Parsed pages reachable from a manufacturer list, materialized so that each is parsed only once."""

    manufacturers: DataFrame
    listings: DataFrame
    product_pages: DataFrame


def crawl_listings(run: RunContext) -> Crawl:
    """Resolve each manufacturer's listing pages and the product pages they link to."""
    manufacturers = run.table("manufacturers")
    listing_pages = materialize(run.listings())
    products = listings.get_listed_products(
        manufacturers, listing_pages, run.settings.site
    )
    return Crawl(
        manufacturers,
        listing_pages,
        materialize(offers.join_offer_pages(products, run.offer_pages())),
    )


def collect_crawl_offers(
    run: RunContext, crawl: Crawl, own_prices: DataFrame
) -> DataFrame:
    """Return the priced offers from the crawl's product pages."""
    return offers.collect_offers(
        crawl.product_pages, own_prices, run.settings.shops, run.settings.site
    )


def _collect_crawl_rejects(
    run: RunContext, crawl: Crawl, offers_df: DataFrame, each_page: bool = False
) -> DataFrame:
    listing_rejects = collection_audit.listing_rejects(
        crawl.manufacturers, crawl.listings, run.settings.site, each_page
    )
    return listing_rejects.unionByName(
        collection_audit.offer_rejects(
            crawl.product_pages, offers_df, run.settings.shops
        )
    )


def write_offers(run: RunContext) -> tuple[DataFrame, DataFrame]:
    """Write `offers` and `rejects` for the run date. Return the written offers and the parsed own prices for reuse."""
    crawl, own_prices = run_concurrently(
        run.spark, lambda: crawl_listings(run), lambda: materialize(run.own_prices())
    )
    offers_df = run.write("offers", collect_crawl_offers(run, crawl, own_prices))
    run.write("rejects", _collect_crawl_rejects(run, crawl, offers_df))
    return offers_df, own_prices


def collect_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Collect every shop's price for every listed product. Writes `offers` and `rejects`.

    Returns one row per listed product and valid offer. `origin` is `listed` for a competitor's price, `own_page`
    for an own offer priced from its linked page, and `own_search` for the fallback own offer added at
    `offer_pos` 0 when the site shows none.
    """
    offers_df, _ = write_offers(RunContext(spark, data_dir, settings))
    return offers_df


def log_collected_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the run date's offers to `offer_log`, using the schema expected by the price history jobs.

    An offer's observation time is the fetch time of its product page. Rerunning a date overwrites its rows.
    """
    run = RunContext(spark, data_dir, settings)
    crawl = crawl_listings(run)
    entries = offers.build_offer_log_entries(
        collect_crawl_offers(run, crawl, run.own_prices()), crawl.product_pages
    )
    return run.write("offer_log", entries).withColumn(
        "run_date", day(settings.run_date)
    )


def extraction_rejects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each page, cell and offer that collection skips or cannot price, with the reason. Writes `rejects`.

    Returns one row per `reason`, `url` and `pos`, regardless of how many products reference it. `pos` is the cell
    or offer position, or 0 for a whole page, and `raw` is the rejected text.
    """
    run = RunContext(spark, data_dir, settings)
    crawl = crawl_listings(run)
    return run.write(
        "rejects",
        _collect_crawl_rejects(
            run,
            crawl,
            collect_crawl_offers(run, crawl, run.own_prices()),
            each_page=True,
        ),
    )


def listing_frontier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List all listing page URLs, based on the page count on each manufacturer's first page.

    Returns one row per manufacturer and page, with a `stored` flag indicating whether a snapshot exists. The page
    count defaults to 1 if the first page or its count is missing.
    """
    run = RunContext(spark, data_dir, settings)
    return listings.build_crawl_frontier(
        run.table("manufacturers"),
        materialize(run.listings().drop("cells")),
        settings.site,
    )


def all_listing_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the products across each manufacturer's listing pages. Writes `products` and `listing_rejects`.

    `page` and `pos` preserve the site's order. Missing pages and cells without a link are reported and
    skipped. Stored pages beyond the declared page count are ignored.
    """
    run = RunContext(spark, data_dir, settings)
    manufacturers = run.table("manufacturers")
    listing_pages = materialize(run.listings())
    products, _ = run.write_all(
        products=listings.get_listed_products(
            manufacturers, listing_pages, settings.site
        ),
        listing_rejects=collection_audit.listing_rejects(
            manufacturers, listing_pages, settings.site
        ),
    )
    return products


def extract_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the title and link of every product cell on every stored listing page.

    Returns one row per page and cell, including pages not reachable from any manufacturer. `url` is null for a
    cell without its own link.
    """
    cells = extraction.extract_product_cells(
        RunContext(spark, data_dir, settings).listings()
    )
    return cells.select("page_url", "pos", "title", "url")


def extract_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the shop, price text and link of every offer on every stored product page.

    Returns one row per page and offer table, using only the table's first body row. Links are resolved to
    absolute URLs; the price text is left unchanged.
    """
    offers_df = extraction.page_offers(
        RunContext(spark, data_dir, settings).offer_pages()
    )
    return offers_df.select("url", "offer_pos", "shop", "price_text", "href")


def parse_offer_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each offer's price text into its listed price and optional strikethrough price.

    `15,99 € 12,49 €` is listed at 12.49 with an old price of 15.99. Unparseable prices are null.
    """
    offers_df = extraction.page_offers(
        RunContext(spark, data_dir, settings).offer_pages()
    )
    return offers_df.select(
        "url", "offer_pos", "shop", "href", "listed_price", "old_price"
    )


def extract_own_price(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the price from each stored own-shop page, along with the extraction rule that matched.

    `rule` is 1 for a product's special price, 2 for its regular price, 3 for the first search result's price, and
    null if the page has no price.
    """
    pages = RunContext(spark, data_dir, settings).page_table("shop")
    return extraction.own_prices(pages, settings.site).select("url", "rule", "price")


def lookup_sku(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the hits from each title's stored search response, using the first hit as its SKU.

    Hits are not trimmed. A title whose search failed or returned no results has no hits and a null SKU.
    """
    return extraction.extract_search_hits(
        RunContext(spark, data_dir, settings).page_table("search"), settings.site
    )


def extraction_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the products or offers on each stored page to help detect empty pages.

    Returns one row per listing or product page with a current snapshot. Counts include invalid cells
    and offers.
    """
    run = RunContext(spark, data_dir, settings)
    return extraction.count_extracted_items(run.listings(), run.offer_pages())


def pending_fetches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the required pages and searches that are missing from the page store. Writes `pending_fetches`.

    `target` is a URL, or a title when `kind` is `search`, and `n_failed` counts the failed attempts. Fetching
    these may reveal more required pages, so repeat until the list stops changing.
    """
    run = RunContext(spark, data_dir, settings)
    crawl = crawl_listings(run)
    frontier = listings.build_crawl_frontier(
        crawl.manufacturers, crawl.listings, settings.site
    )
    required = collection_audit.required_pages(
        frontier, crawl.product_pages, run.skus(), settings.shops, settings.site
    )
    return run.write(
        "pending_fetches", collection_audit.pending_fetches(required, run.pages)
    )


def report_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the pages and products per manufacturer that reach each stage of the report pipeline.

    Includes declared and stored pages, distinct listed and reported titles, and separate counts of the
    reported titles that have an own price, a competitor's price and a SKU.
    """
    run = RunContext(spark, data_dir, settings)
    crawl = crawl_listings(run)
    offers_df = collect_crawl_offers(run, crawl, run.own_prices())
    page_counts = collection_audit.page_coverage(
        crawl.manufacturers, crawl.listings, settings.site
    )
    title_counts = collection_audit.title_coverage(
        crawl.product_pages, offers_df, run.skus(), settings.shops
    )
    return page_counts.join(title_counts, "manufacturer", "left").fillna(0)


def own_feed_mismatches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find own offers whose price on the comparison site differs from the own-shop price.

    A mismatch suggests a stale product feed. A positive `difference` means that the comparison site's price
    is the higher one.
    """
    run = RunContext(spark, data_dir, settings)
    return offers.find_feed_mismatches(
        extraction.page_offers(run.offer_pages()), run.own_prices(), settings.shops
    )


def promotion_depth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the frequency and depth of each shop's advertised discounts.

    An offer is promoted if its strikethrough price exceeds its listed price. Discounts are fractions of the former.
    """
    offers_df = extraction.page_offers(
        RunContext(spark, data_dir, settings).offer_pages()
    )
    return offers.compute_promotion_depth(offers_df, settings.shops)


def layout_drift_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group the stored pages by layout and flag unknown layouts from which nothing is extracted.

    A site redesign breaks price extraction silently, so monitor for a `status` of `drifted`. Returns one row
    per page kind and set of layout elements, with an example page and the elements that are new.
    """
    return layouts.classify_layout_groups(
        layouts.extract_page_layouts(
            RunContext(spark, data_dir, settings).pages, settings.site
        )
    )


def ingest_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the fetches in the input directory into the page store and return a summary of every stored page.

    Maintains `page_store` and `fetch_ledger`, and writes pages with no successful fetch to
    `failed_pages`. Ingestion is idempotent and independent of load order.
    """
    run = RunContext(spark, data_dir, settings)
    store = PageStore(run.output)
    store.upsert({kind: run.table(f"{kind}_pages") for kind in PAGE_KEYS})
    pages = store.describe()
    run.write(
        "failed_pages",
        pages.filter(col("fetch_id").isNull()).select("kind", "page_key", "n_failed"),
    )
    return pages
