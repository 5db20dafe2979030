"""Audit a collection run: rejected records, pending fetches and report coverage."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    size,
    when,
)

from pricelens.functions.urls import fill_url
from pricelens.operators.extraction import page_offers
from pricelens.operators.listings import (
    build_crawl_frontier,
    get_listed_cells,
    find_missing_page_ranges,
    get_page_counts,
    get_stored_pages,
)
from pricelens.operators.offers import (
    offer_reject_reason,
    get_own_offers,
    filter_products_with_offers,
)
from pricelens.partitioning import join_lookup
from pricelens.settings import Shops, Site
from pricelens.sources.schemas import PAGE_KEYS


def _select_rejects(
    df: DataFrame,
    reason: Column,
    url_col: str,
    pos_col: str | None = None,
    raw: str | None = None,
):
    """Select the rows with a non-null `reason`, projected to the rejects table schema."""
    return df.select(
        reason.alias("reason"),
        col(url_col).alias("url"),
        (col(pos_col) if pos_col else lit(0)).alias("pos"),
        (col(raw) if raw else lit(None).cast("string")).alias("raw"),
    ).filter(col("reason").isNotNull())


def listing_rejects(
    manufacturers: DataFrame, listings: DataFrame, site: Site, per_page: bool = False
) -> DataFrame:
    """Return rejects for expected listing pages that aren't stored and for product cells without a link.

    A malformed pagination link can imply billions of pages. Unless `per_page` is set, consecutive missing pages
    are therefore collapsed into one row, with the first page's `url` and, for multiple pages, the range as `raw`.
    """
    if per_page:
        missing = (
            build_crawl_frontier(manufacturers, listings, site)
            .filter("NOT stored")
            .withColumn("pages", lit(None))
        )
    else:
        page_range = when(
            col("first") < col("last"), format_string("pages %d to %d", "first", "last")
        )
        missing = find_missing_page_ranges(manufacturers, listings, site).withColumn(
            "pages", page_range
        )
    cell_reason = when(col("url").isNull(), "cell_without_link")
    return _select_rejects(
        missing, lit("missing_listing_page"), "url", raw="pages"
    ).unionByName(
        _select_rejects(
            get_listed_cells(manufacturers, listings, site),
            cell_reason,
            "page_url",
            "pos",
            "title",
        )
    )


def offer_rejects(
    product_pages: DataFrame, offers: DataFrame, shops: Shops
) -> DataFrame:
    """Return deduplicated rejects for missing or empty product pages, invalid offers and unpriced own offers."""
    page_reason = when(col("offers").isNull(), "missing_offer_page").when(
        size("offers") == 0, "no_offers"
    )
    own_price_reason = when(
        (col("shop") == shops.own) & col("price").isNull(), "no_own_price"
    )
    return (
        _select_rejects(product_pages, page_reason, "url")
        .unionByName(
            _select_rejects(
                page_offers(product_pages),
                offer_reject_reason(shops),
                "url",
                "offer_pos",
                "price_text",
            )
        )
        .unionByName(_select_rejects(offers, own_price_reason, "url", "offer_pos"))
        .distinct()
    )


def required_pages(
    listing_urls: DataFrame,
    product_pages: DataFrame,
    skus: DataFrame,
    shops: Shops,
    site: Site,
) -> DataFrame:
    """Return the distinct `kind` and `target` of every page and search that a run requires."""
    titles = filter_products_with_offers(product_pages).select("title").distinct()
    sources = [
        ("listing", listing_urls, col("url")),
        ("offer", product_pages, col("url")),
        ("search", titles, col("title")),
        ("shop", get_own_offers(product_pages, shops, site), col("price_url")),
        (
            "shop",
            skus.join(titles, "title", "left_semi"),
            fill_url(site.own_product_url, col("sku")),
        ),
    ]
    targets = (
        df.select(lit(kind).alias("kind"), target.alias("target"))
        for kind, df, target in sources
    )
    return reduce(DataFrame.unionByName, targets).dropna(subset="target").distinct()


def pending_fetches(
    required: DataFrame, page_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the `required_pages` that have no successful fetch, with the number of failed attempts."""
    attempts = (
        table.select(
            lit(kind).alias("kind"),
            col(PAGE_KEYS[kind]).alias("target"),
            when(col("html").isNull(), col("fetch_id")).alias("failed_id"),
        )
        for kind, table in page_tables.items()
    )
    fetch_status = (
        reduce(DataFrame.unionByName, attempts)
        .groupBy("kind", "target")
        .agg(
            bool_or(col("failed_id").isNull()).alias("stored"),
            count_distinct("failed_id").alias("n_failed"),
        )
    )
    return (
        required.join(fetch_status, ["kind", "target"], "left")
        .fillna({"stored": False, "n_failed": 0})
        .filter(~col("stored"))
        .drop("stored")
    )


def page_coverage(
    manufacturers: DataFrame, listings: DataFrame, site: Site
) -> DataFrame:
    """Count the expected and stored listing pages per manufacturer."""
    expected = get_page_counts(manufacturers, listings, site).select(
        "manufacturer", col("page_count").cast("bigint").alias("n_pages")
    )
    stored = get_stored_pages(manufacturers, listings, site).groupBy("manufacturer")
    return expected.join(
        stored.agg(count("*").alias("n_pages_stored")), "manufacturer", "left"
    ).fillna(0)


def title_coverage(
    products: DataFrame, offers: DataFrame, skus: DataFrame, shops: Shops
) -> DataFrame:
    """Count the distinct titles per manufacturer that are listed, reported, priced and matched to a SKU."""
    is_own = col("shop") == shops.own
    has_price = col("price").isNotNull()
    is_reported = col("reported")
    titles = (
        products.select("manufacturer", "title")
        .unionByName(
            offers.select("manufacturer", "title", "shop", "price"),
            allowMissingColumns=True,
        )
        .groupBy("manufacturer", "title")
        .agg(
            bool_or(col("shop").isNotNull()).alias("reported"),
            bool_or(has_price & is_own).alias("own_priced"),
            bool_or(has_price & ~is_own).alias("rival_priced"),
        )
    )
    return (
        join_lookup(titles, skus, "title")
        .groupBy("manufacturer")
        .agg(
            count("*").alias("n_listed"),
            count_if(is_reported).alias("n_reported"),
            count_if("own_priced").alias("n_own_priced"),
            count_if("rival_priced").alias("n_rival_priced"),
            count_if(is_reported & col("sku").isNotNull()).alias("n_with_sku"),
        )
    )
