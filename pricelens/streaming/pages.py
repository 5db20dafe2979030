"""Streaming job that maintains the current offers for each fetched product page."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricelens.operators.extraction import (
    OFFERS_SCHEMA,
    current_copies,
    page_offers,
    parse_fetches,
)
from pricelens.operators.offers import offer_reject_reason
from pricelens.operators.page_readers import read_offers
from pricelens.settings import Shops, Site
from pricelens.sources.outputs import Output
from pricelens.streaming.files import catch_up
from pricelens.workspace import cached

REJECTS_SCHEMA = (
    "url string, fetch_id bigint, offer_pos int, reason string, price_text string"
)


def upsert_page_offers(
    offer_pages: DataFrame, output: Output, shops: Shops, site: Site
) -> DataFrame:
    """Upsert the offers from each page's latest fetch and return the valid ones.

    Each page is stored as one row, so a newer fetch replaces all its offers, even if it has none. Invalid
    offers from each batch's latest fetches are logged to the `offer_rejects` table.
    """
    fetches = parse_fetches(
        offer_pages.filter(col("html").isNotNull()),
        "url",
        read_offers,
        OFFERS_SCHEMA,
        site,
    )
    get_latest_fetches = partial(current_copies, keys=["url"])
    pages = output.batch_table("page_offers", fetches.schema, get_latest_fetches)
    rejects = output.batch_table("offer_rejects", REJECTS_SCHEMA, DataFrame.distinct)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(get_latest_fetches(batch_df).hint("rebalance")) as latest_df:
            pages.apply(batch_id, latest_df)
            invalid_df = (
                page_offers(latest_df)
                .withColumn("reason", offer_reject_reason(shops))
                .dropna(subset="reason")
            )
            rejects.apply(batch_id, invalid_df)

    catch_up(fetches, output.path("progress/page_offers"), write_batch)
    return page_offers(pages.read()).filter(offer_reject_reason(shops).isNull())
