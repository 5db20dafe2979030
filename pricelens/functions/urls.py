"""Page URL helpers. URLs are used as lookup keys into the page tables, so they are never escaped."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, greatest, lit, regexp_extract, when

from pricelens.settings import Site


def fill_url(template: str, value: Column) -> Column:
    """Substitute `value` for the template's `{}` placeholder; null if `value` is null."""
    prefix, placeholder, suffix = template.partition("{}")
    if not placeholder:
        raise ValueError(f"The URL template {template!r} has no {{}}")
    return concat(lit(prefix), value, lit(suffix))


def listing_url(manufacturer: Column, page: Column, site: Site) -> Column:
    """Build the URL of a listing page. The first page has no page parameter."""
    page_suffix = when(
        page > 1, concat(lit(site.page_parameter), page.cast("string"))
    ).otherwise("")
    return concat(fill_url(site.listing_url, manufacturer), page_suffix)


def parse_page_count(last_page_href: Column, site: Site) -> Column:
    """Parse the page count from a last-page link, defaulting to 1 if the link is missing or has no valid number."""
    page_number = regexp_extract(
        last_page_href, f"{re.escape(site.page_parameter)}([0-9]+)", 1
    )
    return greatest(page_number.try_cast("int"), lit(1))
