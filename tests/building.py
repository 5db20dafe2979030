"""Builders for small input tables and HTML pages. All test data is synthetic."""

import itertools
import uuid
from datetime import date, datetime, time
from decimal import Decimal
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelens.sources.schemas import SCHEMAS

RUN_DATE = date(2024, 6, 15)
FETCHED_AT = datetime(2024, 6, 15, 3)
OPERATION_TYPES = [
    (50, "invoice"),
    (45, "till"),
    (64, "credit note"),
    (73, "refund"),
    (99, None),
]

_fetch_ids = itertools.count(1)


def _to_arrow_table(schema: str, records: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = [
        [record[index] for record in records] for index in range(len(arrow_schema))
    ]
    for index, field in enumerate(arrow_schema):
        if pa.types.is_decimal(field.type):
            columns[index] = [
                None if value is None else Decimal(str(value))
                for value in columns[index]
            ]
    return pa.table(columns, schema=arrow_schema)


def make_dataframe(spark: SparkSession, schema: str, records: list[tuple]) -> DataFrame:
    """Build a DataFrame from `records`. `schema` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        _to_arrow_table(schema, records), StructType.fromDDL(schema)
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Append a Parquet file to each given input table in `folder`, and create any other missing tables empty."""
    for name, schema in SCHEMAS.items():
        path = folder / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                _to_arrow_table(schema, tables.get(name, [])),
                path / f"{uuid.uuid4().hex}.parquet",
            )
    return str(folder)


def offer(
    title,
    shop,
    price,
    run=RUN_DATE,
    manufacturer="acme",
    url=None,
    seen=None,
    logged=None,
) -> tuple:
    """Build an `offer_log` row."""
    seen = seen or datetime.combine(run, time(3))
    return (
        manufacturer,
        title,
        url or f"https://compare.example/p/{title}",
        shop,
        price,
        run,
        seen,
        logged or seen,
    )


def make_fetch_row(
    key: str,
    html: str | bytes | None,
    fetched_at: datetime = FETCHED_AT,
    fetch_id: int | None = None,
) -> tuple:
    """Build a row for a `<kind>_pages` table."""
    return fetch_id or next(_fetch_ids), key, fetched_at, html


def listing_url(manufacturer: str, page: int | str = 1) -> str:
    return f"https://compare.example/search/{manufacturer}.html?" + (
        "" if page == 1 else f"page={page}"
    )


def make_listing_page(
    *products: tuple[str, str | None], last: int | str | None = None
) -> str:
    """Build a listing page from (title, url) pairs. Products without a URL get no link."""
    escaped_products = ((escape(title), url) for title, url in products)
    cells = (
        f'<a href="{url}">{title}</a>' if url else f"<b>{title}</b>"
        for title, url in escaped_products
    )
    table_rows = "".join(
        f'<tr><td class="vp_list_title">{cell}</td></tr>' for cell in cells
    )
    last_page_link = (
        ""
        if last is None
        else f'<a title="paskutinis puslapis" href="?page={last}">last</a>'
    )
    return f"<table>{table_rows}</table>{last_page_link}"


def make_offer_table(
    shop: str | None, price_text: str, href: str = "https://shop.example/o"
) -> str:
    """Build the HTML for one offer on the comparison site."""
    handler = f""" onclick="clickShop('{shop}')\"""" if shop else ""
    link = f'<a{handler} href="{href}">{price_text}</a>'
    return f'<table itemprop="offers"><tbody><tr><td></td><td></td><td>{link}</td></tr></tbody></table>'


def make_product_page(amount: str, special_price: str | None = None) -> str:
    """Build the HTML for an own-shop product page."""
    special_html = (
        ""
        if special_price is None
        else f'<span></span><span data-price-amount="{special_price}"></span>'
    )
    price_html = (
        f'<span><span data-price-amount="{amount}">{special_html}</span></span>'
    )
    return f'<div class="product-info-main"><div>{price_html}</div></div>'


def make_search_result(amount: str) -> str:
    """Build the HTML for one own-shop search result."""
    price_html = f'<span><span><span></span><span data-price-amount="{amount}"></span></span></span>'
    return f'<li class="item product product-item"><div><div></div><div><div></div><div>{price_html}</div></div></div></li>'


def make_sku_search_response(*skus: str) -> str:
    """Build the HTML response to a SKU search."""
    table_rows = "".join(f"<tr><td><a>{sku}</a></td></tr>" for sku in skus)
    return f'<table class="t_availability"><tr><th>Code</th></tr>{table_rows}</table>'
