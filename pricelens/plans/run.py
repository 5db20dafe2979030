"""Shared job context: input tables, output location and common transformations."""

from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricelens.functions.dates import day
from pricelens.operators import extraction, prices, sales
from pricelens.plans.stored_pages import PageStore
from pricelens.session import run_concurrently
from pricelens.settings import SalesSource, Settings
from pricelens.sources.inputs import Inputs, SalesTables
from pricelens.sources.outputs import Output
from pricelens.sources.sales_database import (
    JdbcSource,
    FileSource,
    SourceNameMapping,
    resolve_source,
    read_source,
)
from pricelens.sources.schemas import PAGE_KEYS
from pricelens.workspace import new_scratch_path


class RunContext:
    """Per-job access to a directory of input tables. Tables are read lazily."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings):
        self.spark = spark
        self.settings = settings
        self._data_dir = data_dir
        self.inputs = Inputs(
            spark, data_dir, settings.input_format, settings.input_paths
        )

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        use_sales_source = (
            name in SalesTables._fields and self.settings.sales_source != SalesSource()
        )
        return getattr(self.sales, name) if use_sales_source else self.inputs.read(name)

    @cached_property
    def output(self) -> Output:
        """The job's output location."""
        return Output(
            self.spark,
            self.settings.output_dir or new_scratch_path(self.spark, "output"),
            self.settings.compact,
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as the run date's partition of an output table and read it back."""
        return self.output.write_day(name, df, self.settings.run_date)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Like `write`, but write several tables concurrently, using each keyword as the table name."""
        writes = (
            partial(self.output.write_day, name, df, self.settings.run_date)
            for name, df in tables.items()
        )
        return run_concurrently(self.spark, *writes)

    def page_table(self, kind: str) -> DataFrame:
        """Read the fetches for one page kind, from the page store if one is configured."""
        if self.settings.page_store_dir:
            return PageStore(
                Output(self.spark, self.settings.page_store_dir)
            ).page_table(kind)
        return self.table(f"{kind}_pages")

    @cached_property
    def pages(self) -> dict[str, DataFrame]:
        """The four page tables, keyed by kind."""
        return {kind: self.page_table(kind) for kind in PAGE_KEYS}

    def sales_source(self) -> tuple[FileSource | JdbcSource, SourceNameMapping]:
        """Resolve the sales source and its name mapping."""
        return resolve_source(
            self.settings.sales_source,
            FileSource(self._data_dir, self.settings.input_format),
        )

    @cached_property
    def sales(self) -> SalesTables:
        """The five sales tables, read from `sales_source` if configured, otherwise from the inputs."""
        if self.settings.sales_source == SalesSource():
            return self.inputs.sales()
        return read_source(self.spark, *self.sales_source())

    @cached_property
    def offer_log(self) -> DataFrame:
        """The offers from all previous runs."""
        return self.table("offer_log")

    @cached_property
    def first_date(self) -> date | None:
        """The date of the earliest logged run, if any."""
        return self.offer_log.agg(F.min("run_date")).first()[0]

    @cached_property
    def latest_date(self) -> date | None:
        """The date of the latest logged run, if any."""
        return prices.get_latest_run_date(self.offer_log)

    def latest_offers(self) -> DataFrame:
        """Return the offers from the latest logged run."""
        return self.offer_log.filter(col("run_date") == day(self.latest_date))

    def listings(self) -> DataFrame:
        """Return the parsed listing pages."""
        return extraction.parse_listing_pages(
            self.page_table("listing"), self.settings.site
        )

    def offer_pages(self) -> DataFrame:
        """Return the parsed product pages."""
        return extraction.parse_offer_pages(
            self.page_table("offer"), self.settings.site
        )

    def own_prices(self) -> DataFrame:
        """Return the `price` for each own-shop `url`."""
        return extraction.own_prices(
            self.page_table("shop"), self.settings.site
        ).select("url", "price")

    def skus(self) -> DataFrame:
        """Return the `title` to `sku` mapping from search results, excluding titles without a SKU."""
        hits = extraction.extract_search_hits(
            self.page_table("search"), self.settings.site
        )
        return hits.select("title", "sku").dropna(subset="sku")

    def gaps(self, offers: DataFrame) -> DataFrame:
        """Compute the price gap per run and product in `offers`."""
        return prices.compute_price_gaps(
            prices.get_shop_prices(offers, self.settings.shops), self.settings.shops
        )

    def revenue(self, as_of: date | None) -> DataFrame:
        """Compute year-to-date revenue per SKU up to `as_of`."""
        return sales.revenue_by_sku(
            sales.compute_net_sales(self.sales, as_of, self.settings.kinds)
        )

    def title_revenue(self, as_of: date | None) -> DataFrame:
        """Return `skus` with `revenue`, so products can join on title instead of the often-null SKU."""
        return sales.join_revenue(self.skus(), self.revenue(as_of))
