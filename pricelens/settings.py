"""Retailer, site and run configuration."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, is_dataclass, replace
from datetime import date


@dataclass(frozen=True)
class Shops:
    """The retailer's own shop, display names for raw shop ids, and the competitors to list first."""

    own: str = "home"
    aliases: Mapping[str, str] = field(
        default_factory=lambda: {"tango": "beta", "lima": "gamma"}
    )
    preferred: tuple[str, ...] = ("bravo", "beta", "gamma", "alpha")

    def __post_init__(self):
        if self.aliases.get(self.own, self.own) != self.own:
            raise ValueError(
                f"The own shop {self.own!r} cannot be shown under another name"
            )

    @property
    def leading(self) -> tuple[str, ...]:
        """The shops whose columns come first in a report, starting with the retailer's own."""
        return tuple(dict.fromkeys((self.own, *self.preferred)))


@dataclass(frozen=True)
class Selectors:
    """HTML attribute values used to locate data on the three sites."""

    product_cell_class: str = "vp_list_title"
    last_page_title: str = "paskutinis puslapis"
    offer_itemprop: str = "offers"
    product_block_class: str = "product-info-main"
    search_result_class: str = "item product product-item"
    price_attribute: str = "data-price-amount"
    hit_table_class: str = "t_availability"


@dataclass(frozen=True)
class Site:
    """URL templates and HTML selectors. `{}` is a placeholder for the manufacturer, title or SKU."""

    listing_url: str = "https://compare.example/search/{}.html?"
    page_parameter: str = "page="
    own_search_url: str = "https://home.example/search?q={}"
    own_product_url: str = "https://home.example/{}"
    selectors: Selectors = Selectors()


@dataclass(frozen=True)
class OperationKinds:
    """Operation type ids that count as sales or returns when computing net sales."""

    sales: tuple[int, ...] = (50, 45, 61, 67, 68)
    returns: tuple[int, ...] = (64, 73)

    def __post_init__(self):
        if overlap := set(self.sales) & set(self.returns):
            raise ValueError(
                f"Operation types {sorted(overlap)} are listed as sales and as returns"
            )


@dataclass(frozen=True)
class SalesSource:
    """Source of the sales tables: a JDBC `url`, or the input directory if none is set.

    `tables` and `columns` map our table names and per-table column names to the source's. The password is
    read from the environment variable named by `password_variable`, to keep it out of settings files.
    """

    url: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    password_variable: str | None = None
    connections: int = 32
    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)


@dataclass(frozen=True)
class Settings:
    """Job parameters.

    `run_date` is the reporting date; jobs never read the system clock. If `output_dir` is unset, a job
    writes to a new directory under the session's checkpoint directory, so it starts with no prior state.
    `input_paths` locates input tables outside the input directory, such as another job's output.
    If `page_store_dir` is set, pages are read from the store that `ingest_pages` maintains there.
    If `compact` is set, a job first compacts each incremental table it uses into a single directory.
    """

    run_date: date = date(2024, 6, 15)
    output_dir: str | None = None
    input_format: str = "parquet"
    input_paths: Mapping[str, str] = field(default_factory=dict)
    page_store_dir: str | None = None
    compact: bool = False
    sales_source: SalesSource = field(default_factory=SalesSource)
    shops: Shops = field(default_factory=Shops)
    site: Site = Site()
    kinds: OperationKinds = OperationKinds()


DEFAULTS = Settings()


def _apply_override(current, value):
    if is_dataclass(current):
        return replace(
            current,
            **{
                name: _apply_override(getattr(current, name, None), v)
                for name, v in value.items()
            },
        )
    return tuple(value) if isinstance(value, list) else value


def load_settings(path: str, defaults: Settings = DEFAULTS) -> Settings:
    """Load a TOML file that mirrors the fields of `Settings`. Omitted fields fall back to `defaults`."""
    with open(path, "rb") as file:
        return _apply_override(defaults, tomllib.load(file))
