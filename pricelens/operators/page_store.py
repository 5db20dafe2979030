"""The page store: the latest snapshot of every page, and a ledger of all fetches."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
)

from pricelens.operators.extraction import current_copies
from pricelens.partitioning import broadcast_if_small, join_lookup
from pricelens.sources.schemas import PAGE_KEYS
from pricelens.workspace import materialize

_FETCH_SCHEMA = (
    "kind string, page_key string, fetch_id bigint, fetched_at timestamp_ntz"
)
SNAPSHOT_SCHEMA = f"{_FETCH_SCHEMA}, n_bytes bigint, valid_utf8 boolean, html string"
LEDGER_SCHEMA = f"{_FETCH_SCHEMA}, failed boolean"
FETCH_KEY = ["kind", "fetch_id"]

_PAGE_KEY = ["kind", "page_key"]
_MAX_BROADCAST_FETCHES = 2_000_000


def union_page_tables(pages: Mapping[str, DataFrame]) -> DataFrame:
    """Union the page tables into a common schema with `kind`, `page_key` and the raw `body`."""
    tables = (
        table.select(
            lit(kind).alias("kind"),
            col(PAGE_KEYS[kind]).alias("page_key"),
            "fetch_id",
            "fetched_at",
            col("html").cast("binary").alias("body"),
        )
        for kind, table in pages.items()
    )
    return reduce(DataFrame.unionByName, tables)


def build_ledger_entries(fetches: DataFrame) -> DataFrame:
    """Return one row per fetch with a `failed` flag. Storing only counts would make reloads non-idempotent."""
    return fetches.select(
        *_PAGE_KEY, "fetch_id", "fetched_at", col("body").isNull().alias("failed")
    ).distinct()


def exclude_fetches(fetches: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the `excluded` fetches with an anti join. Avoids a shuffle unless `excluded` is too large to broadcast."""
    return fetches.join(
        broadcast_if_small(excluded.select(*FETCH_KEY), _MAX_BROADCAST_FETCHES),
        FETCH_KEY,
        "left_anti",
    )


def combine_copies(copies: DataFrame) -> DataFrame:
    """Return the latest snapshot of each page.

    Selection uses only the key columns, so page bodies are shuffled only for duplicate rows.
    """
    counts = copies.groupBy(*_PAGE_KEY, "fetch_id", "fetched_at").count()
    latest = current_copies(counts, _PAGE_KEY).select(
        *_PAGE_KEY, col("fetch_id").alias("newest")
    )
    flagged = join_lookup(counts, latest, _PAGE_KEY, "inner").withColumn(
        "outdated", col("fetch_id") != col("newest")
    )
    stale_or_duplicate = materialize(
        flagged.filter("outdated OR count > 1").select(*FETCH_KEY, "outdated")
    )
    deduplicated = exclude_fetches(copies, stale_or_duplicate)
    duplicate_keys = stale_or_duplicate.filter("NOT outdated")
    if not duplicate_keys.isEmpty():
        duplicates = copies.join(
            broadcast_if_small(duplicate_keys, _MAX_BROADCAST_FETCHES),
            FETCH_KEY,
            "left_semi",
        )
        deduplicated = deduplicated.unionByName(duplicates.dropDuplicates(FETCH_KEY))
    return deduplicated.select(*copies.columns)


def decode_latest_snapshots(fetches: DataFrame) -> DataFrame:
    """Return each page's latest successful fetch, with `html` decoded as UTF-8 and invalid bytes replaced."""
    text = col("body").cast("string")
    return (
        combine_copies(fetches.filter(col("body").isNotNull()))
        .withColumn("n_bytes", octet_length("body").cast("bigint"))
        .withColumns({"valid_utf8": is_valid_utf8(text), "html": make_valid_utf8(text)})
        .drop("body")
    )


def describe(ledger: DataFrame, copies: DataFrame) -> DataFrame:
    """Return one row per page with its fetch counts and snapshot metadata (null if it has no snapshot)."""
    counts = ledger.groupBy(*_PAGE_KEY).agg(
        count("*").alias("n_fetches"), count_if("failed").alias("n_failed")
    )
    return counts.join(copies.drop("html"), _PAGE_KEY, "left")


def to_page_table(ledger: DataFrame, copies: DataFrame, kind: str) -> DataFrame:
    """Return the stored snapshots and failed fetches for `kind`, in the schema of its page table."""
    fetches = copies.unionByName(
        ledger.filter("failed"), allowMissingColumns=True
    ).filter(col("kind") == kind)
    return fetches.select(
        "fetch_id", col("page_key").alias(PAGE_KEYS[kind]), "fetched_at", "html"
    )
