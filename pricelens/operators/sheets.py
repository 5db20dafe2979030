"""Format the report as spreadsheets, with one column per shop in a fixed order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_position,
    broadcast,
    col,
    collect_set,
    concat,
    explode,
    floor,
    get,
    lit,
    sort_array,
    transform,
)

from pricelens.functions import sheet_text
from pricelens.partitioning import join_lookup
from pricelens.settings import Shops

# Roughly the row limit of spreadsheet applications, and small enough for a single task to write.
ROWS_PER_PART = 1_000_000


def get_shop_columns(report: DataFrame, shops: Shops, keys: list[str]) -> DataFrame:
    """Return the distinct `shops` per `keys` group, with leading shops first and the rest sorted by name."""
    leading = lit(list(shops.leading))
    present = sort_array(collect_set("shop"))
    ordered = concat(array_intersect(leading, present), array_except(present, leading))
    return (
        report.select(*keys, explode("prices.shop").alias("shop"))
        .groupBy(*keys)
        .agg(ordered.alias("shops"))
    )


def _header() -> Column:
    return concat(lit(list(sheet_text.FIXED_HEADER)), "shops")


def _cells() -> Column:
    fixed_cells = array(
        "title",
        sheet_text.format_sku(col("sku")),
        sheet_text.format_revenue(col("revenue")),
        sheet_text.format_gap(col("gap_pct")),
    )

    def format_shop_price(shop: Column) -> Column:
        index = array_position(col("prices.shop"), shop).cast("int") - 1
        return sheet_text.format_price(get("prices", index).price)

    return concat(fixed_cells, transform("shops", format_shop_price))


def _cheapest_shops() -> Column:
    return array_intersect(
        "shops", F.filter("prices", lambda shop_price: shop_price.is_cheapest).shop
    )


def build_manufacturer_sheets(report: DataFrame, shops: Shops) -> DataFrame:
    """Build one sheet per manufacturer and date, with columns only for the shops in that report."""
    keys = ["report_date", "manufacturer"]
    return join_lookup(
        report, get_shop_columns(report, shops, keys), keys, "inner"
    ).select(
        sheet_text.sheet_file_name(col("manufacturer"), col("report_date")).alias(
            "file_name"
        ),
        "position",
        _header().alias("header"),
        _cells().alias("cells"),
        _cheapest_shops().alias("cheapest"),
    )


def combined_sheets(
    report: DataFrame, shops: Shops, rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Build a sheet of all manufacturers for one report date, split into numbered parts in `line` order.

    The first column holds the manufacturer, and the last lists the shops with the lowest price.
    """
    row_index = col("line") - 1
    # Broadcast the lookup (one row per date), since shuffling by date would put the whole report in one partition.
    return report.join(
        broadcast(get_shop_columns(report, shops, ["report_date"])), "report_date"
    ).select(
        sheet_text.combined_file_name(
            col("report_date"), floor(row_index / rows_per_part) + 1
        ).alias("file_name"),
        (row_index % rows_per_part + 1).alias("position"),
        concat(
            lit(["manufacturer"]), _header(), lit([sheet_text.CHEAPEST_HEADER])
        ).alias("header"),
        concat(
            array("manufacturer"), _cells(), array(array_join(_cheapest_shops(), "; "))
        ).alias("cells"),
    )
