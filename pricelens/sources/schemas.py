"""Declared schemas of the input tables. Timestamps are local with no time zone; monetary amounts are in euros."""

SCHEMAS = {
    "manufacturers": "manufacturer string",
    "listing_pages": "fetch_id bigint, url string, fetched_at timestamp_ntz, html string",
    "offer_pages": "fetch_id bigint, url string, fetched_at timestamp_ntz, html string",
    "shop_pages": "fetch_id bigint, url string, fetched_at timestamp_ntz, html binary",
    "search_pages": "fetch_id bigint, title string, fetched_at timestamp_ntz, html string",
    "offer_log": (
        "manufacturer string, title string, url string, shop string, price decimal(12,2), "
        "run_date date, seen_at timestamp_ntz, logged_at timestamp_ntz"
    ),
    "report_files": "file_name string, modified_at timestamp_ntz, file_text string",
    "operation_lines": (
        "operation_id bigint, product_id bigint, quantity decimal(14,3), unit_price decimal(14,4)"
    ),
    "sale_operations": (
        "operation_id bigint, op_type_id bigint, partner_id bigint, "
        "op_date timestamp_ntz, posted_at timestamp_ntz"
    ),
    "product_catalog": "product_id bigint, product_name string, sku string",
    "operation_types": "op_type_id bigint, type_name string",
    "partners": "partner_id bigint, partner_name string",
}

# The request key column of each `<kind>_pages` table, by page kind.
PAGE_KEYS = {"listing": "url", "offer": "url", "shop": "url", "search": "title"}

# Primary keys of the sales tables. `operation_lines` has none: identical rows are separate line items.
SALES_KEYS = {
    "sale_operations": "operation_id",
    "product_catalog": "product_id",
    "operation_types": "op_type_id",
    "partners": "partner_id",
}
