"""Small synthetic input tables with many edge cases: ties, nulls, zeros, duplicates and orphaned foreign keys."""

import csv
import io
import random
from datetime import date, datetime, time, timedelta

from tests import building
from tests.building import make_fetch_row

MANUFACTURERS = ["acme", "two words", "d'or & co/x:1", "007", "žiedas_bio", "Zed"]
SHOPS = [
    "home",
    "home",
    "home",
    "alpha",
    "beta",
    "tango",
    "lima",
    "kilo.shop",
    "d'elta",
    "Oscar",
    "šiera",
]
PRICES = [None, 0, -1, 0.01, 0.05, 9.5, 10, 10, 10, 10.01, 12, 31, 32, 99.99, 5000]

# Daylight saving time starts in Vilnius on 2024-03-31, so the hour from 03:00 does not exist there.
RUN_DATES = [
    date(2023, 12, 30),
    date(2024, 1, 1),
    date(2024, 3, 31),
    date(2024, 4, 6),
    date(2024, 5, 4),
    date(2024, 6, 8),
]

TITLES = [
    "Acme cream 40ml",
    "ACME  CREAM 40ML",
    "Acme cream 40ml new",
    'Acme "soft", gel 4,5\u00a0g',
    "Acme\nbrush N30",
    "Acme z\u030cele 10 ml N0",
    "Acme z\u030cele 🌿\u00a07.5ml",
    "Acme ～ floss",
    "Acme 🌿 floss",
    "---",
    "",
]
SKUS = ["P1", "P2", "P3", "p1", " P1", "P9"]
TIMESTAMPS = [
    datetime(2023, 1, 1),
    datetime(2023, 6, 15),
    datetime(2023, 6, 15, 0, 0, 1),
    datetime(2023, 12, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 3, 31, 3, 30),
    datetime(2024, 4, 19, 23),
    datetime(2024, 4, 20),
    datetime(2024, 6, 8),
    datetime(2024, 6, 15),
    datetime(2024, 6, 15, 0, 0, 0, 1),
    None,
]


def offer_log(rng: random.Random, size: int = 1200) -> list[tuple]:
    def generate_offer() -> tuple:
        manufacturer = rng.choice(MANUFACTURERS)
        run_date = rng.choice(
            [day for day in RUN_DATES if (len(manufacturer) + day.day) % 5]
        )
        seen_at = datetime.combine(run_date, time(rng.choice([0, 3]))) + timedelta(
            minutes=5 * rng.randint(-2, 2)
        )
        seen_at += timedelta(microseconds=rng.choice([0, 0, 1]))
        logged_at = seen_at + timedelta(days=rng.choice([0] * 40 + [1, 2, 40]))
        title = rng.choice(TITLES)
        url = f"https://compare.example/p/{len(title)}-{rng.randrange(2)}"
        return building.offer(
            title,
            rng.choice(SHOPS),
            rng.choice(PRICES),
            run_date,
            manufacturer,
            url,
            seen_at,
            logged_at,
        )

    offers = [generate_offer() for _ in range(size)]
    return offers + rng.sample(offers, size // 10)


def generate_sales_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_operation(operation_id: int) -> tuple:
        op_date = rng.choice(
            [
                *TIMESTAMPS,
                *[datetime(2023, 11, 1) + timedelta(hours=rng.randrange(5500))] * 20,
            ]
        )
        posted_at = (op_date or datetime(2024, 2, 1)) + timedelta(
            days=rng.choice([0, 0, 0, 100])
        )
        op_type = rng.choice([50, 50, 50, 45, 45, 64, 73, 99, 61, None])
        return (
            operation_id,
            op_type,
            rng.choice([1, 1, 1, 2, 3, 4, 77, None]),
            op_date,
            posted_at,
        )

    def generate_operation_line() -> tuple:
        product_id = rng.choice([*range(1, 13), *range(1, 40), 404, None])
        quantity = (
            None
            if product_id and product_id > 28
            else rng.choice([1, 1, 2, 3.125, 0, -1, None])
        )
        return (
            rng.choice([*range(260), None]),
            product_id,
            quantity,
            rng.choice([10, 10.5, 2.5937, 0, None]),
        )

    product_names = [*TITLES, "cream 40ml Acme x1", None]
    catalog = [
        (i, rng.choice(product_names), rng.choice([*SKUS[:5], f"Q{i}", "", None]))
        for i in range(1, 42)
    ]
    return {
        "sale_operations": [
            generate_operation(operation_id) for operation_id in range(250)
        ],
        "operation_lines": [generate_operation_line() for _ in range(2500)],
        "product_catalog": catalog,
        "operation_types": building.OPERATION_TYPES,
        "partners": [(1, "walk-in"), (2, None), (3, "clinic"), (4, "clinic")],
    }


def page_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_fetches(key: str, generate_body) -> list[tuple]:
        bodies = (
            rng.choice([None, "", *[generate_body()] * 10])
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3]))
        )
        fetches = [
            make_fetch_row(
                key, body, building.FETCHED_AT - timedelta(days=rng.randrange(2))
            )
            for body in bodies
        ]
        return fetches + fetches[: rng.randrange(2)]

    def generate_listing_page() -> str:
        products = [
            (rng.choice(TITLES), rng.choice([*product_urls, None]))
            for _ in range(rng.randint(2, 7))
        ]
        return building.make_listing_page(
            *products, last=rng.choice([None, 0, 2, 3, 4, 2**31])
        )

    def generate_offer_page() -> str:
        price_texts = [
            "10,00 €",
            "10 €",
            "12,00 € 9,50 €",
            "0,00 €",
            "31,005 €",
            "1\u00a0234,50 €",
            "NaN €",
            "ask",
        ]
        shops = rng.choices([*SHOPS, None], k=rng.randrange(6))
        return "".join(
            building.make_offer_table(
                shop, rng.choice(price_texts), rng.choice(own_urls)
            )
            for shop in shops
        )

    def generate_shop_page() -> str:
        price, special_price = rng.choices(
            ["10", "10", "9.5", "32", "11.495", "0", "n/a", ""], k=2
        )
        search_results = f"<ul>{building.make_search_result(price)}</ul>"
        return rng.choice(
            [
                building.make_product_page(price),
                building.make_product_page(price, special_price),
                search_results,
            ]
        )

    def generate_search_response() -> str:
        return building.make_sku_search_response(
            *rng.sample(SKUS, rng.choice([0, 1, 1, 1, 1, 2]))
        )

    product_urls = [f"https://compare.example/p/{number}" for number in range(20)]
    own_urls = [f"https://home.example/o/{number}" for number in range(8)]
    shop_urls = [
        *own_urls,
        *(
            f"https://home.example/{path}"
            for path in [*SKUS, *(f"search?q={t}" for t in TITLES)]
        ),
    ]
    listing_urls = [
        building.listing_url(name, page)
        for name in MANUFACTURERS
        for page in (1, 2, 3, "02")
    ]
    return {
        "manufacturers": [
            (name,) for name in [*MANUFACTURERS, "acme", "nothing stored"]
        ],
        "listing_pages": [
            row
            for url in listing_urls
            for row in generate_fetches(url, generate_listing_page)
        ],
        "offer_pages": [
            row
            for url in product_urls
            for row in generate_fetches(url, generate_offer_page)
        ],
        "shop_pages": [
            row
            for url in shop_urls
            for row in generate_fetches(url, generate_shop_page)
        ],
        "search_pages": [
            row
            for title in TITLES
            for row in generate_fetches(title, generate_search_response)
        ],
    }


def report_files(rng: random.Random) -> list[tuple]:
    def generate_report_csv() -> str:
        shops = rng.choices([*SHOPS, "SKU", "a,b"], k=rng.randrange(5))
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"]))
        writer.writerow(["title", "SKU", "Revenue", "Change (%)", *shops])
        for title in rng.choices(TITLES, k=rng.randrange(6)):
            revenue = rng.choice(["12.9 €", "-3 €", "nan €", ""])
            gap = rng.choice(["-0.0%", "3.125%", "inf%"])
            n_cells = len(shops) + (rng.random() < 0.2)
            cells = rng.choices(
                ["", "7", "9.995", "-1.5", " 2", "1e3", "sold out"], k=n_cells
            )
            writer.writerow(
                [title, rng.choice([*SKUS, "Not found", ""]), revenue, gap, *cells]
            )
        return rng.choice(["", "\ufeff"]) + buffer.getvalue()

    days = ["2023-11-25", "2023-12-02", "2023-02-30"]
    file_names = [
        f"price_report_{name} {day}.csv"
        for name in [*MANUFACTURERS, "", "x 2023-12-02"]
        for day in days
    ]
    file_names += [
        "price_report 2023-12-02.csv",
        "price_report_acme 2023-12-02.CSV",
        "~$price_report_acme 2023-12-02.csv",
    ]
    return [
        (
            name,
            building.FETCHED_AT,
            rng.choice([None, "", "shop,remark\n", *[generate_report_csv()] * 12]),
        )
        for name in file_names
    ]


def generate_all_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    logs = {"offer_log": offer_log(rng), "report_files": report_files(rng)}
    return logs | generate_sales_tables(rng) | page_tables(rng)
