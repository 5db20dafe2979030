"""Test that reports are published only when fully written and validated against the previous run."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, raise_error, when

from pricelens import Settings
from pricelens.operators.report_checks import ValidationThresholds, validate_offers
from pricelens.plans.reports.jobs import full_run, publish_checked_reports
from pricelens.plans.reports.publishing import published_reports, quarantined_reports
from pricelens.plans.run import RunContext
from pricelens.sources.outputs import ReportStore
from tests.building import (
    RUN_DATE,
    make_fetch_row,
    make_dataframe,
    make_listing_page,
    listing_url,
    offer,
    make_offer_table,
    write_tables,
)

LAST_WEEK = RUN_DATE - timedelta(7)
LONG_AGO = RUN_DATE - timedelta(70)

# Manufacturer -> (previous prices, current prices, expected verdict), with one price per title.
CASES = {
    "new": ([], [5], "passed"),
    "unknown": ([], [], "empty"),
    "gone": ([5, 5], [], "empty"),
    "unpriced": ([5], [0, None, -1], "empty"),
    "halved": ([5] * 4, [5] * 2, "passed"),
    "under half": ([5] * 5, [5] * 2, "shrunk"),
    "shrunk and jumped": ([5] * 5, [500], "shrunk"),
    "tripled": (["0.70", "2.10"], ["2.10", "0.70"], "passed"),
    "risen": ([5], ["15.01"], "jumped"),
    "fallen": (["15.01"], [5], "jumped"),
    "one in ten": ([5] * 10, [500] + [5] * 9, "passed"),
    "one in nine": ([5] * 9, [500] + [5] * 20, "jumped"),
}


def run_checks(
    spark, names, offers, offer_log, thresholds=ValidationThresholds()
) -> dict[str, tuple]:
    manufacturers_df = make_dataframe(
        spark, "manufacturers", [(name,) for name in names]
    )
    checks_df = validate_offers(
        manufacturers_df,
        make_dataframe(spark, "offer_log", offers),
        make_dataframe(spark, "offer_log", offer_log),
        RUN_DATE,
        thresholds,
    )
    rows = checks_df.collect()
    assert len(rows) == len(set(names))
    return {row.manufacturer: row[1:] for row in rows}


def get_case_verdicts(spark, thresholds: ValidationThresholds) -> dict[str, str]:
    offer_log, offers = [], []
    for name, (previous_prices, current_prices, _) in CASES.items():
        offer_log += [
            offer(f"Cream {n}", "alpha", price, LAST_WEEK, name)
            for n, price in enumerate(previous_prices)
        ]
        offers += [
            offer(f"Cream {n}", "alpha", price, RUN_DATE, name)
            for n, price in enumerate(current_prices)
        ]
    return {
        name: check[-1]
        for name, check in run_checks(
            spark, [*CASES, *CASES], offers * 2, offer_log * 3, thresholds
        ).items()
    }


def test_verdicts_at_and_beyond_each_threshold(spark):
    assert get_case_verdicts(spark, ValidationThresholds()) == {
        name: verdict for name, (_, _, verdict) in CASES.items()
    }


def test_thresholds_can_be_relaxed(spark):
    verdicts = get_case_verdicts(
        spark, ValidationThresholds(Decimal("0.2"), Decimal(4), Decimal("0.5"))
    )
    violations = {
        name: verdict
        for name, verdict in verdicts.items()
        if verdict not in ("passed", "empty")
    }
    assert violations == {"shrunk and jumped": "jumped"}
    with pytest.raises(ValueError, match="price ratio"):
        ValidationThresholds(max_price_ratio=Decimal("0.5"))


def test_matches_items_to_each_manufacturers_previous_run_by_exact_title_and_raw_shop(
    spark,
):
    offer_log = [
        *(
            offer("Cream", shop, price, LAST_WEEK)
            for shop, price in [("home", 0), ("home", 5), ("home", 90)]
        ),
        offer("Cream", "tango", 5, LAST_WEEK),
        offer("Soap", "alpha", 5, LAST_WEEK),
        *(
            offer("Cream", "home", 900, run_date)
            for run_date in (LONG_AGO, RUN_DATE, RUN_DATE + timedelta(7))
        ),
        offer("Cream", "home", 5, LONG_AGO, "paused"),
        offer("Cream", "home", 5, LONG_AGO, "failed"),
        offer("Cream", "home", None, LAST_WEEK, "failed"),
        offer("Cream", "home", 5, LAST_WEEK, "unlisted"),
    ]
    offers = [
        offer("Cream", "home", 6),
        offer("Cream", "beta", 900),
        offer("soap", "alpha", 900),
    ]
    assert run_checks(spark, ["acme", "paused", "failed"], offers, offer_log) == {
        "acme": (LAST_WEEK, 3, 3, 1, 0, "passed"),
        "paused": (LONG_AGO, 1, 0, 0, 0, "empty"),
        "failed": (LAST_WEEK, 0, 0, 0, 0, "empty"),
    }


def write_daily_inputs(input_dir, **prices: str) -> str:
    """Write input tables with one product per manufacturer, priced at 5 euros last week and at the given price now."""
    urls = {name: f"https://compare.example/p/{name}" for name in prices}
    return write_tables(
        input_dir,
        manufacturers=[(name,) for name in prices],
        listing_pages=[
            make_fetch_row(listing_url(name), make_listing_page(("Cream", url)))
            for name, url in urls.items()
        ],
        offer_pages=[
            make_fetch_row(urls[name], make_offer_table("alpha", f"{price} €"))
            for name, price in prices.items()
        ],
        offer_log=[offer("Cream", "alpha", 5, LAST_WEEK, name) for name in prices],
    )


def read_competitor_prices(store: ReportStore) -> dict[str, Decimal]:
    return {
        row.manufacturer: row.price
        for row in store.read(RUN_DATE).filter("shop = 'alpha'").collect()
    }


def test_invalid_report_is_quarantined_without_overwriting_published_report(
    spark, tmp_path
):
    inputs = write_daily_inputs(tmp_path / "first", acme="6", zenit="600")
    settings = Settings(output_dir=f"{tmp_path}/out")
    run = RunContext(spark, inputs, settings)

    def publish(input_dir: str) -> set[tuple]:
        checks_df = publish_checked_reports(spark, input_dir, settings)
        return set(
            map(
                tuple,
                checks_df.select("manufacturer", "verdict", "n_published").collect(),
            )
        )

    assert publish(inputs) == {("acme", "passed", 2), ("zenit", "jumped", 0)}
    quarantined_df = quarantined_reports(run).read()
    stored_df = (
        published_reports(run).read().unionByName(quarantined_df.drop("verdict"))
    )
    assert sorted(stored_df.collect(), key=str) == sorted(
        full_run(spark, inputs).collect(), key=str
    )
    assert quarantined_df.select("manufacturer", "verdict").distinct().collect() == [
        ("zenit", "jumped")
    ]
    assert not (tmp_path / "out" / "reports").exists()

    refetched_inputs = write_daily_inputs(tmp_path / "second", acme="700", zenit="7")
    assert publish(refetched_inputs) == {("acme", "jumped", 2), ("zenit", "passed", 2)}
    assert read_competitor_prices(published_reports(run)) == {"acme": 6, "zenit": 7}
    assert read_competitor_prices(quarantined_reports(run)) == {"acme": 700}


def test_partial_write_does_not_overwrite_published_report(
    spark, tmp_path, monkeypatch
):
    inputs = write_daily_inputs(tmp_path / "first", acme="6", zenit="6")
    settings = Settings(output_dir=f"{tmp_path}/out")
    published_store = published_reports(RunContext(spark, inputs, settings))
    replace_reports = ReportStore.replace_reports
    initial_checks = sorted(publish_checked_reports(spark, inputs, settings).collect())

    def fail_on_last_report(store, df):
        title = when(
            col("manufacturer") == "zenit", raise_error("stopped for the test")
        ).otherwise(df.title)
        replace_reports(store, df.withColumn("title", title))

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(ReportStore, "replace_reports", fail_on_last_report)
        publish_checked_reports(
            spark,
            write_daily_inputs(tmp_path / "second", acme="7", zenit="7"),
            settings,
        )
    assert read_competitor_prices(published_store) == {"acme": 6, "zenit": 6}
    assert (
        sorted(publish_checked_reports(spark, inputs, settings).collect())
        == initial_checks
    )
