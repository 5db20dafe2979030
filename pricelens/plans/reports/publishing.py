"""Daily run that validates reports before publishing them (write-audit-publish)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from pricelens.operators import report
from pricelens.operators.report_checks import (
    PASSED,
    ValidationThresholds,
    validate_offers,
)
from pricelens.partitioning import broadcast_if_small
from pricelens.plans.reports.daily_run import DailyRun
from pricelens.plans.run import RunContext
from pricelens.session import run_concurrently
from pricelens.sources.outputs import ReportStore
from pricelens.workspace import materialize


def published_reports(run: RunContext) -> ReportStore:
    """Return the consumer-facing report store, which only contains complete reports that passed validation."""
    return run.output.reports(
        "published_reports", report.ROW_SCHEMA, order=["position"]
    )


def quarantined_reports(run: RunContext) -> ReportStore:
    """Return the store of reports that failed each date's latest validation, with their `verdict`."""
    return run.output.reports(
        "quarantined_reports",
        f"{report.ROW_SCHEMA}, verdict string",
        order=["position"],
    )


class ValidatedRun(DailyRun):
    """A `DailyRun` that publishes or quarantines each report based on the validation of its offers."""

    def publish(self, thresholds: ValidationThresholds) -> DataFrame:
        """Validate and write the run date's reports, and return the stored `report_checks`.

        Passing reports are all staged first, then swapped in individually. Other published reports are unchanged.
        The checks are written last, so their presence marks the date as complete.
        """
        run = self._run
        published_store = published_reports(self._run)
        offers, title_facts = self._collect()
        checks, products = run_concurrently(
            run.spark,
            lambda: materialize(
                validate_offers(
                    run.table("manufacturers"),
                    offers,
                    run.offer_log,
                    self._date,
                    thresholds,
                )
            ),
            lambda: self._report(offers, title_facts),
        )
        verdicts = broadcast_if_small(checks.select("manufacturer", "verdict"))
        report_rows = report.flatten_report(products).join(verdicts, "manufacturer")
        run_concurrently(
            run.spark,
            lambda: published_store.replace_reports(
                report_rows.filter(col("verdict") == PASSED)
            ),
            lambda: quarantined_reports(run).replace_date(
                report_rows.filter(col("verdict") != PASSED), self._date
            ),
        )
        row_counts = (
            published_store.read(self._date)
            .groupBy("manufacturer")
            .agg(count("*").alias("n_published"))
        )
        return run.write(
            "report_checks",
            checks.join(row_counts, "manufacturer", "left").fillna(0, ["n_published"]),
        )
