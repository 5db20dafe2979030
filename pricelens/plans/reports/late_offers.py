"""Gap reports that are published on the run date and revised for late-arriving offers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pricelens.operators import prices
from pricelens.partitioning import filter_by_keys
from pricelens.plans.increments import unconsumed_rows
from pricelens.plans.run import RunContext

_REPORT_KEY = ("run_date", "manufacturer")
_MAX_BROADCAST_REPORTS = 1_000_000
_SCHEMA = (
    "report_date date, manufacturer string, title string, own_price decimal(12,2), ref_price decimal(12,2), "
    "gap_pct decimal(18,2), revision int"
)


class GapReports:
    """Maintains the `gap_reports` table. An offer is late if it was logged after its run date."""

    def __init__(self, run: RunContext):
        self._run = run
        self._store = run.output.reports("gap_reports", _SCHEMA, order=["title"])

    def catch_up(self) -> None:
        """Write the reports that have unprocessed offers, leaving all others unchanged.

        A report with new on-time offers is written as revision 1 from all its on-time offers, unless it has
        already been revised. A report with any late offer is then rebuilt as revision 2 from all its offers.
        """
        offer_log = self._run.offer_log
        is_late = col("logged_at").cast("date") > col("run_date")
        with unconsumed_rows(offer_log, self._run.output, "gap_reports") as (
            new_offers,
            _,
        ):
            if not (
                run_dates := [
                    row.run_date
                    for row in new_offers.select("run_date").distinct().collect()
                ]
            ):
                return
            date_filter = col("run_date").isin(run_dates)
            offers = offer_log.filter(date_filter)
            revised_reports = self.read().filter(date_filter & (col("revision") == 2))
            on_time_keys = filter_by_keys(
                new_offers.filter(~is_late).select(*_REPORT_KEY).distinct(),
                revised_reports.select(*_REPORT_KEY),
                "left_anti",
            )
            self._replace(on_time_keys, offers.filter(~is_late), revision=1)
            late_keys = filter_by_keys(
                offers.filter(is_late).select(*_REPORT_KEY).distinct(),
                new_offers.select(*_REPORT_KEY),
            )
            self._replace(late_keys, offers, revision=2)

    def read(self, run_date: date | None = None) -> DataFrame:
        """Read the stored reports, optionally filtered to `run_date`."""
        return self._store.read(run_date).withColumnRenamed("report_date", "run_date")

    def _replace(
        self, report_keys: DataFrame, offer_log: DataFrame, revision: int
    ) -> None:
        shops = self._run.settings.shops
        offers = filter_by_keys(
            offer_log, report_keys, max_broadcast=_MAX_BROADCAST_REPORTS
        )
        # Range partitioning co-locates each product's rows, so one shuffle serves both the gap computation and the write.
        partitioned_prices = self._store.in_ranges(
            prices.get_shop_prices(offers, shops).withColumnRenamed(
                "run_date", "report_date"
            )
        )
        gaps = prices.compute_price_gaps(
            partitioned_prices.withColumnRenamed("report_date", "run_date"), shops
        )
        self._store.replace_reports(
            gaps.withColumns(
                {"report_date": col("run_date"), "revision": lit(revision)}
            )
        )
