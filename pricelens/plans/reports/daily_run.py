"""The daily pipeline from stored pages to reports, run in a single pass or in resumable steps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from pricelens.functions.dates import day
from pricelens.operators import prices, report, sheets
from pricelens.partitioning import filter_by_keys
from pricelens.plans.collection.jobs import write_offers
from pricelens.plans.run import RunContext
from pricelens.session import run_concurrently
from pricelens.sources.folders import Folder
from pricelens.sources.outputs import ReportStore
from pricelens.sources.report_folder import write_sheets
from pricelens.workspace import materialize


def get_report_store(run: RunContext) -> ReportStore:
    """Return the `reports` table in the run's output folder."""
    return run.output.reports("reports", report.ROW_SCHEMA, order=["position"])


class DailyRun:
    """Collects the run date's offers and writes one report per manufacturer plus a combined sheet."""

    def __init__(self, run: RunContext):
        self._run = run
        self._date = run.settings.run_date
        self._reports = get_report_store(run)

    def run_through(self) -> DataFrame:
        """Run the full pipeline, overwriting any output for the run date, and return the stored reports."""
        offers, title_facts = self._collect()
        products = self._report(prices.repartition_by_product(offers), title_facts)
        run_concurrently(
            self._run.spark,
            lambda: self._reports.replace_date(
                report.flatten_report(products), self._date
            ),
            lambda: self._combine(products),
        )
        return self._reports.read(self._date)

    def _collect(self) -> tuple[DataFrame, DataFrame]:
        """Write the offers and return them with per-title facts, parsing the own shop's pages once for both."""
        run = self._run
        (offers, own_prices), title_revenue = run_concurrently(
            run.spark,
            lambda: write_offers(run),
            lambda: materialize(run.title_revenue(self._date)),
        )
        return offers, report.join_sku_price(
            title_revenue, own_prices, run.settings.site
        )

    def _report(self, offers: DataFrame, title_facts: DataFrame) -> DataFrame:
        gaps = self._run.gaps(offers.withColumn("run_date", day(self._date)))
        return report.build_report(gaps, title_facts, self._run.settings.shops)

    def _combine(self, products: DataFrame) -> None:
        combined = sheets.combined_sheets(products, self._run.settings.shops)
        write_sheets(combined, self._run.output.path("combined_sheets"), self._date)


class ResumableRun(DailyRun):
    """A `DailyRun` that checkpoints its progress in the output folder and resumes from there on restart.

    The first attempt parses the pages and snapshots the manufacturer list. Reports are then built in
    batches by manufacturer name, with `wave_bounds` as the exclusive upper bounds. A manufacturer is marked
    as finished only after all reports in its batch are written. A restart counts as a new attempt only if
    it finishes at least one manufacturer.
    """

    def __init__(self, run: RunContext, wave_bounds: Sequence[str] = ()):
        super().__init__(run)
        checkpoint_dir = f"progress/daily_run/run_date={self._date}"
        self._waves = [
            *(col("manufacturer") < bound for bound in sorted(wave_bounds)),
            lit(True),
        ]
        self._milestones = Folder(run.spark, run.output.path(checkpoint_dir))
        self._finished = run.output.batch_table(
            f"{checkpoint_dir}/finished", "manufacturer string, attempt int"
        )

    def start(self, max_waves: int | None = None) -> None:
        """Run the remaining steps, stopping after the first `max_waves` batches if given."""
        if self._milestones.exists("combined"):
            return
        if not self._milestones.exists("collected"):
            _, title_facts = self._collect()
            self._run.write_all(
                manufacturers=self._run.table("manufacturers").distinct(),
                title_facts=title_facts,
            )
            self._milestones.mark("collected")
        manufacturers, offers, facts = (
            self._run.output.read_day(name, self._date)
            for name in ("manufacturers", "offers", "title_facts")
        )
        attempt = 1 + max(
            (int(batch_id.partition("_")[0]) for batch_id in self._finished.batches()),
            default=0,
        )
        for batch_index, batch_filter in enumerate(self._waves):
            if batch_index == max_waves:
                return
            pending = manufacturers.filter(batch_filter).join(
                self._finished.read(), "manufacturer", "left_anti"
            )
            if not pending.isEmpty():
                products = self._report(filter_by_keys(offers, pending), facts)
                self._reports.replace_reports(report.flatten_report(products))
            elif self._finished.batches():
                continue
            self._finished.apply(
                f"{attempt}_{batch_index}", pending.withColumn("attempt", lit(attempt))
            )
        self._combine(
            report.with_line_numbers(report.report_from_rows(self.finished_reports()))
        )
        self._milestones.mark("combined")

    def finished_reports(self) -> DataFrame:
        """Return the stored rows for finished manufacturers, excluding partially written reports."""
        return filter_by_keys(
            self._reports.read(self._date), self._finished.read().select("manufacturer")
        )

    def summary(self) -> DataFrame:
        """Return each finished manufacturer's report statistics and the `attempt` that completed it."""
        stored_reports = self._reports.read(self._date)
        report_stats = stored_reports.groupBy("manufacturer").agg(
            count_distinct("title").alias("n_products"),
            count("*").alias("n_rows"),
            count_if("is_cheapest").alias("n_cheapest"),
            F.sum("price").alias("price_sum"),
        )
        finished = self._finished.read().join(report_stats, "manufacturer", "left")
        return finished.fillna(0, ["n_products", "n_rows", "n_cheapest"])
