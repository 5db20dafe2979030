"""Job output storage, with one subfolder per table, partitioned by date."""

from collections.abc import Callable, Sequence
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif
from pyspark.sql.types import StructType

from pricelens.functions.text import safe_path_name
from pricelens.partitioning import get_task_count
from pricelens.session import session_option
from pricelens.sources.batch_tables import BatchTable, create_empty_df
from pricelens.sources.folders import Folder
from pricelens.sources.small_files import (
    iter_paths_at_depth,
    read_partitioned,
    write_partitioned,
)

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Above this many reports, the per-file overhead of Spark's reader outweighs predicate pushdown and column pruning.
_SMALL_REPORT_COUNT = 500


class ReportStore:
    """Stores reports that share one schema, partitioned as `report_date=.../manufacturer=...`.

    A manufacturer name that cannot be used as a folder name is shortened, and the original is stored in `full_name`.
    Writes do not shuffle, so each report should span few DataFrame partitions: see `in_ranges`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        order: Sequence[str],
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._order = ["report_date", "manufacturer", *order]

    def in_ranges(self, reports: DataFrame) -> DataFrame:
        """Range-partition rows so that a small report gets one file and a very large one is split across tasks."""
        return reports.repartitionByRange(get_task_count(self._spark), *self._order)

    def replace_reports(self, reports: DataFrame) -> None:
        """Overwrite only the (report_date, manufacturer) partitions present in `reports`."""
        with self._folder.replacing(levels=2) as path:
            self._write(self._laid_out(reports), path, ["report_date", "manufacturer"])

    def replace_date(self, reports: DataFrame, report_date: date) -> None:
        """Overwrite the entire date partition, which also removes stale reports that no longer have products."""
        dated_reports = reports.withColumn("report_date", lit(report_date))
        with self._folder.replacing(f"report_date={report_date}") as path:
            self._write(
                self._laid_out(dated_reports).drop("report_date"),
                path,
                ["manufacturer"],
            )

    def read(self, report_date: date | None = None) -> DataFrame:
        """Read all reports, or only those for `report_date` without listing files in other date partitions."""
        partition_dir = f"report_date={report_date}" if report_date else ""
        if not self._folder.exists(partition_dir):
            return create_empty_df(self._spark, self._schema)
        stored_df = self._scan(
            partition_dir, StructType([*self._schema]).add("full_name", "string")
        )
        return stored_df.withColumn(
            "manufacturer", coalesce("full_name", "manufacturer")
        ).select(*self._schema.names)

    def _scan(self, subdir: str, schema: StructType) -> DataFrame:
        if folder := self._folder.mounted_at:
            date_dirs = (
                [subdir]
                if subdir
                else [
                    name
                    for name in self._folder.names()
                    if name.startswith("report_date=")
                ]
            )
            report_paths = (
                path
                for date_dir in date_dirs
                for path in iter_paths_at_depth(folder, date_dir, 1)
            )
            if any(islice(report_paths, _SMALL_REPORT_COUNT, None)):
                return read_partitioned(self._spark, folder, date_dirs, 2, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        # Cap listing parallelism: by default Spark launches one task per report folder.
        with session_option(
            self._spark, _LISTING_PARALLELISM_KEY, get_task_count(self._spark)
        ):
            return reader.parquet(f"{self._folder.path}/{subdir}")

    def _write(self, df: DataFrame, path: str, keys: list[str]) -> None:
        if folder := Folder(self._spark, path).mounted_at:
            write_partitioned(df, folder, keys)
        else:
            df.write.partitionBy(*keys).parquet(path)

    def _laid_out(self, reports: DataFrame) -> DataFrame:
        name = col("manufacturer")
        return (
            reports.select(*self._schema.names)
            .withColumns(
                {
                    "manufacturer": safe_path_name(name),
                    "full_name": nullif(name, safe_path_name(name)),
                }
            )
            .sortWithinPartitions(*self._order)
        )


class Output:
    """Provides access to the tables in a job's output folder. With `compact`, batch tables are compacted on open."""

    def __init__(self, spark: SparkSession, folder: str, compact: bool = False):
        self._spark = spark
        self._compact = compact
        self._folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the table `name`."""
        return f"{self._folder}/{name}"

    def write_day(self, name: str, df: DataFrame, run_date: date) -> DataFrame:
        """Overwrite only the table's `run_date` partition with `df`, and read that partition back."""
        with Folder(self._spark, self.path(name)).replacing(
            f"run_date={run_date}"
        ) as path:
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(
            f"{self.path(name)}/run_date={run_date}"
        )

    def read_day(self, name: str, run_date: date) -> DataFrame:
        """Read a partition that an earlier job wrote with `write_day`."""
        return self._spark.read.parquet(f"{self.path(name)}/run_date={run_date}")

    def write_dates(
        self, name: str, df: DataFrame, date_column: str, in_order: bool = False
    ) -> DataFrame:
        """Overwrite only the date partitions present in `df`, and read the full table back.

        Rows are shuffled by date to limit the file count. Set `in_order` to skip this if `df` is already sorted by date.
        """
        clustered_df = df if in_order else df.hint("rebalance", date_column)
        with Folder(self._spark, self.path(name)).replacing(levels=1) as path:
            clustered_df.write.partitionBy(date_column).parquet(path)
        return (
            self._spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def reports(
        self, name: str, schema: StructType | str, order: Sequence[str]
    ) -> ReportStore:
        """Return the report store `name`, which sorts the rows in each file by `order`."""
        return ReportStore(self._spark, self.path(name), schema, order)

    def batch_table(
        self,
        name: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: Sequence[str] = (),
    ) -> BatchTable:
        """Open the incrementally maintained table `name`."""
        table = BatchTable(self._spark, self.path(name), schema, combine, partition_by)
        if self._compact:
            table.compact()
        return table
