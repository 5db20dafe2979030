"""Readers for the input tables in a folder."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from pricelens.sources.schemas import SCHEMAS

# Text formats fail fast on malformed records, which would otherwise be read as rows of nulls.
READ_OPTIONS = {
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        # With a non-empty null marker, an unquoted empty field is null but a quoted one stays an empty string.
        "nullValue": "\\N",
    },
}


class SalesTables(NamedTuple):
    """The five tables of the sales database."""

    operation_lines: DataFrame
    sale_operations: DataFrame
    product_catalog: DataFrame
    operation_types: DataFrame
    partners: DataFrame


class Inputs:
    """Reads input tables from `<folder>/<name>.<format>`, unless `paths` overrides a table's location.

    A table can be a single file or a folder of files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        paths: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._format = file_format
        self._paths = paths or {}

    def path(self, name: str) -> str:
        """Return the table's path."""
        return self._paths.get(name, f"{self._folder}/{name}.{self._format}")

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema, so no files are opened for schema inference."""
        return self._load(self.spark.read, name)

    def read_stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Stream existing and newly arriving files from the table's folder."""
        return self._load(
            self.spark.readStream.option("maxFilesPerTrigger", files_per_batch), name
        )

    def sales(self) -> SalesTables:
        """Read the five sales tables."""
        return SalesTables(*map(self.read, SalesTables._fields))

    def _load(self, reader: DataFrameReader | DataStreamReader, name: str) -> DataFrame:
        options = READ_OPTIONS.get(self._format, {})
        return (
            reader.format(self._format)
            .options(**options)
            .schema(SCHEMAS[name])
            .load(self.path(name))
        )
