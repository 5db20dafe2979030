"""Read the sales tables from a relational database or its file exports, mapping source names to canonical names."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pricelens.settings import SalesSource
from pricelens.sources.inputs import READ_OPTIONS, Inputs, SalesTables
from pricelens.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class SourceNameMapping:
    """Maps canonical table names and per-table column names to their source names, where they differ."""

    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)


@dataclass(frozen=True)
class FileSource:
    """A folder with one `<table>.<format>` per table."""

    folder: str
    file_format: str = "parquet"

    def read(self, spark: SparkSession, table: str, id_column: str) -> DataFrame:
        """Read the table with its source columns. Text formats are read as strings to avoid losing precision."""
        options = {
            **READ_OPTIONS.get(self.file_format, {}),
            "primitivesAsString": "true",
        }
        reader = spark.read.format(self.file_format).options(**options)
        return reader.load(Inputs(spark, self.folder, self.file_format).path(table))


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC source, read in parallel as `connections` id-range partitions.

    `properties` contains the credentials, so it is excluded from the repr.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 32

    def read(self, spark: SparkSession, table: str, id_column: str) -> DataFrame:
        """Read the full table. Spark's first and last partitions are unbounded, and the first includes null ids."""
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        bounds_query = f"(SELECT MIN({id_column}) AS low_id, MAX({id_column}) AS high_id FROM {table}) bounds"
        lower_bound, upper_bound = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        if lower_bound is None:
            return spark.read.jdbc(self.url, table, properties=properties)
        return spark.read.jdbc(
            self.url,
            table,
            id_column,
            int(lower_bound),
            int(upper_bound),
            self.connections,
            properties=properties,
        )


def resolve_source(
    settings: SalesSource, file_source: FileSource
) -> tuple[FileSource | JdbcSource, SourceNameMapping]:
    """Return the configured JDBC source, or `file_source` if no URL is set, along with the name mapping."""
    name_mapping = SourceNameMapping(settings.tables, settings.columns)
    properties = dict(settings.properties)
    if not settings.url:
        return file_source, name_mapping
    if env_var := settings.password_variable:
        if env_var not in os.environ:
            raise ValueError(
                f"Set the environment variable {env_var} to the sales database's password"
            )
        properties["password"] = os.environ[env_var]
    return JdbcSource(settings.url, properties, settings.connections), name_mapping


def read_source(
    spark: SparkSession,
    source: FileSource | JdbcSource,
    name_mapping: SourceNameMapping = SourceNameMapping(),
) -> SalesTables:
    """Read the five sales tables with canonical names and declared types. Raise ValueError on missing columns.

    Source columns are validated first, because a file reader with an explicit schema
    silently fills missing columns with nulls.
    """
    tables = []
    for name in SalesTables._fields:
        column_mapping = name_mapping.columns.get(name, {})
        expected_fields = {
            column_mapping.get(column.name, column.name): column
            for column in StructType.fromDDL(SCHEMAS[name])
        }
        source_df = source.read(
            spark,
            name_mapping.tables.get(name, name),
            id_column=next(iter(expected_fields)),
        )
        source_columns = {column.lower() for column in source_df.columns}
        if missing_columns := [
            column for column in expected_fields if column.lower() not in source_columns
        ]:
            raise ValueError(
                f"The source of {name} lacks the columns {missing_columns}"
            )
        cast_columns = [
            col(f"`{column}`").cast(target.dataType).alias(target.name)
            for column, target in expected_fields.items()
        ]
        tables.append(source_df.select(*cast_columns))
    return SalesTables(*tables)
