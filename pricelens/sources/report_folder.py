"""Read and write folders of CSV report sheets with human-readable file names."""

import re
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    replace,
    substring_index,
    try_url_decode,
    try_validate_utf8,
    when,
)

from pricelens.functions.csv_text import join_fields
from pricelens.functions.text import safe_path_name
from pricelens.partitioning import get_task_count
from pricelens.sources.folders import Folder, map_concurrently
from pricelens.sources.small_files import Batches, percent_encode, write_groups

_UNSAFE_FILENAME_CHARS = re.compile(r"[%/\\:\x00-\x1f]")
_SHORTENED_NAME_PATTERN = re.compile("~[0-9a-f]{32}~")
_FULL_NAMES = "_full_names"


def _write_directly(lines: DataFrame, mounted_folder: str) -> None:
    def write(path: str, batches: Batches) -> None:
        with open(path, "wb") as file:
            file.writelines(
                line + b"\n"
                for batch in batches
                for line in batch["line"].cast("binary").to_pylist()
            )

    write_groups(
        lines,
        mounted_folder,
        ["sheet"],
        lambda sheet: percent_encode(sheet, _UNSAFE_FILENAME_CHARS),
        write,
    )


def _write_and_rename(lines: DataFrame, folder: Folder) -> None:
    with folder.scratch() as temp_dir:
        lines.write.option("maxRecordsPerFile", 0).partitionBy("sheet").text(
            f"{folder.path}/{temp_dir}"
        )

        def rename_part_file(sheet_dir: str) -> None:
            (part_file,) = folder.names(f"{temp_dir}/{sheet_dir}")
            folder.move(
                f"{temp_dir}/{sheet_dir}/{part_file}",
                percent_encode(
                    unquote(sheet_dir.removeprefix("sheet=")), _UNSAFE_FILENAME_CHARS
                ),
            )

        map_concurrently(
            [entry for entry in folder.names(temp_dir) if entry.startswith("sheet=")],
            rename_part_file,
        )


def get_sheet_folder(path: str, report_date: date) -> str:
    """Return the folder under `path` that contains the sheets for `report_date`."""
    return f"{path}/report_date={report_date}"


def write_sheets(sheets: DataFrame, path: str, report_date: date) -> None:
    """Write (file_name, position, header, cells) rows as CSV files in the folder given by `get_sheet_folder`.

    Overwrites the date's existing sheets. Each sheet is a single file regardless of size: lines are formatted
    before the shuffle, so the writing task only sorts and writes them. Characters that are invalid in file names
    are percent-encoded. Overlong names are shortened, and the originals are saved under `_full_names`.
    """
    file_name = col("file_name")
    header = when(col("position") == 1, join_fields(col("header")))
    line = concat_ws("\n", header, join_fields(col("cells")))
    lines = sheets.select(
        safe_path_name(file_name).alias("sheet"), "position", line.alias("line")
    )
    spark = sheets.sparkSession
    # The writer preserves sort order only if the partition column is the first sort key and is not a constant.
    sorted_lines = lines.repartition(
        get_task_count(spark), "sheet"
    ).sortWithinPartitions("sheet", "position")
    with Folder(spark, path).replacing(f"report_date={report_date}") as staging_path:
        folder = Folder(spark, staging_path)
        if folder.mounted_at:
            _write_directly(sorted_lines.drop("position"), folder.mounted_at)
        else:
            _write_and_rename(sorted_lines.drop("position"), folder)
        if any(map(_SHORTENED_NAME_PATTERN.search, folder.names())):
            name_mapping = sheets.select(
                safe_path_name(file_name).alias("stored_name"),
                file_name.alias("full_name"),
            )
            name_mapping.filter("stored_name != full_name").distinct().write.json(
                f"{staging_path}/{_FULL_NAMES}/names"
            )


def list_report_folder(spark: SparkSession, *paths: str) -> DataFrame:
    """Return `file_name`, `modified_at`, `file_text` and `n_bytes` for each non-empty file in the given folders.

    Files are opened only if `file_text` is used. Names shortened by `write_sheets` are restored.
    """
    basename = substring_index("path", "/", -1)
    files = (
        spark.read.format("binaryFile")
        .load(list(paths))
        .select(
            coalesce(
                try_url_decode(replace(basename, lit("+"), lit("%2B"))), basename
            ).alias("file_name"),
            col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
            try_validate_utf8(col("content").cast("string")).alias("file_text"),
            col("length").alias("n_bytes"),
        )
    )
    if not (
        mapping_paths := [
            f"{path}/{_FULL_NAMES}/names"
            for path in paths
            if Folder(spark, path).exists(_FULL_NAMES)
        ]
    ):
        return files
    name_mapping = (
        spark.read.schema("stored_name string, full_name string")
        .json(mapping_paths)
        .distinct()
    )
    joined_df = files.join(name_mapping, col("file_name") == col("stored_name"), "left")
    return joined_df.withColumn("file_name", coalesce("full_name", "file_name")).select(
        *files.columns
    )


def read_report_folder(spark: SparkSession, *paths: str) -> DataFrame:
    """Return the files from `list_report_folder` with the schema of the `report_files` input table."""
    return list_report_folder(spark, *paths).drop("n_bytes")
