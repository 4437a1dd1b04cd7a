"""Read and write two CSV formats: the registry export for downstream systems, and search results for spreadsheets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.functions.numbers import plain_decimals
from firmatlas.functions.text import or_null, strip
from firmatlas.sources.folders import Location
from firmatlas.sources.schemas import (
    POINT_COLUMNS,
    PRECISION_COLUMNS,
    TEXT_COLUMNS,
    string_schema,
)
from firmatlas.sources.task_files import write_concatenated_files

SHEET_COLUMNS = (*TEXT_COLUMNS, *POINT_COLUMNS, *PRECISION_COLUMNS, "distancia_km")

_NUMERIC_COLUMNS = (*POINT_COLUMNS, "distancia_km")
_REGISTRY_SCHEMA = f"{string_schema(*TEXT_COLUMNS)}, latitude double, longitude double"
_REGISTRY_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Part files are numbered with five digits; above this limit, file name order would no longer match sort order.
_MAX_FILES = 100_000


def write_registry_csv(df: DataFrame, folder: Location, compress: bool = True) -> None:
    """Write the text and coordinate columns to a new folder of CSV files, globally sorted by cnpj in file name order."""
    df = df.select(*TEXT_COLUMNS, *POINT_COLUMNS)
    # Salt with a row hash so that rows with a duplicate or missing cnpj can spread across several files.
    partition_args = ["cnpj", F.xxhash64(*df.columns)]
    if int(folder.spark.conf.get("spark.sql.shuffle.partitions")) > _MAX_FILES:
        partition_args.insert(0, _MAX_FILES)
    sorted_df = df.repartitionByRange(*partition_args).sortWithinPartitions("cnpj")
    sorted_df.write.csv(
        folder.path,
        compression="gzip" if compress else "none",
        emptyValue="",
        **_REGISTRY_CSV_OPTIONS,
    )


def read_registry_csv(folder: Location) -> DataFrame:
    """Read the files written by ``write_registry_csv``. Missing strings are returned as ''."""
    return folder.spark.read.csv(
        folder.path, _REGISTRY_SCHEMA, multiLine=True, **_REGISTRY_CSV_OPTIONS
    ).fillna("")


def _format_sheet_line() -> Column:
    cells = F.array(
        *(
            plain_decimals(name) if name in _NUMERIC_COLUMNS else name
            for name in SHEET_COLUMNS
        )
    )
    return F.array_join(
        F.transform(cells, lambda cell: strip(F.regexp_replace(cell, "[;\r\n]", " "))),
        ";",
    )


def write_search_sheets(results_df: DataFrame, folder: Location) -> None:
    """Write each search's results, nearest first, to ``search_ID.csv`` in a new folder.

    For spreadsheet compatibility, files have a byte order mark, unquoted ';'-delimited cells and no trailing newline.
    """
    file_name = F.format_string("search_%d.csv", "search_id")
    sort_cols = ["distancia_km", "id"]
    lines_df = results_df.select(
        file_name.alias("name"), *sort_cols, _format_sheet_line().alias("text")
    )
    write_concatenated_files(
        lines_df,
        folder,
        sort_cols,
        "\N{BYTE ORDER MARK}" + ";".join(SHEET_COLUMNS) + "\n",
        "\n",
    )


def read_search_sheets(folder: Location) -> DataFrame:
    """Read the data rows written by ``write_search_sheets``, adding ``search_id`` and a 1-based ``line_no``."""
    search_id = F.regexp_extract(
        "_metadata.file_name", r"search_(-?[0-9]+)\.csv", 1
    ).cast("bigint")
    # A task reads its file block sequentially, so monotonically increasing ids preserve line order within a block.
    sort_key = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    raw_df = folder.spark.read.text(folder.path, lineSep="\n")
    keyed_df = raw_df.select(
        search_id.alias("search_id"),
        sort_key.alias("place"),
        F.col("value").alias("line"),
    )
    lines_df = keyed_df.withColumn(
        "line_no",
        F.row_number().over(Window.partitionBy("search_id").orderBy("place")) - 1,
    )
    split_df = lines_df.where("line_no > 0").withColumn("cells", F.split("line", ";"))
    cells = {name: F.col("cells")[index] for index, name in enumerate(SHEET_COLUMNS)}
    return split_df.select(
        "search_id",
        F.col("line_no").cast("bigint"),
        *(
            (or_null(cell).cast("double") if name in _NUMERIC_COLUMNS else cell).alias(
                name
            )
            for name, cell in cells.items()
        ),
    )
