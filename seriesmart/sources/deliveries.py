"""Read delivered CSV files as numbered lines, each with its file's header layout.

Spark's CSV reader applies one header to a whole directory, but column order varies by producer.
Both readers here return ``file_id``, ``line_no`` (0 for the header) and ``fields``, with the
header's ``width`` and the ``positions`` of the raw columns in it (-1 if absent). Empty lines are
skipped, and a file with no lines produces one row that is null except for ``file_id``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.operators.groups import lookup_join
from seriesmart.schemas import RAW_COLUMNS
from seriesmart.sources.csv_layer import with_file_position
from seriesmart.sources.files import checkpointed

# Large files are distributed across tasks in chunks of this many lines.
CHUNK_LINES = 4096

_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'


def split_fields(line: Column) -> Column:
    """Split a CSV line and unquote its fields, handling quoted commas and doubled quotes."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), inner).otherwise(
            field
        )

    tokens = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    return F.when(line.contains('"'), F.transform(tokens, unquote)).otherwise(
        F.split(line, ",")
    )


def lines_from_table(files: DataFrame) -> DataFrame:
    """Extract CSV lines from a table that stores one whole file per row in ``csv_text``."""
    lines = F.col("lines")
    starts = F.sequence(
        F.lit(0), F.greatest(F.array_size(lines) - 1, F.lit(0)), F.lit(CHUNK_LINES)
    )

    def build_chunk(start: Column) -> Column:
        return F.struct(start, F.get(lines, 0), F.slice(lines, start + 1, CHUNK_LINES))

    chunk_cols = F.inline_outer(F.transform(starts, build_chunk)).alias(
        "start", "first_line", "chunk"
    )
    chunks = (
        files.select(
            "file_id", F.array_remove(F.split("csv_text", r"\r?\n"), "").alias("lines")
        )
        .select("file_id", chunk_cols)
        .repartition("file_id", "start")
        .withColumn("header", split_fields(F.col("first_line")))
        .select("file_id", "start", "chunk", *_header_layout(F.col("header")))
    )
    return chunks.select(
        "*", F.posexplode_outer("chunk").alias("index", "line")
    ).select(
        "file_id",
        (F.col("start").cast("bigint") + F.col("index")).alias("line_no"),
        split_fields(F.col("line")).alias("fields"),
        "width",
        "positions",
    )


def lines_from_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV lines from all files in a directory, of any size. ``file_id`` is the file path."""
    scan = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    non_empty = scan.filter(~F.col("value").isin("", "\r"))
    lines = with_file_position(non_empty, "position", per_file=True).select(
        _canonical_path("file_path").alias("file_id"),
        (F.col("position") - 1).alias("line_no"),
        split_fields(F.regexp_replace("value", r"\r\z", "")).alias("fields"),
    )
    first_lines = lines.filter(F.col("line_no") == 0)
    headers = checkpointed(
        first_lines.select("file_id", *_header_layout(F.col("fields")))
    )
    input_paths = spark.createDataFrame(
        [(name,) for name in scan.inputFiles()], "path string"
    )
    files = input_paths.select(_canonical_path("path").alias("file_id"))
    empty_files = files.join(headers, "file_id", "left_anti")
    lines_with_layout = lookup_join(lines, headers, ["file_id"], "inner")
    return lines_with_layout.unionByName(empty_files, allowMissingColumns=True)


def _header_layout(header: Column) -> list[Column]:
    positions = [F.array_position(header, name).cast("int") - 1 for name in RAW_COLUMNS]
    return [F.array_size(header).alias("width"), F.array(*positions).alias("positions")]


def _canonical_path(column: str) -> Column:
    # File listings return file:///a, whereas scan metadata returns file:/a.
    return F.regexp_replace(column, r"\A(\w+):///", "$1:/")
