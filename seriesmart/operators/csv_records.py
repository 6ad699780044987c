"""Parsing, validation and type inference for the lines of input CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.text import (
    empty_to_null,
    is_decimal,
    is_integer,
    is_timestamp,
    parse_date,
    parse_number,
)
from seriesmart.operators.groups import lookup_join
from seriesmart.schemas import RAW_COLUMNS
from seriesmart.sources.files import checkpointed

ACCEPTED_STATUSES = ("ok", "no_records")

# One bit per candidate type, in order of preference.
_TYPE_BITS = {"bigint": 1, "double": 2, "date": 4, "timestamp": 8}


def get_field_by_name(name: str) -> Column:
    """Return a line's field by its name in the file's header, or null if empty or missing."""
    return empty_to_null(F.get("fields", F.get("positions", RAW_COLUMNS.index(name))))


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Map each line's fields to the raw columns using its file's header, and validate them.

    A record is bad if its field count differs from the header's, or if its period or value
    is non-empty but cannot be parsed.
    """

    def is_unparseable(name: str) -> Column:
        return F.col(f"{name}_text").isNotNull() & F.col(name).isNull()

    raw = lines.select(
        "file_id",
        F.col("line_no").alias("record_no"),
        (F.array_min("positions") >= 0).alias("header_ok"),
        (F.array_size("fields") != F.col("width")).alias("ragged"),
        *[get_field_by_name(name).alias(name) for name in RAW_COLUMNS],
    ).withColumnsRenamed({"period": "period_text", "value": "value_text"})
    typed = raw.withColumns(
        {
            "period": parse_date(F.col("period_text")),
            "value": parse_number(F.col("value_text")),
        }
    )
    is_bad = F.col("ragged") | is_unparseable("period") | is_unparseable("value")
    return typed.select(
        "file_id", "record_no", "header_ok", *RAW_COLUMNS, is_bad.alias("is_bad")
    )


def to_typed_records(parsed: DataFrame) -> DataFrame:
    """Return records from files with a valid header. Bad records are kept with null data."""
    data_columns = [
        F.when(~F.col("is_bad"), F.col(name)).alias(name) for name in RAW_COLUMNS
    ]
    records = parsed.filter(F.col("header_ok") & (F.col("record_no") > 0))
    return records.select("file_id", "record_no", *data_columns, "is_bad")


def validate_files(parsed: DataFrame) -> DataFrame:
    """Return each file's strict-load status, total and bad record counts, and first bad record."""
    is_record = F.col("record_no") > 0
    bad_record_no = F.when(
        F.col("header_ok") & is_record & F.col("is_bad"), F.col("record_no")
    )
    file_stats = parsed.groupBy("file_id", "header_ok").agg(
        F.count_if(is_record).alias("record_count"),
        F.count(bad_record_no).alias("bad_count"),
        F.min(bad_record_no).alias("first_bad_record"),
    )
    status = (
        F.when(F.col("header_ok").isNull(), "no_header")
        .when(~F.col("header_ok"), "bad_header")
        .when(F.col("bad_count") > 0, "bad_records")
        .when(F.col("record_count") == 0, "no_records")
        .otherwise("ok")
    )
    return file_stats.select(
        "file_id",
        status.alias("status"),
        "record_count",
        F.when(F.col("header_ok"), F.col("bad_count")).alias("bad_count"),
        "first_bad_record",
    )


def load_strict(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split materialised lines into accepted files' records and a report of rejected files."""
    rejected = checkpointed(
        validate_files(parsed).filter(~F.col("status").isin(*ACCEPTED_STATUSES))
    )
    return (
        lookup_join(to_typed_records(parsed), rejected, ["file_id"], "left_anti"),
        rejected,
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer column types per file: the first type matching all non-empty fields, else ``string``.

    Records whose field count differs from the header's are ignored.
    """
    well_formed = lines.filter(F.array_size("fields") == F.col("width"))
    fields = well_formed.select(
        "*", F.posexplode_outer("fields").alias("index", "text")
    )
    text = F.col("text")
    field_mask = (
        F.when((F.col("line_no") == 0) | (text == ""), F.lit(None))
        .when(is_integer(text), _TYPE_BITS["bigint"] | _TYPE_BITS["double"])
        .when(is_decimal(text), _TYPE_BITS["double"])
        .when(parse_date(text).isNotNull(), _TYPE_BITS["date"])
        .when(is_timestamp(text), _TYPE_BITS["timestamp"])
        .otherwise(0)
    )
    # Grouping by the name, which only the header line has, keeps this a hash aggregation.
    name = F.when(F.col("line_no") == 0, empty_to_null(text))
    type_counts = fields.groupBy(
        "file_id", "index", name.alias("name"), field_mask.alias("fits")
    ).count()
    column_stats = type_counts.groupBy("file_id", "index").agg(
        F.max("name").alias("column_name"),
        F.bit_and("fits").alias("fits"),
        F.sum(F.when(F.col("fits").isNotNull(), F.col("count")).otherwise(0)).alias(
            "filled_count"
        ),
    )
    column_mask = F.col("fits")
    candidates = [
        F.when(column_mask.bitwiseAND(bit) != 0, dtype)
        for dtype, bit in _TYPE_BITS.items()
    ]
    return column_stats.select(
        "file_id",
        (F.col("index") + 1).alias("column_no"),
        "column_name",
        F.coalesce(*candidates, F.lit("string")).alias("inferred_type"),
        "filled_count",
    )
