"""Convert API responses to raw rows. Unparseable fields become null and the row is retained."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.defaults import API_SOURCE, SPAN_MONTHS
from seriesmart.functions.text import parse_month, parse_number
from seriesmart.operators.groups import find_skewed_groups, salted_join
from seriesmart.operators.raw import stamp_lineage
from seriesmart.sizing import get_partition_count
from seriesmart.sources.payloads import decode, flatten


def get_latest_documents(fetches: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each catalogue row with the latest decoded fetch for its code, if any.

    There is no fallback to an earlier fetch if the latest one failed. Superseded response bodies
    are dropped before the shuffle and are never parsed.
    """
    fetch = F.struct("fetched_at", "fetch_id", "http_status", "body")
    latest = (
        fetches.groupBy("code")
        .agg(F.max(fetch).alias("fetch"))
        .select("code", "fetch.*")
    )
    # Force a sort-merge join: bodies compress so well that Spark could wrongly broadcast them.
    joined = catalogue.join(latest.hint("merge"), "code", "left")
    # Each document explodes into roughly SPAN_MONTHS rows.
    num_partitions = get_partition_count(
        catalogue.sparkSession, catalogue.count() * SPAN_MONTHS
    )
    documents = decode(joined.repartition(num_partitions, "code"))
    return documents.select("code", "series", "fetch_id", "months", "month_count")


def join_catalogue(
    df: DataFrame, catalogue: DataFrame, landed_fetches: DataFrame, how: str
) -> DataFrame:
    """Join batch or streaming fetches to the catalogue.

    Codes that are skewed in ``landed_fetches`` are salted across all partitions.
    """
    skewed_groups = find_skewed_groups(landed_fetches, ["code"], weight=SPAN_MONTHS)
    return salted_join(df, catalogue, ["code"], skewed_groups, "fetch_id", how)


def parse_monthly_entries(documents: DataFrame, *keys: str) -> DataFrame:
    """Flatten the documents and parse ``period`` and ``value``, keeping the original text."""
    return flatten(documents, *keys).withColumns(
        {
            "period": parse_month(F.col("date_text")),
            "value": parse_number(F.col("value_text")),
        }
    )


def build_raw_rows(documents: DataFrame, ingested_at: str | None = None) -> DataFrame:
    """Build one raw row per monthly entry in the documents."""
    entries = parse_monthly_entries(documents, "series").select(
        "period", "value", "series"
    )
    return stamp_lineage(entries, API_SOURCE, ingested_at)


def build_delivery_report(documents: DataFrame) -> DataFrame:
    """Report the record count for each catalogued code, along with the total across all codes."""
    total = documents.agg(F.sum("month_count")).scalar()
    return documents.select(
        "code",
        "series",
        "fetch_id",
        F.col("month_count").alias("record_count"),
        F.when(F.col("month_count") > 0, "ok").otherwise("no_data").alias("status"),
        total.alias("total_records"),
    )


def find_series_without_data(documents: DataFrame) -> DataFrame:
    """Return the catalogued series that have no records under any of their codes."""
    record_counts = documents.groupBy("series").agg(
        F.sum("month_count").alias("records")
    )
    return record_counts.filter(F.col("records") == 0).select("series")


def classify_fetches(fetches: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the status of each fetch, with its series if the code is catalogued."""
    # Decode before joining to avoid shuffling the response bodies of frequently fetched codes.
    statuses = decode(fetches).select("fetch_id", "code", "status", "month_count")
    joined = join_catalogue(statuses, catalogue, fetches, "left")
    return joined.select("fetch_id", "code", "series", "status", "month_count")


def find_rejected_fields(fetches: DataFrame) -> DataFrame:
    """Return the dates and values in usable fetches that parse to null, with their original text."""

    def build_field_struct(name: str, parsed_column: str) -> Column:
        return F.struct(
            F.lit(name).alias("field_name"),
            F.col(f"{name}_text").alias("raw_text"),
            F.col(parsed_column).isNull().alias("rejected"),
        )

    fields = parse_monthly_entries(decode(fetches), "fetch_id").select(
        "fetch_id",
        "entry_no",
        F.inline(
            F.array(
                build_field_struct("date", "period"),
                build_field_struct("value", "value"),
            )
        ),
    )
    reason = F.when(F.col("raw_text").isNull(), "missing").otherwise("unreadable")
    return fields.filter("rejected").select(
        "fetch_id", "entry_no", "field_name", reason.alias("reason"), "raw_text"
    )
