"""Jobs that build the star schema, table by table or as a whole."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.defaults import DISRUPTION_PCT, SPAN_MONTHS, UNKNOWN
from seriesmart.operators.dimensions import build_dim_date, build_dim_series
from seriesmart.operators.fact import MEASURE, select_measures
from seriesmart.operators.profile import table_shapes
from seriesmart.operators.raw import union_all
from seriesmart.operators.scenario import project_scenario
from seriesmart.operators.staging import build_staging
from seriesmart.plans.build import (
    FACT,
    STAGING,
    TABLES,
    build_validated_dim_event,
    build_star_schema,
    build_tables,
    build_fact_from_raw,
    register_star_schema,
    publish,
    run_checks,
)
from seriesmart.plans.ingestion import ingest_payloads
from seriesmart.plans.inputs import (
    read_all_feeds,
    read_attributes,
    read_events,
    read_raw,
    read_scenario,
    read_staged,
)
from seriesmart.sources.csv_layer import with_file_position
from seriesmart.sources.files import checkpointed
from seriesmart.sources.warehouse import Warehouse

# Facts are clustered by series, so partial aggregation per series reduces the data before any
# shuffle. Only the source count needs row-level joins, and those select little beyond the join key.
# Events are exploded into months to allow an equi-join. The dates they cover are broadcast, as
# they don't grow with the number of series.
TRADE_BY_EVENT_SQL = """
WITH event_months AS (
    SELECT event_id,
        explode(sequence(year(start_date) * 12 + month(start_date),
                         year(end_date) * 12 + month(end_date))) AS month_no
    FROM dim_event
    WHERE start_date <= end_date
), covered AS (
    SELECT event_id, year, date_id
    FROM dim_date JOIN event_months ON month_no = year * 12 + month_num
), described AS (
    SELECT series_id,
        coalesce(commodity_category, :unknown) AS commodity_category,
        coalesce(trade_direction, :unknown) AS trade_direction
    FROM dim_series
), per_series AS (
    SELECT /*+ BROADCAST(covered) */ series_id, event_id, year,
        count(*) AS row_count,
        sum(value_gbp_m) AS total_value,
        count_if(abs(deviation_from_12m_avg_pct) > :threshold) AS disrupted_count
    FROM fact_trade_monthly JOIN covered USING (date_id)
    GROUP BY ALL
), totals AS (
    SELECT event_id, year, commodity_category, trade_direction,
        sum(row_count) AS row_count,
        count(*) AS series_count,
        sum(total_value) AS total_value,
        sum(disrupted_count) AS disrupted_count
    FROM per_series JOIN described USING (series_id)
    GROUP BY ALL
), sources AS (
    SELECT /*+ BROADCAST(covered) */ event_id, year, commodity_category, trade_direction,
        count(DISTINCT source) AS source_count
    FROM (SELECT trade_id, series_id FROM fact_trade_monthly)
    JOIN described USING (series_id)
    JOIN stg_trade USING (trade_id)
    JOIN covered ON date_id = trade_date
    GROUP BY ALL
)
SELECT event_id, year, commodity_category, trade_direction,
    row_count, series_count, source_count, total_value, disrupted_count
FROM totals JOIN sources USING (event_id, year, commodity_category, trade_direction)
"""


def stg_trade(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write and export the cleaned raw rows with a contiguous surrogate key."""
    return publish(
        Warehouse(spark, output_root), STAGING, build_staging(read_raw(spark, data_dir))
    )


def dim_date(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write and export the calendar attributes and economic regime of every observed date."""
    dates = build_dim_date(read_staged(spark, data_dir))
    return publish(Warehouse(spark, output_root), "dim_date", dates)


def dim_series(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write and export the label, direction, category and risk weight of every observed series."""
    series = build_dim_series(
        read_staged(spark, data_dir), read_attributes(spark, data_dir)
    )
    return publish(Warehouse(spark, output_root), "dim_series", series)


def dim_event(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write and export the typed disruption events, rejecting all if any key or date is invalid."""
    events = build_validated_dim_event(read_events(spark, data_dir))
    return publish(Warehouse(spark, output_root), "dim_event", events)


def fact_trade_monthly(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write and export every observation with its change, rolling averages and deviation."""
    fact = build_fact_from_raw(
        read_raw(spark, data_dir), read_attributes(spark, data_dir)
    )
    return publish(Warehouse(spark, output_root), FACT, fact)


def quality_report(
    spark: SparkSession,
    data_dir: str,
    rows_per_series: int = SPAN_MONTHS,
    series_count: int | None = None,
) -> DataFrame:
    """Run the post-build checks. By default, every series in ``series_attributes`` is expected.

    Fact rows map one-to-one to staged rows, so the checks use those without building any tables.
    """
    if series_count is None:
        series_count = read_attributes(spark, data_dir).count()
    return run_checks(
        select_measures(read_staged(spark, data_dir)), series_count, rows_per_series
    )


def star_schema(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Build the full star schema, and report the size of each stored table and its export."""
    warehouse = Warehouse(spark, output_root)
    passed = _build_mart(warehouse, read_raw(spark, data_dir), data_dir)
    tables = table_shapes({name: warehouse.read(name) for name in TABLES}).drop(
        "column_names"
    )
    exports = table_shapes({name: warehouse.read_export(name) for name in TABLES})
    export_counts = exports.select(
        "table_name", F.col("row_count").alias("exported_rows")
    )
    return tables.join(export_counts, "table_name").withColumn(
        "checks_passed", F.lit(passed)
    )


def payloads_to_fact(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Ingest API responses into the raw layer, build the mart and return the fact table.

    If no series has data, the mart is built from the existing raw layer.
    """
    warehouse = Warehouse(spark, output_root)
    ingested = ingest_payloads(spark, data_dir, warehouse.root)
    _build_mart(
        warehouse, warehouse.read_raw() if warehouse.has_raw() else ingested, data_dir
    )
    return warehouse.read(FACT)


def scenario_to_fact(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the noise-free scenario to the raw layer, build the mart and return the fact table."""
    warehouse = Warehouse(spark, output_root)
    raw = warehouse.land_raw(
        project_scenario(*read_scenario(spark, data_dir), seed=None)
    )
    _build_mart(warehouse, raw, data_dir)
    return warehouse.read(FACT)


def star_schema_restart(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Simulate failure recovery: build, interrupt a rebuild with the updates, then resume it.

    Returns each table's row count and total value after the ``first`` and ``restarted`` builds.
    """
    warehouse = Warehouse(spark, output_root)
    dim_inputs = read_attributes(spark, data_dir), read_events(spark, data_dir)
    first = _snapshot_row_counts(
        "first", build_tables(warehouse, read_raw(spark, data_dir), *dim_inputs)
    )
    updated = read_all_feeds(spark, data_dir)
    build_tables(warehouse, updated, *dim_inputs, stop_after="dim_date")
    restarted = _snapshot_row_counts(
        "restarted", build_tables(warehouse, updated, *dim_inputs)
    )
    return first.unionByName(restarted)


def mart_csv_export(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Export the five tables, and read the fact rows back with their position in the export."""
    warehouse = Warehouse(spark, output_root)
    attributes = read_attributes(spark, data_dir)
    events = read_events(spark, data_dir)
    build_tables(warehouse, read_raw(spark, data_dir), attributes, events)
    records = warehouse.read_export(FACT).select(
        F.col("trade_id").cast("bigint"),
        "series_id",
        F.col("date_id").cast("date"),
        F.col(MEASURE).cast("double"),
    )
    return with_file_position(records, "record_no").select(
        "record_no", *records.columns
    )


def stored_star_query(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Aggregate trade by event with SQL over the stored tables, building them if none exist."""
    warehouse = Warehouse(spark, output_root)
    if not any(map(warehouse.has, TABLES)):
        attributes = read_attributes(spark, data_dir)
        events = read_events(spark, data_dir)
        build_tables(warehouse, read_raw(spark, data_dir), attributes, events)
    register_star_schema(spark, warehouse.root)
    return spark.sql(
        TRADE_BY_EVENT_SQL, {"unknown": UNKNOWN, "threshold": DISRUPTION_PCT}
    )


def _build_mart(warehouse: Warehouse, raw: DataFrame | str, data_dir: str) -> bool:
    spark = warehouse.spark
    attributes = read_attributes(spark, data_dir)
    events = read_events(spark, data_dir)
    return build_star_schema(raw, attributes, events, warehouse.root)


def _snapshot_row_counts(phase: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Materialise each table's row count and total before a later build overwrites its files."""

    def summarise_table(name: str, df: DataFrame) -> DataFrame:
        total = F.sum(MEASURE) if MEASURE in df.columns else F.lit(None).cast("double")
        return df.agg(
            F.lit(phase).alias("phase"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            total.alias("value_total"),
        )

    return checkpointed(
        union_all(summarise_table(name, df) for name, df in tables.items())
    )
