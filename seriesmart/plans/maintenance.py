"""Jobs that apply new months and revisions to stored tables.

Each job initialises its table from the raw layer if it doesn't exist under ``output_root``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.defaults import LAST_MONTH
from seriesmart.operators import revisions
from seriesmart.operators.fact import MEASURE
from seriesmart.operators.panel import PANEL_KEY, monthly_panel, build_partitioned_panel
from seriesmart.plans.inputs import read_all_feeds, read_panel, read_raw
from seriesmart.sources.incremental import KeyedTable
from seriesmart.sources.tables import read_table
from seriesmart.sources.warehouse import Warehouse


def panel_upsert(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert the update feed into the stored panel, and flag the inserted and updated rows."""
    path = Warehouse(spark, output_root).table_path("panel")
    table = KeyedTable(spark, path, PANEL_KEY, grouped=False)
    if not table.exists():
        table.create(read_panel(spark, data_dir).withColumn("action", F.lit("kept")))
    table.merge(_read_update_panel(spark, data_dir), revisions.upserted_rows)
    return table.read()


def fact_incremental_refresh(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Refresh the stored window metrics, recomputing only the series with updates."""
    table = KeyedTable(
        spark, Warehouse(spark, output_root).table_path("panel_metrics"), PANEL_KEY
    )
    if not table.exists():
        table.create(revisions.compute_panel_metrics(read_panel(spark, data_dir)))
    table.merge(_read_update_panel(spark, data_dir), revisions.changed_metrics)
    return table.read().drop("ingested_at")


def fact_year_backfill(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    year: int = LAST_MONTH.year,
) -> DataFrame:
    """Backfill one year of baselines with the updates, overwriting only that partition."""
    warehouse = Warehouse(spark, output_root)
    name = "baselines_by_year"
    path = warehouse.table_path(name)
    if not warehouse.has(name):
        warehouse.replace_partitioned(
            name, _compute_baselines(read_raw(spark, data_dir)), "year"
        )
    # Later years can't affect the result, but gaps can extend the lookback into any earlier year.
    through_year = F.col("period") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    baselines = _compute_baselines(read_all_feeds(spark, data_dir).filter(through_year))
    warehouse.replace_partition(name, baselines, "year", year)
    return spark.read.schema(baselines.schema).parquet(path).select(*baselines.columns)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of each monthly value, with its validity interval in ingestion time."""
    return revisions.revision_history(read_all_feeds(spark, data_dir))


def panel_as_of(
    spark: SparkSession, data_dir: str, cutoff: str = "2023-01-01"
) -> DataFrame:
    """Return the values and deviations as known before ``cutoff``, alongside the current ones."""
    return revisions.panel_as_of(read_raw(spark, data_dir), cutoff)


def _read_update_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_panel(read_table(spark, data_dir, "trade_updates"))


def _compute_baselines(raw: DataFrame) -> DataFrame:
    return revisions.compute_panel_metrics(build_partitioned_panel(raw)).select(
        "series_id",
        "date_id",
        F.year("date_id").alias("year"),
        MEASURE,
        "rolling_12m_avg",
    )
