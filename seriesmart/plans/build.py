"""Build, write, export and validate the staging table, three dimensions and the fact table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from seriesmart.defaults import SPAN_MONTHS
from seriesmart.operators.dimensions import (
    ConstraintViolationError,
    build_dim_date,
    build_dim_event,
    build_dim_series,
    validate_events,
)
from seriesmart.operators.fact import build_fact
from seriesmart.operators.quality import check_fact, compute_fingerprint
from seriesmart.operators.staging import (
    build_staging,
    clean_raw,
    build_keyed_values,
    standardise,
)
from seriesmart.sources.csv_layer import read_raw_csv
from seriesmart.sources.files import (
    checkpointed,
    read_json_marker,
    scratch_space,
    write_note,
)
from seriesmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGING, FACT = "stg_trade", "fact_trade_monthly"

# Table names in build order.
TABLES = (STAGING, "dim_date", "dim_series", "dim_event", FACT)
_DIMENSION_KEYS = {
    "dim_date": ["date_id"],
    "dim_series": ["series_id"],
    "dim_event": ["event_id"],
}

# Marker file recording whether an unfinished build completed staging, its most expensive step.
_PROGRESS_FILE = "build.json"


def build_star_schema(
    raw: DataFrame | str,
    attributes: DataFrame,
    events: DataFrame,
    output_root: str,
    rows_per_series: int = SPAN_MONTHS,
) -> bool:
    """Overwrite the five tables and their exports, and return whether the quality checks pass.

    ``raw`` is a DataFrame or a path to CSV with a header. A failed check only logs a warning.
    """
    warehouse = Warehouse(attributes.sparkSession, output_root)
    if not isinstance(raw, DataFrame):
        raw = read_raw_csv(warehouse.spark, str(raw))
    tables = build_tables(warehouse, raw, attributes, events)
    return run_checks(tables[FACT], attributes.count(), rows_per_series).first()[
        "all_passed"
    ]


def build_tables(
    warehouse: Warehouse,
    raw: DataFrame,
    attributes: DataFrame,
    events: DataFrame,
    stop_after: str = FACT,
) -> dict[str, DataFrame]:
    """Write and export the tables up to and including ``stop_after``, and return them by name.

    If the previous build did not finish, its staging table is reused as long as its fingerprint
    matches the cleaned ``raw`` data. All other tables are always rebuilt.
    """
    if stop_after not in TABLES:
        raise ValueError(f"stop_after must be one of {', '.join(TABLES)}")
    staging = _load_resumable_staging(warehouse, raw)
    if staging is None:
        with scratch_space(warehouse.spark):
            staging = publish(warehouse, STAGING, build_staging(raw))
        _save_progress(warehouse, resumable=True)
    tables = {STAGING: staging}
    builders = {
        "dim_date": lambda: build_dim_date(staging),
        "dim_series": lambda: build_dim_series(staging, attributes),
        "dim_event": lambda: build_validated_dim_event(events),
        FACT: lambda: build_fact(staging, tables["dim_date"], tables["dim_series"]),
    }
    for name, builder in builders.items():
        if stop_after in tables:
            log.warning("build stopped after %s", stop_after)
            return tables
        tables[name] = publish(warehouse, name, builder())
    _save_progress(warehouse, resumable=False)
    return tables


def build_fact_from_raw(raw: DataFrame, attributes: DataFrame) -> DataFrame:
    """Build the fact table from raw data without writing the staging or dimension tables."""
    staging = standardise(build_keyed_values(raw), "trade_id")
    return build_fact(
        staging, build_dim_date(staging), build_dim_series(staging, attributes)
    )


def publish(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite one of the five tables and its export. Fact rows must still be sorted as built."""
    if name == STAGING:
        _save_progress(warehouse, resumable=False)
    if name == FACT:
        return warehouse.publish_ordered(name, rows)
    return warehouse.publish(name, rows, _DIMENSION_KEYS.get(name, ()))


def register_star_schema(spark: SparkSession, output_root: str) -> None:
    """Register the five stored tables so ``spark.sql`` can query them by name in any session."""
    Warehouse(spark, output_root).register(TABLES)


def build_validated_dim_event(events: DataFrame) -> DataFrame:
    """Build the event dimension. On any constraint violation, log an error and return it empty."""
    try:
        validate_events(events)
    except ConstraintViolationError as exc:
        log.error("events refused: %s", exc)
        return build_dim_event(events).limit(0)
    return build_dim_event(events)


def run_checks(fact: DataFrame, series_count: int, rows_per_series: int) -> DataFrame:
    """Run the post-build quality checks, log each result and return the report."""
    report = checkpointed(check_fact(fact, series_count, rows_per_series))
    for name, observed, expected, passed, _ in report.collect():  # one row per check
        level = logging.INFO if passed else logging.WARNING
        log.log(level, "check %s: observed %d, expected %d", name, observed, expected)
    return report


def _save_progress(warehouse: Warehouse, resumable: bool) -> None:
    write_note(
        warehouse.spark,
        warehouse.progress_path(_PROGRESS_FILE),
        {"resumable": resumable},
    )


def _load_resumable_staging(warehouse: Warehouse, raw: DataFrame) -> DataFrame | None:
    progress = read_json_marker(
        warehouse.spark, warehouse.progress_path(_PROGRESS_FILE)
    )
    if not (progress and progress["resumable"]):
        return None
    staging = warehouse.read(STAGING)
    if compute_fingerprint(staging.drop("trade_id")) != compute_fingerprint(
        clean_raw(raw)
    ):
        return None
    log.info("resuming an unfinished build from its staging table")
    return staging
