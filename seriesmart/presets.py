"""Seed data: eight UK goods-trade series with their attributes, events and scenario."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from seriesmart.schemas import INPUT_SCHEMAS
from seriesmart.sources.tables import table_path

# Series: API code, name, display label, category and disruption risk weight.
SERIES = (
    ("BOKI", "uk_imports_total_goods", "Total Goods Imports", "headline", "0.00"),
    ("BOKH", "uk_exports_total_goods", "Total Goods Exports", "headline", "0.00"),
    ("BQKR", "uk_imports_eu", "Imports from EU", "geographic", "0.05"),
    ("BQKT", "uk_imports_non_eu", "Imports from Non-EU", "geographic", "0.05"),
    ("ELTO", "uk_imports_materials", "Raw Materials Imports", "materials", "0.20"),
    ("ELTQ", "uk_imports_fuels", "Fuel & Energy Imports", "energy", "0.30"),
    ("ELTM", "uk_imports_food", "Food & Beverage Imports", "food", "0.25"),
    (
        "ELTR",
        "uk_imports_manufactured",
        "Manufactured Goods Imports",
        "manufactured",
        "0.15",
    ),
)

# Disruption events: ID, name, start month, end month and description.
EVENTS = (
    ("EVT001", "COVID-19 Onset", "2020-03-01", "2020-09-01", "First lockdowns"),
    (
        "EVT002",
        "Brexit Transition End",
        "2021-01-01",
        "2021-06-01",
        "New customs checks",
    ),
    ("EVT003", "Supply Chain Crunch", "2021-06-01", "2022-01-01", "Shipping backlogs"),
    ("EVT004", "Energy Crisis", "2022-06-01", "2023-01-01", "Record gas prices"),
    ("EVT005", "Food Inflation Peak", "2022-09-01", "2023-06-01", "Record food prices"),
    (
        "EVT006",
        "Post-Crisis Stabilisation",
        "2023-01-01",
        "2024-12-01",
        "Calmer markets",
    ),
)

# Scenario parameters in GBP millions: series, base, monthly trend, seasonal amplitude, noise scale.
PARAMS = (
    ("uk_imports_total_goods", 38500.0, 15.0, 1200.0, 600.0),
    ("uk_exports_total_goods", 30200.0, 8.0, 900.0, 500.0),
    ("uk_imports_eu", 21000.0, -5.0, 700.0, 400.0),
    ("uk_imports_non_eu", 17500.0, 22.0, 500.0, 380.0),
    ("uk_imports_fuels", 3200.0, 5.0, 400.0, 200.0),
    ("uk_imports_food", 4800.0, 12.0, 300.0, 180.0),
    ("uk_imports_materials", 5600.0, 10.0, 400.0, 220.0),
    ("uk_imports_manufactured", 18000.0, 18.0, 900.0, 450.0),
)

# Scenario shocks: series, start month index, magnitude and decay. The start months are
# 2020-04 (15), 2021-01 (24), 2021-06 (29) and 2022-06 (41).
SHOCKS = (
    ("uk_imports_total_goods", 15, -6000.0, 0.08),
    ("uk_imports_total_goods", 24, -2000.0, 0.03),
    ("uk_imports_total_goods", 29, 3000.0, 0.04),
    ("uk_imports_total_goods", 41, 4500.0, 0.06),
    ("uk_exports_total_goods", 15, -5000.0, 0.07),
    ("uk_exports_total_goods", 24, -3500.0, 0.02),
    ("uk_exports_total_goods", 29, 2500.0, 0.05),
    ("uk_imports_eu", 15, -3500.0, 0.08),
    ("uk_imports_eu", 24, -4200.0, 0.01),
    ("uk_imports_non_eu", 15, -2500.0, 0.09),
    ("uk_imports_non_eu", 24, 2200.0, 0.0),
    ("uk_imports_fuels", 15, -800.0, 0.10),
    ("uk_imports_fuels", 41, 5800.0, 0.07),
    ("uk_imports_food", 15, -600.0, 0.15),
    ("uk_imports_food", 24, -900.0, 0.04),
    ("uk_imports_food", 41, 1200.0, 0.05),
    ("uk_imports_materials", 15, -1800.0, 0.06),
    ("uk_imports_materials", 24, -700.0, 0.03),
    ("uk_imports_materials", 29, 2100.0, 0.05),
    ("uk_imports_manufactured", 15, -4000.0, 0.07),
    ("uk_imports_manufactured", 24, -1500.0, 0.02),
    ("uk_imports_manufactured", 29, 3500.0, 0.04),
    ("uk_imports_manufactured", 41, 2000.0, 0.05),
)


def build_seed_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Build the five manually maintained input tables, keyed by table name."""
    rows = {
        "series_catalogue": [(code, series) for code, series, *_ in SERIES],
        "series_attributes": [
            (series, label, category, Decimal(weight), "uk")
            for _, series, label, category, weight in SERIES
        ],
        "disruption_events": EVENTS,
        "scenario_params": PARAMS,
        "scenario_shocks": SHOCKS,
    }
    return {
        name: spark.createDataFrame(rows[name], INPUT_SCHEMAS[name]) for name in rows
    }


def write_starter_tables(spark: SparkSession, data_dir: str) -> None:
    """Write the seed tables to ``data_dir``, skipping any that already exist."""
    for name, df in build_seed_tables(spark).items():
        df.repartition(1).write.parquet(table_path(data_dir, name), mode="ignore")
