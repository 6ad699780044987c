"""Business rules and constants for the mart, used as default arguments by the operators."""

from datetime import date

# Reporting period. The month index (``t``) is zero at FIRST_MONTH.
FIRST_MONTH = date(2019, 1, 1)
LAST_MONTH = date(2024, 12, 1)
SPAN_MONTHS = 72

# Lineage tags for the raw layer.
UNIT = "GBP_million"
API_SOURCE = "ONS_MRET"
PROJECTION_SOURCE = "ONS_MRET_calibrated"

# Economic regimes as (label, exclusive end date) pairs.
REGIMES = (
    ("pre_covid", date(2020, 3, 1)),
    ("covid_disruption", date(2021, 1, 1)),
    ("brexit_transition", date(2021, 7, 1)),
    ("post_brexit_adjustment", date(2022, 6, 1)),
    ("energy_crisis", date(2023, 1, 1)),
)
CURRENT_REGIME = "stabilisation"

# (series name substring, trade direction) pairs; the first match wins.
DIRECTION_RULES = (("imports", "import"), ("exports", "export"))

# Non-overlapping product categories, safe to sum within a market.
COMMODITY_CATEGORIES = ("energy", "food", "materials", "manufactured")
UNKNOWN = "unknown"

# Trailing baseline window size in rows, and the percentage deviation threshold for a disruption.
BASELINE_ROWS = 12
DISRUPTION_PCT = 15.0

SEED = 42
