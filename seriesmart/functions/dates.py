"""Date expressions. Months are dates or integer indices, so results are time zone independent."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesmart.defaults import CURRENT_REGIME, FIRST_MONTH, REGIMES


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_step(day: Column | str, origin: date = FIRST_MONTH) -> Column:
    """Return the month index: calendar months since ``origin``, negative for earlier months."""
    return (F.year(day) - origin.year) * 12 + (F.month(day) - origin.month)


def step_date(step: Column | str, origin: date = FIRST_MONTH) -> Column:
    """Return the first day of the month ``step`` months after ``origin``."""
    return F.add_months(F.lit(origin.replace(day=1)), step)


def step_range(first: date, last: date, origin: date = FIRST_MONTH) -> range:
    """Return the month indices from ``first`` to ``last``, inclusive."""
    start, end = (
        (day.year - origin.year) * 12 + day.month - origin.month
        for day in (first, last)
    )
    if end < start:
        raise ValueError(
            f"the last month {last:%Y-%m} lies before the first, {first:%Y-%m}"
        )
    return range(start, end + 1)


def calendar_parts(day: Column | str) -> dict[str, Column]:
    """Return a date's ``year``, ``month_num`` and ``quarter`` expressions for ``withColumns``."""
    return {
        "year": F.year(day).cast("bigint"),
        "month_num": F.month(day).cast("bigint"),
        "quarter": F.quarter(day).cast("bigint"),
    }


def month_name(day: Column | str) -> Column:
    """Return the three-letter English month abbreviation, such as ``Sep``."""
    return F.monthname(day)


def quarter_label(day: Column | str) -> Column:
    """Format a date as a calendar quarter label, such as ``Q1 2020``."""
    return F.concat(F.lit("Q"), F.quarter(day), F.lit(" "), F.year(day))


def classify_period(
    day: Column,
    regimes: Sequence[tuple[str, date]] = REGIMES,
    default: str = CURRENT_REGIME,
) -> Column:
    """Return the first regime whose cutoff is strictly after the date, otherwise ``default``."""
    regime_cases = [F.when(day < F.lit(cutoff), label) for label, cutoff in regimes]
    return F.coalesce(*regime_cases, F.when(day.isNotNull(), default))
