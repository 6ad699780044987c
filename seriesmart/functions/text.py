"""Parse strings into typed values, leniently (invalid input is null) or strictly (it raises).

Spark's casts are too permissive, accepting ``1d`` as a number or ``2020`` as a date, so every
parser validates the format first.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesmart.defaults import DIRECTION_RULES

_YEAR = r"(?!0000)[0-9]{4}"
_DAY = _YEAR + r"-[0-9]{2}-[0-9]{2}"
_CLOCK = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"
_NAMED_MONTH = _YEAR + r" (?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)"
_INTEGER = r"[+-]?[0-9]{1,18}"
_DECIMAL = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
_NON_FINITE = r"(?i:nan|[+-]?inf(?:inity)?)"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def is_integer(text: Column) -> Column:
    """Check whether the text is an integer that is guaranteed to fit in a ``bigint``."""
    return _matches(text, _INTEGER)


def is_decimal(text: Column) -> Column:
    """Check for ASCII digits with optional sign, decimal point, exponent and surrounding spaces."""
    return _matches(text, _DECIMAL)


def is_timestamp(text: Column) -> Column:
    """Check for a valid ISO timestamp without a time zone, such as ``2020-02-29T08:15:00.25``."""
    return (
        _matches(text, f"{_DAY}T{_CLOCK}")
        & text.substr(1, 10).try_cast("date").isNotNull()
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal number as a double. Other input, including ``NaN`` and ``1,234``, is null."""
    return F.when(is_decimal(text), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for invalid input."""
    return F.when(_matches(text, _DAY), text.try_cast("date"))


def parse_month(text: Column) -> Column:
    """Parse a month like ``2019 JAN`` (case-insensitive) to its first day, or null if invalid."""
    return F.when(_matches(text, _NAMED_MONTH), F.try_to_date(text, "yyyy MMM"))


def strict_date(text: Column) -> Column:
    """Parse a date like :func:`parse_date`, but fail the job on invalid input."""
    return _parsed_or_raise(parse_date(text), text, "date")


def strict_number(text: Column) -> Column:
    """Parse a decimal number, NaN or infinity as a double, failing the job on any other text."""
    number = F.when(
        _matches(text, f"{_DECIMAL}|{_NON_FINITE}"), text.try_cast("double")
    )
    return _parsed_or_raise(number, text, "number")


def _parsed_or_raise(parsed: Column, text: Column, type_name: str) -> Column:
    parse_error = F.raise_error(F.concat(F.lit(f"not a {type_name}: "), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), parse_error))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are left unchanged."""
    return F.when(text != "", text)


def classify_pattern(text: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Return the label of the first matching ``(substring, label)`` rule (case-sensitive)."""
    return F.coalesce(
        *[F.when(text.contains(substring), label) for substring, label in rules]
    )


def trade_direction(series: Column) -> Column:
    """Infer ``import`` or ``export`` from a series name, returning null if no rule matches."""
    return classify_pattern(series, DIRECTION_RULES)
