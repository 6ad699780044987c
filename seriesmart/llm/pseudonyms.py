"""Format-preserving pseudonymisation of PII, using only built-in column expressions.

A value that passes its format's validation is encoded as a short array of mixed-radix symbols.
A keyed Feistel network permutes the array (Bellare, Ristenpart, Rogaway and Stegers, 2009), which
is then decoded with the original separators. The pseudonym has the same length as the value and is
valid in the same format. The mapping is deterministic across documents, collision-free, and
reversible with the key. It needs no lookup table and no shuffle.

Equal values remain linkable by design, which exposes their frequencies; this isn't anonymisation.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10

# The years 1900 to 2099 have exactly 17 * 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_DAY_RADICES = (17, 4297)
# Date formats keyed by separator.
_DATE_LAYOUTS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}


@dataclass(frozen=True)
class Format:
    """A PII format: its regex, its validator, and functions to encode and decode its symbols.

    ``pattern`` may only distinguish letters, digits and punctuation, so that it also matches
    pseudonyms.
    """

    pattern: str
    is_valid: Callable[[Column], Column]
    symbols: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    rewrite: Callable[[Column, Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>")


def _extract_numbers(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d+"), 0).cast("array<int>")


def _decimal_radices(symbols: Column) -> Column:
    return F.array_repeat(F.lit(10), F.size(symbols))


def _interleave(parts: Column, replacements: Column) -> Column:
    """Rejoin the parts of a split string, inserting a replacement after each part but the last."""
    return F.array_join(
        F.zip_with(parts, replacements, lambda part, new: F.concat_ws("", part, new)),
        "",
    )


def _replace_digits(value: Column, digits: Column) -> Column:
    return _interleave(F.split(value, r"\d"), digits.cast("array<string>"))


def _luhn_remainder(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        F.aggregate(
            F.transform(F.reverse(digits), apply_weight),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def _encode_card(value: Column) -> Column:
    """Return all digits except the first, which identifies the network, and the check digit."""
    return F.slice(_extract_digits(value), 2, F.size(_extract_digits(value)) - 2)


def _decode_card(value: Column, symbols: Column) -> Column:
    payload = F.concat(F.slice(_extract_digits(value), 1, 1), symbols)
    check_digit = F.pmod(-_luhn_remainder(F.array_append(payload, 0)), F.lit(10))
    return _replace_digits(value, F.array_append(payload, check_digit))


def _phone_prefix(value: Column) -> Column:
    """Return the digits to preserve: all before the last ten, or the first two of a shorter
    ``+`` number.
    """
    num_digits = F.size(_extract_digits(value))
    prefix_length = (
        F.when(num_digits > 10, num_digits - 10)
        .when(value.startswith("+"), 2)
        .otherwise(0)
    )
    return F.slice(_extract_digits(value), 1, prefix_length)


def _encode_phone(value: Column) -> Column:
    return F.slice(_extract_digits(value), F.size(_phone_prefix(value)) + 1, 10)


def _by_octet_width(value: Column, *values_by_width: int) -> Column:
    lookup = F.array(*map(F.lit, values_by_width))
    return F.transform(
        F.split(value, r"\."), lambda octet: F.element_at(lookup, F.length(octet))
    )


def _is_valid_ipv4(value: Column) -> Column:
    no_leading_zero = (
        F.array_join(_extract_numbers(value).cast("array<string>"), ".") == value
    )
    return no_leading_zero & (F.array_max(_extract_numbers(value)) <= 255)


def _encode_ipv4(value: Column) -> Column:
    """Encode each octet as its offset from the smallest octet with the same number of digits."""
    return F.zip_with(
        _extract_numbers(value), _by_octet_width(value, 0, 10, 100), lambda a, b: a - b
    )


def _decode_ipv4(value: Column, symbols: Column) -> Column:
    octets = F.zip_with(symbols, _by_octet_width(value, 0, 10, 100), lambda a, b: a + b)
    return F.array_join(octets.cast("array<string>"), ".")


def _encode_ssn(value: Column) -> Column:
    area, group, serial = (_extract_numbers(value)[i] for i in range(3))
    return F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)


def _decode_ssn(_: Column, symbols: Column) -> Column:
    area = symbols[0] + F.when(symbols[0] >= 665, 2).otherwise(1)
    return F.format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)


def _by_date_layout(value: Column, build_expr: Callable[[str], Column]) -> Column:
    cases = (
        F.when(value.contains(sep), build_expr(layout))
        for sep, layout in _DATE_LAYOUTS.items()
    )
    return F.coalesce(*cases)


def _try_parse_date(value: Column) -> Column:
    def to_iso_string(layout: str) -> Column:
        fields = (
            value.substr(layout.index(name) + 1, len(name))
            for name in ("yyyy", "MM", "dd")
        )
        return F.concat_ws("-", *fields)

    return _by_date_layout(value, to_iso_string).try_cast("date")


def _encode_date(value: Column) -> Column:
    day_offset = F.datediff(_try_parse_date(value), F.lit(_FIRST_DAY))
    radix = _DAY_RADICES[1]
    return F.array(F.floor(day_offset / radix).cast("int"), day_offset % radix)


def _decode_date(value: Column, symbols: Column) -> Column:
    day = F.date_add(F.lit(_FIRST_DAY), symbols[0] * _DAY_RADICES[1] + symbols[1])
    return _by_date_layout(value, lambda layout: F.date_format(day, layout))


def _email_local_chars(value: Column) -> Column:
    """Return the alphanumeric characters in the local part of an email address."""
    return F.regexp_extract_all(
        F.substring_index(value, "@", 1), F.lit("[A-Za-z0-9]"), 0
    )


def _char_class_base(char: Column) -> Column:
    return F.when(char >= "a", ord("a")).when(char >= "A", ord("A")).otherwise(ord("0"))


def _decode_email(value: Column, symbols: Column) -> Column:
    def decode_char(original: Column, symbol: Column) -> Column:
        return F.char(_char_class_base(original) + symbol)

    chars = F.zip_with(_email_local_chars(value), symbols, decode_char)
    return _interleave(F.split(value, "[A-Za-z0-9](?=.*@)"), chars)


# When patterns overlap, the earlier format takes precedence.
FORMATS = {
    "email": Format(
        r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9][A-Za-z0-9.-]{0,250}\.[A-Za-z]{2,24}",
        lambda value: ~F.substring_index(value, "@", -1).contains(".."),
        lambda value: F.transform(
            _email_local_chars(value), lambda c: F.ascii(c) - _char_class_base(c)
        ),
        lambda value: F.transform(
            _email_local_chars(value), lambda c: F.when(c >= "A", 26).otherwise(10)
        ),
        _decode_email,
    ),
    "card": Format(
        r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        lambda value: _luhn_remainder(_extract_digits(value)) == 0,
        _encode_card,
        lambda value: _decimal_radices(_encode_card(value)),
        _decode_card,
    ),
    "phone": Format(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\d){7,14}",
        lambda value: ~value.startswith("+0"),
        _encode_phone,
        lambda value: _decimal_radices(_encode_phone(value)),
        lambda value, symbols: _replace_digits(
            value, F.concat(_phone_prefix(value), symbols)
        ),
    ),
    "ip": Format(
        r"\d{1,3}(?:\.\d{1,3}){3}",
        _is_valid_ipv4,
        _encode_ipv4,
        lambda value: _by_octet_width(value, 10, 90, 156),
        _decode_ipv4,
    ),
    "ssn": Format(
        r"\d{3}-\d{2}-\d{4}",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000$"),
        _encode_ssn,
        lambda _: F.lit([898, 99, 9999]),
        _decode_ssn,
    ),
    "date": Format(
        r"\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4}",
        lambda value: _try_parse_date(value).between(_FIRST_DAY, _LAST_DAY),
        _encode_date,
        lambda _: F.lit(list(_DAY_RADICES)),
        _decode_date,
    ),
}

# Don't match inside a longer word or dotted number, but allow a time to follow a date.
_ANY_FORMAT_PATTERN = (
    r"(?<![A-Za-z0-9])(?<!\d\.)(?:"
    + "|".join(fmt.pattern for fmt in FORMATS.values())
    + r")(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))"
)


def feistel_permute(
    symbols: Column, radices: Column, tweak: Column, key: str, inverse: bool = False
) -> Column:
    """Apply a keyed Feistel permutation, or its inverse, to an array of mixed-radix symbols.

    The two halves are the even and odd indices. Rounds alternate between them, adding a keyed hash
    of the other half: SHA-256 truncated to 60 bits, whose modulo bias is negligible for radices
    this small.
    """
    derived_key = F.lit(hashlib.sha256(key.encode()).hexdigest())

    def apply_round(state: Column, round_index: Column) -> Column:
        other_half = F.filter(state, lambda _, index: (index + round_index) % 2 == 1)

        def shift_symbol(symbol: Column, index: Column) -> Column:
            parts = (tweak, radices, round_index, index, other_half)
            digest = F.sha2(
                F.concat_ws("|", derived_key, *(part.cast("string") for part in parts)),
                256,
            )
            offset = F.conv(digest.substr(1, 15), 16, 10).cast("long")
            shifted = F.pmod(
                symbol - offset if inverse else symbol + offset, radices[index]
            ).cast("int")
            return F.when((index + round_index) % 2 == 0, shifted).otherwise(symbol)

        return F.transform(state, shift_symbol)

    rounds = list(range(ROUNDS))
    return F.aggregate(F.lit(rounds[::-1] if inverse else rounds), symbols, apply_round)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymise valid values of all ``FORMATS`` in ``text`` and add ``n_<format>`` counts.

    Values that fail validation, such as a wrong check digit or 30 February, are left unchanged.
    Email domains are preserved. A null text stays null with counts of 0, and rows are processed
    independently. The query plan contains a secret derived from the key, so treat Spark's logs as
    being as sensitive as the key itself.
    """
    return _permute_values(docs, key, inverse=False)


def depseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Reverse :func:`pseudonymise` using the same key."""
    return _permute_values(docs, key, inverse=True)


def _by_format(kind: Column, build_expr: Callable[[Format], Column]) -> Column:
    return F.coalesce(
        *(F.when(kind == name, build_expr(fmt)) for name, fmt in FORMATS.items())
    )


def _permute_values(docs: DataFrame, key: str, inverse: bool) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")

    def classify(value: Column) -> Column:
        kinds = (
            F.when(
                value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(value), name)
            )
            for name, fmt in FORMATS.items()
        )
        return F.struct(value.alias("value"), F.coalesce(*kinds).alias("kind"))

    def encode(entity: Column) -> Column:
        symbols = _by_format(entity.kind, lambda fmt: fmt.symbols(entity.value))
        radices = _by_format(entity.kind, lambda fmt: fmt.radices(entity.value))
        return entity.withField("symbols", symbols).withField("radices", radices)

    def permute(entity: Column) -> Column:
        return entity.withField(
            "symbols",
            feistel_permute(entity.symbols, entity.radices, entity.kind, key, inverse),
        )

    def decode(entity: Column) -> Column:
        pseudonym = _by_format(
            entity.kind, lambda fmt: fmt.rewrite(entity.value, entity.symbols)
        )
        return F.coalesce(pseudonym, entity.value)

    # Most texts have no digit or "@", and prefiltering on that is much cheaper than the full regex.
    text, entities = F.col("row.text"), F.col("found")
    matches = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(_ANY_FORMAT_PATTERN), 0)
    )
    classified = F.transform(F.coalesce(matches, F.array()), classify)
    scanned = docs.select(F.struct("*").alias("row")).withColumn("found", classified)

    pseudonyms = F.transform(
        F.transform(F.transform(entities, encode), permute), decode
    )
    rewritten = F.when(
        F.size(entities) > 0,
        _interleave(F.split(text, _ANY_FORMAT_PATTERN), pseudonyms),
    )
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns["text"] = rewritten.otherwise(text)
    for name in FORMATS:
        other_kinds = F.array_remove(entities.kind, name)
        columns[f"n_{name}"] = (F.size(entities) - F.size(other_kinds)).cast("long")
    return scanned.select(*(column.alias(name) for name, column in columns.items()))
