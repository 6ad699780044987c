"""Parse API responses: one JSON document per fetch, with a series' history in ``months``."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MONTH_TYPE = "struct<date:string,value:string>"
MONTHS_TYPE = f"array<{_MONTH_TYPE}>"

# Key of the JSON envelope that wraps each body. Randomised so a body cannot close or forge it.
_END_SENTINEL = f"seal_{uuid.uuid4().hex}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def read_payload_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read landed ``<code>.json`` files into the ``api_payloads`` schema.

    Each file is treated as a successful fetch, with its modification time as ``fetched_at``.
    """
    files_df = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    # Spark URI-encodes the file name. Escape literal plus signs so they don't decode to spaces.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return files_df.select(
        F.xxhash64("_metadata.file_path").alias("fetch_id"),
        F.regexp_replace(file_name, r"\.json\z", "").alias("code"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def fetch_failed() -> Column:
    """Return whether a fetch timed out or received an HTTP error status."""
    return F.col("http_status").isNull() | (F.col("http_status") >= 400)


def decode(fetches_df: DataFrame) -> DataFrame:
    """Replace ``body`` with parsed ``months`` (null if unusable), ``month_count`` and ``status``.

    The status is ``failed``, ``malformed`` (not a valid JSON object), ``empty`` or ``ok``.
    Most documents match the declared schema and are parsed once. The rest are reparsed with
    ``months`` as a variant, so that one bad element doesn't invalidate the whole document. If that
    fails on a duplicate key, the elements are parsed individually.
    """
    body = F.when(~fetch_failed(), F.col("body"))

    def reparse_if_corrupt(attempt_column: str, months_type: str) -> Column:
        return F.when(
            F.col(attempt_column)["unparsed"].isNotNull(),
            _parse_envelope(body, months_type),
        )

    parsed_df = (
        fetches_df.withColumn("_typed", _parse_envelope(body, MONTHS_TYPE))
        .withColumn("_untyped", reparse_if_corrupt("_typed", "variant"))
        .withColumn("_text", reparse_if_corrupt("_untyped", "string"))
    )
    typed_doc, variant_doc, string_doc = (
        _extract_document(F.col(name)) for name in ("_typed", "_untyped", "_text")
    )
    elements = F.from_json(string_doc["months"], "array<string>")
    months = F.coalesce(
        typed_doc["months"],
        F.try_variant_get(variant_doc["months"], "$", MONTHS_TYPE),
        F.transform(elements, lambda element: F.from_json(element, _MONTH_TYPE)),
    )
    month_count = F.coalesce(F.array_size("months"), F.lit(0)).cast("bigint")
    status = (
        F.when(fetch_failed(), "failed")
        .when(
            typed_doc.isNull() & variant_doc.isNull() & string_doc.isNull(), "malformed"
        )
        .when(month_count == 0, "empty")
        .otherwise("ok")
    )
    return (
        parsed_df.withColumn("months", months)
        .withColumns({"month_count": month_count, "status": status})
        .drop("body", "_typed", "_untyped", "_text")
    )


def _parse_envelope(body: Column, months_type: str) -> Column:
    # from_json stops after the first value. Wrapping the body makes trailing text a parse error.
    envelope = F.concat(
        F.lit(f'{{"{_END_SENTINEL}":['), body, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    schema = f"{_END_SENTINEL} array<struct<months:{months_type},{_END_SENTINEL}:boolean>>, unparsed string"
    return F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def _extract_document(envelope: Column) -> Column:
    """Return the parsed body if the envelope holds only that object and the sentinel, else null."""
    elements = envelope[_END_SENTINEL]
    return F.when(
        envelope["unparsed"].isNull() & F.get(elements, 1)[_END_SENTINEL],
        F.get(elements, 0),
    )


def flatten(decoded_df: DataFrame, *keys: str) -> DataFrame:
    """Explode ``months`` into rows of ``keys``, ``entry_no``, ``date_text`` and ``value_text``."""
    # An inner explode would add a non-empty filter that parses every document a second time.
    entries_df = decoded_df.select(
        *keys, F.posexplode_outer("months").alias("index", "entry")
    )
    return entries_df.filter(F.col("index").isNotNull()).select(
        *keys,
        (F.col("index") + 1).alias("entry_no"),
        F.col("entry.date").alias("date_text"),
        F.col("entry.value").alias("value_text"),
    )
