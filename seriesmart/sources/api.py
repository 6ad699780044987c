"""Fetch the catalogued series from a statistics API, sending requests from the executors."""

import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIMEOUT_SECONDS = 15


def fetch_payloads(
    catalogue: DataFrame, url_template: str, connections: int = 8
) -> DataFrame:
    """Fetch one ``api_payloads`` row per code, substituting it for ``{code}`` in the URL template.

    A failed request also produces a row and does not affect other requests. Every action on the
    result resends the requests, so write it out before using it.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for code in batch["code"].to_pylist():
                status, body = _request(
                    url_template.format(code=urllib.parse.quote(code, safe=""))
                )
                yield pa.record_batch(
                    {
                        "code": [code],
                        "fetched_at": [datetime.now(UTC)],
                        "http_status": pa.array([status], pa.int32()),
                        "body": pa.array([body], pa.string()),
                    }
                )

    codes = catalogue.select("code").repartition(connections, "code")
    schema = "code string, fetched_at timestamp, http_status int, body string"
    fetch_id = F.xxhash64("code", "fetched_at").alias("fetch_id")
    return codes.mapInArrow(fetch_partition, schema).select(fetch_id, "*")


def _request(url: str) -> tuple[int | None, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            # URL schemes such as file: have no status code.
            return response.status or 200, response.read().decode(
                "utf-8-sig", "replace"
            )
    except urllib.error.HTTPError as exc:
        return exc.code, None
    except (OSError, http.client.HTTPException):
        return None, None
