"""Query the load service with one request per area and date window."""

from collections.abc import Callable, Iterator
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakrisk.functions.temporal import parse_date
from peakrisk.operators.calendar import WINDOW_KEY
from peakrisk.operators.dedup import keep_latest
from peakrisk.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Takes distinct windows and adds the answered, http_status and body columns.
LoadService = Callable[[DataFrame], DataFrame]

FAILED_STATUSES = ("no_reply", "http_error", "not_list")

# The query string that the service expects.
QUERY_TEMPLATE = "?dat_inicio={start}&dat_fim={end}&cod_areacarga={area}"


def recorded_service(responses: DataFrame) -> LoadService:
    """Return an offline service that replays the latest recorded response for each window."""
    recorded_responses = responses.select(
        F.col("cod_areacarga").alias("area"),
        parse_date(F.col("dat_inicio")).alias("window_start"),
        parse_date(F.col("dat_fim")).alias("window_end"),
        F.lit(True).alias("answered"),
        "http_status",
        "body",
        "response_id",
    )
    latest = keep_latest(recorded_responses, WINDOW_KEY, [F.col("response_id")]).drop(
        "response_id"
    )
    return lambda windows: windows.join(latest, list(WINDOW_KEY), "left").fillna(
        {"answered": False}
    )


def http_service(
    url: str, max_connections: int = 8, timeout_seconds: float = 60
) -> LoadService:
    """Return a service that calls the live API from the executors, without retries.

    At most ``max_connections`` requests run concurrently. ``url`` is either the endpoint or a full URL template with
    ``{area}``, ``{start}`` and ``{end}`` placeholders.
    """
    template = url if "{area}" in url else url + QUERY_TEMPLATE

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, window in enumerate(batch.to_pylist()):
                area, start, end = window.values()
                status, body = fetch_url(
                    template.format(area=quote(area, safe=""), start=start, end=end),
                    timeout_seconds,
                )
                response = batch.slice(index, 1).append_column(
                    "http_status", pa.array([status], pa.int32())
                )
                yield response.append_column("body", pa.array([body], pa.binary()))

    def fetch_responses(windows: DataFrame) -> DataFrame:
        schema = "area string, window_start date, window_end date, http_status int, body binary"
        responses = (
            windows.select(*WINDOW_KEY)
            .repartition(max_connections, *WINDOW_KEY)
            .mapInArrow(fetch_batches, schema)
        )
        return responses.withColumns(
            {"answered": F.lit(True), "body": F.col("body").cast("string")}
        )

    return fetch_responses


def fetch_url(url: str, timeout_seconds: float) -> tuple[int | None, bytes | None]:
    """Return the HTTP status and body of one request. The status is None on a timeout or connection failure."""
    try:
        with urlopen(url, timeout=timeout_seconds) as response:
            return response.status or 200, response.read()
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


def successful_body() -> Column:
    """Return the response body, or null if the request failed."""
    return F.when(F.col("http_status") < 400, F.col("body"))


def window_status(record_count: Column) -> Column:
    """Return the status of a window, given the length of the JSON array in its successful response body."""
    return (
        F.when(~F.col("answered"), "no_reply")
        .when(
            F.col("http_status").isNull() | (F.col("http_status") >= 400), "http_error"
        )
        .when(record_count.isNull(), "not_list")
        .when(record_count == 0, "empty")
        .otherwise("landed")
    )
