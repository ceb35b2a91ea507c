"""Classify the outcomes of requests to the position and weather services."""

from http import HTTPStatus

from pyspark.sql import Column
from pyspark.sql.functions import col, when

OK = "ok"
UNREADABLE = "unreadable"


def is_http_success() -> Column:
    """Return whether `http_status` is 200 OK."""
    return col("http_status") == HTTPStatus.OK.value


def classify_response(has_content: Column, empty_outcome: str) -> Column:
    """Return `OK` or the first failure reason from `http_status`, `malformed` and `has_content`."""
    status = col("http_status")
    return (
        when(status.isNull(), "no_answer")
        .when(status == HTTPStatus.TOO_MANY_REQUESTS.value, "rate_limited")
        .when(~is_http_success(), "http_error")
        .when(col("malformed"), UNREADABLE)
        .when(has_content, OK)
        .otherwise(empty_outcome)
    )
