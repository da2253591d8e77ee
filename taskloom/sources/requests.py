"""Parsing and validation of JSON requests for task delay predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from taskloom.functions.parsing import parse_number

# Payload keys. Each maps to a column with the same name in lowercase.
TEXT_KEYS = ("Task_ID", "Task_Type", "Priority_Level", "Department", "Approval_Level")
NUMBER_KEYS = (
    "Employee_Workload",
    "Estimated_Time_Minutes",
    "Cost_Per_Task",
    "Start_Hour",
    "Start_DayOfWeek",
)

_SENTINEL_KEY = "_seal"
_ENVELOPE_SCHEMA = ArrayType(
    StructType(
        [
            StructField(key, StringType())
            for key in (*TEXT_KEYS, *NUMBER_KEYS, _SENTINEL_KEY)
        ]
    )
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_parsed_body(requests: DataFrame) -> DataFrame:
    """Add ``body``, a struct of the payload's fields as strings, or null if the payload is not exactly one JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the payload is wrapped in an
    array and followed by a sentinel holding its hash. Trailing content either breaks parsing or displaces the sentinel.
    """
    sentinel = F.xxhash64("payload").cast("string")
    envelope_json = F.concat(
        F.lit("["), "payload", F.lit(f',{{"{_SENTINEL_KEY}":"'), sentinel, F.lit('"}]')
    )
    has_valid_sentinel = (F.size("envelope") == 2) & (
        F.get("envelope", 1)[_SENTINEL_KEY] == sentinel
    )
    return (
        requests.withColumn(
            "envelope",
            F.from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
        )
        .withColumn("body", F.when(has_valid_sentinel, F.get("envelope", 0)))
        .drop("envelope")
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the payload's feature columns to a batch or streaming DataFrame of requests.

    A payload is valid if it is exactly one well-formed JSON object. An invalid number becomes null
    without affecting the other columns.
    """
    body = F.col("body")
    text_cols = {key.lower(): body[key] for key in TEXT_KEYS}
    numeric_cols = {key.lower(): parse_number(body[key]) for key in NUMBER_KEYS}
    return (
        _with_parsed_body(requests)
        .withColumns({"is_valid": body.isNotNull(), **text_cols, **numeric_cols})
        .drop("body")
    )


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the parsed requests that failed validation, with their raw payloads, for quarantine."""
    return requests.filter(~F.col("is_valid")).select(
        "request_id", "requested_at", "payload"
    )
