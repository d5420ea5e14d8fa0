"""Parse series API responses, landed as JSON Lines with one envelope per request."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from emberline.functions.parsing import all_iso_dates, parse_number
from emberline.operators.relational import with_columns, with_columns_evaluated_once
from emberline.runtime import repartition_by_keys, estimate_task_count
from emberline.sources.archive import TABLE_SCHEMAS

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_PAYLOAD_SCHEMA = (
    "struct<seal: string, observations: array<struct<date: string, value: string>>>"
)
_GENERIC_OBJECT_SCHEMA = "map<string, string>"
_BYTES_PER_OBSERVATION = len('{"date":"2020-01-02","value":"1"},')


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the envelopes under ``folder``, keeping corrupt records as failed requests."""
    reader = spark.read.schema(
        f"{TABLE_SCHEMAS['api_payloads']}, _corrupt_record string"
    ).options(recursiveFileLookup="true", maxStringLen=str(2**31 - 1))
    return with_columns(
        reader.json(folder),
        payload_id="coalesce(payload_id, xxhash64(_corrupt_record))",
        http_status="CASE WHEN _corrupt_record IS NULL THEN http_status END",
        payload="coalesce(_corrupt_record, payload)",
    ).drop("_corrupt_record")


def repartition_payloads(payloads: DataFrame) -> tuple[DataFrame, int | None]:
    """Repartition to bound the observations per task; return the payloads and the task count.

    Input splits use on-disk size, a poor estimate of payload size, so this runs a job to measure it.
    """
    (n_bytes,) = payloads.selectExpr("coalesce(sum(octet_length(payload)), 0)").first()
    n_tasks = estimate_task_count(
        payloads.sparkSession, n_bytes / _BYTES_PER_OBSERVATION
    )
    # Salt the key with the input partition id so that duplicates of one payload do not cause skew.
    return (
        repartition_by_keys(payloads, n_tasks, "payload_id", spark_partition_id()),
        n_tasks,
    )


def _strict_parse_expr(schema: str) -> str:
    """Build SQL that parses the payload as ``schema`` into a one-element array, empty if invalid.

    Spark stops after the first JSON value and ignores trailing data. To detect that, the payload is
    parsed in an array between two sentinels, which hold its hash and so cannot come from the payload.
    """
    sentinel_expr = """concat('{"seal":"', xxhash64(payload), '"}')"""
    wrapped_expr = f"""concat('{{"body":[', {sentinel_expr}, ',', payload, ',', {sentinel_expr}, ']}}')"""
    wrapper_schema = f"body array<{schema}>, _corrupt_record string"
    sentinels_match = " AND ".join(
        f"get(p.body, {i}).seal = string(xxhash64(payload))" for i in (0, 2)
    )
    is_valid = f"p._corrupt_record IS NULL AND size(p.body) = 3 AND {sentinels_match}"
    parsed_expr = (
        f"array(from_json({wrapped_expr}, '{wrapper_schema}', {_STRICT_JSON_OPTIONS}))"
    )
    return f"transform(filter({parsed_expr}, p -> {is_valid}), p -> p.body[1])"


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Add the parsed ``observations`` and a rejection ``reason`` (null if valid)."""
    observations_expr = f"get({_strict_parse_expr(_PAYLOAD_SCHEMA)}, 0).observations"
    # Only invalid payloads are parsed again, with a generic schema, to classify the failure.
    generic_expr = f"get({_strict_parse_expr(_GENERIC_OBJECT_SCHEMA)}, 0)"
    reason_expr = f"""CASE
        WHEN NOT http_status <=> 200 THEN 'http_error'
        WHEN {all_iso_dates("observations.date")} THEN NULL
        WHEN {generic_expr} IS NULL THEN 'bad_json'
        WHEN json_array_length({generic_expr}['observations']) > 0 THEN 'bad_date'
        ELSE 'no_observations' END"""
    return with_columns_evaluated_once(
        with_columns_evaluated_once(payloads, observations=observations_expr),
        reason=reason_expr,
    )


def explode_observations(
    valid_payloads: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per observation. Non-numeric values become null and their rows are kept."""
    exploded_df = valid_payloads.selectExpr(
        *keep_columns, "posexplode(observations) AS (item_idx, item)"
    )
    return exploded_df.selectExpr(
        *keep_columns,
        "item_idx",
        "try_cast(item.date AS DATE) AS obs_date",
        f"{parse_number('item.value')} AS obs_value",
    )
