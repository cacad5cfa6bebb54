"""Batch validation of requests.

A *request* is a row of the request log: ``seq`` (arrival order), ``ts``, ``operacion``, ``actor``, the ids it
references and a JSON body in ``cuerpo``. A *verdict* is its validation result: that row with its cleaned fields and
two more columns: ``outcome``, which is OK or the first rejection reason, and ``errors``, an array of (field, code).
"""

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    regexp_replace,
    size,
    struct,
    when,
    zip_with,
)

from ovenbird.functions.evaluation import let_bind, with_pushdown_barrier
from ovenbird.operators.joins import skew_safe_join, join_with_match_flag, union_by_name
from ovenbird.schemas import BODY_FIELDS
from ovenbird.sources.scratch import materialize

OK = "OK"
INVALID = "INVALID"
NOT_FOUND = "NOT_FOUND"
FORBIDDEN = "FORBIDDEN"
DUPLICATE_ENTRY = "DUPLICATE_ENTRY"
INVALID_REFERENCE = "INVALID_REFERENCE"
REFERENCED_ROW = "REFERENCED_ROW"
OUT_OF_STOCK = "stock_insuficiente"

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_NUMBER = rf'\G((?:{_JSON_STRING}|[^"\d-]++)*+)({_JSON_NUMBER})(?=\s*[,}}\]])'

# Spark's parser ignores trailing content after the first value. To detect it, the body is parsed inside an array
# whose next element must be this sentinel, which is random so that clients cannot forge it.
_END_SENTINEL = f"end_{uuid4().hex}"


def filter_by_operation(requests: DataFrame, *operations: str) -> DataFrame:
    """Return the requests for the given operations."""
    return requests.filter(col("operacion").isin(*operations))


def _parse_strict_json_object(text: Column | str, data_type: str) -> Column:
    """Parse text as ``data_type``, a map or a struct with an ``end`` field; null unless exactly one JSON object."""
    # Quote numbers to preserve precision; the parser would otherwise convert them through a double.
    quoted = regexp_replace(text, _NEXT_NUMBER, '$1"$2"')
    wrapped = concat(
        lit(f'{{"{_END_SENTINEL}": ['),
        quoted,
        lit(f', {{"end": "{_END_SENTINEL}"}}]}}'),
    )
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": "unreadable"}

    def extract_object(parsed: Column) -> Column:
        payload, sentinel = (get(parsed[_END_SENTINEL], index) for index in (0, 1))
        return when(
            isnull(parsed["unreadable"]) & (sentinel["end"] == _END_SENTINEL), payload
        )

    return let_bind(
        from_json(
            wrapped, f"{_END_SENTINEL} array<{data_type}>, unreadable string", options
        ),
        extract_object,
    )


def parse_json_fields(text: Column | str) -> Column:
    """Parse a JSON object into a string map; null if it is truncated, has trailing content or is not an object."""
    return _parse_strict_json_object(text, "map<string,string>")


def with_parsed_body(requests: DataFrame) -> DataFrame:
    """Parse ``cuerpo`` into a ``body`` column for :func:`body_field`; null unless it is exactly one JSON object."""
    fields = ", ".join(f"{field} string" for field in (*BODY_FIELDS, "end"))
    return requests.withColumn(
        "body",
        with_pushdown_barrier(_parse_strict_json_object("cuerpo", f"struct<{fields}>")),
    )


def body_field(field: str) -> Column:
    """Return a body field as a string; null if it is absent or JSON null."""
    return col(f"body.{field}")


def body_object_array(field: str) -> Column:
    """Parse an array field of the body with :func:`parse_json_fields`, mapping non-object elements to null.

    Returns null unless the field is an array. Strings containing JSON are not treated as arrays or objects.
    """
    items = from_json(
        when(isnotnull(body_field(field)), col("cuerpo")), f"{field} array<string>"
    )[field]
    masked_items = from_json(
        regexp_replace(body_field(field), _JSON_STRING, '""'), "array<string>"
    )
    return zip_with(
        items,
        masked_items,
        lambda item, masked: when(masked.startswith("{"), parse_json_fields(item)),
    )


def apply_error_codes(df: DataFrame, codes: Mapping[str, Column]) -> DataFrame:
    """Initialize verdicts from per-field error codes (null when valid). Any error marks the row INVALID."""
    field_codes = array(
        *(
            struct(lit(name).alias("field"), code.alias("code"))
            for name, code in codes.items()
        )
    )
    with_errors = df.withColumn(
        "errors", F.filter(field_codes, lambda error: isnotnull(error["code"]))
    )
    return with_errors.withColumn(
        "outcome", when(size("errors") == 0, OK).otherwise(INVALID)
    ).drop("body", "cuerpo")


def apply_validation_rules(df: DataFrame, **rules: Column) -> DataFrame:
    """Initialize verdicts from per-field validation rules. A rule that evaluates to null fails."""
    if not rules:
        no_errors = array().cast("array<struct<field:string,code:string>>")
        return df.withColumns({"errors": no_errors, "outcome": lit(OK)}).drop(
            "body", "cuerpo"
        )
    return apply_error_codes(
        df, {name: when(rule, None).otherwise(INVALID) for name, rule in rules.items()}
    )


def is_ok() -> Column:
    """Return a predicate matching verdicts that have passed all checks so far."""
    return expr(f"outcome = '{OK}'")


def filter_accepted(verdicts: DataFrame) -> DataFrame:
    """Return the requests that have passed all checks so far."""
    return verdicts.filter(is_ok())


def nullify_if_rejected(verdicts: DataFrame, *columns: str) -> DataFrame:
    """Set the given columns to null on rejected requests."""
    return verdicts.withColumns(
        {column: when(is_ok(), col(column)) for column in columns}
    )


def reject(verdicts: DataFrame, condition: Column, field: str, code: str) -> DataFrame:
    """Reject currently accepted requests that match the condition."""
    return _apply_rejection(verdicts, is_ok() & condition, field, code)


def reject_by_seq(
    verdicts: DataFrame, rejections: DataFrame, field: str, code: str
) -> DataFrame:
    """Reject currently accepted requests whose ``seq`` is in ``rejections``, joining in its other columns."""
    return reject(
        join_with_match_flag(verdicts, rejections, "seq", "_listed"),
        col("_listed"),
        field,
        code,
    ).drop("_listed")


def reject_repeated_deletes(verdicts: DataFrame, key_col: str) -> DataFrame:
    """Mark all deletes after the first accepted one for the same ``key_col`` as NOT_FOUND, regardless of actor."""
    verdicts = materialize(verdicts)
    first_deletes = (
        filter_accepted(verdicts).groupBy(key_col).agg(F.min("seq").alias("_gone_at"))
    )
    return _apply_rejection(
        skew_safe_join(verdicts, first_deletes, key_col),
        expr("seq > _gone_at"),
        key_col,
        NOT_FOUND,
    ).drop("_gone_at")


def _apply_rejection(
    verdicts: DataFrame, condition: Column, field: str, code: str
) -> DataFrame:
    error = array(struct(lit(field).alias("field"), lit(code).alias("code")))
    return verdicts.withColumns(
        {
            "errors": when(condition, error).otherwise(col("errors")),
            "outcome": when(condition, code).otherwise(col("outcome")),
        }
    )


def check_references(
    verdicts: DataFrame,
    parents: DataFrame,
    on: str | Sequence[str],
    code: str = NOT_FOUND,
) -> DataFrame:
    """Reject requests whose foreign key has no match in ``parents``. Matched rows gain the parent's other columns."""
    field = on if isinstance(on, str) else on[-1]
    return reject(
        join_with_match_flag(verdicts, parents, on, "_found"),
        ~col("_found"),
        field,
        code,
    ).drop("_found")


def check_unique(
    verdicts: DataFrame,
    table: DataFrame,
    key: Column,
    field: str,
    target_id: Column | None = None,
) -> DataFrame:
    """Reject requests whose key duplicates that of another stored row or an earlier accepted request.

    ``key`` is evaluated on both DataFrames. ``target_id`` is the id of the row being updated, null for an insert:
    a row may keep its own key, and may be updated to the same key repeatedly.
    """
    existing_keys = table.groupBy(key.alias("_key")).agg(
        F.min("id").alias("_lowest"), F.max("id").alias("_highest")
    )
    candidates = verdicts.withColumns(
        {"_key": key, "_edits": lit(target_id).cast("bigint")}
    )
    has_conflict = expr(
        "_lowest IS NOT NULL AND NOT (_lowest <=> _edits AND _highest <=> _edits)"
    )
    candidates = materialize(
        reject(
            skew_safe_join(candidates, existing_keys, "_key"),
            has_conflict,
            field,
            DUPLICATE_ENTRY,
        )
    )

    first_per_key = (
        filter_accepted(candidates)
        .groupBy("_key")
        .agg(F.min("seq").alias("_first"), min_by("_edits", "seq").alias("_for"))
    )
    is_batch_duplicate = expr("seq > _first AND (_edits = _for) IS NOT TRUE")
    validated = reject(
        skew_safe_join(candidates, first_per_key, "_key"),
        is_batch_duplicate,
        field,
        DUPLICATE_ENTRY,
    )
    return validated.select(verdicts.columns)


def union_verdicts(*verdicts: DataFrame) -> DataFrame:
    """Union the verdicts of several request types, keeping only ``seq``, ``outcome`` and ``errors``."""
    return union_by_name(*(df.select("seq", "outcome", "errors") for df in verdicts))


def get_rejected_requests(requests: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the original rows of rejected requests, with their outcome and errors."""
    return requests.join(
        verdicts.filter(~is_ok()).select("seq", "outcome", "errors"), "seq"
    )
