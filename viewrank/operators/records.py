"""Convert raw requests to topic records, and decode topic records into typed views.

All transformations are row-wise, need no shuffle, and support batch and streaming DataFrames.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.functions import parsing, payloads
from viewrank.operators.checks import select_with_pushdown_barrier
from viewrank.operators.views import fill_missing_ids, is_self_view
from viewrank.schemas import ID_COLUMNS


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add the three ids from each request ``body`` and its rejection ``reason``, if any.

    The first matching reason is used: ``malformed`` (no valid leading JSON value), ``not_object``,
    ``bad_id`` (a non-string id) or ``bad_timestamp`` (not RFC 3339). Fields may be missing or
    null, and a body of JSON null is treated as an empty object.
    """
    body = F.col("body")
    document = F.col("_document")
    timestamp_str = F.col("timestamp")
    parsed = _with_document(
        _with_plain_flag(requests, body),
        _unless_plain(payloads.parse_leading_object(body)),
    )
    parsed = parsed.withColumns(
        {name: _get_string_field(name) for name in (*ID_COLUMNS, "timestamp")}
    )

    id_type_errors = (
        F.col(name).isNull() & payloads.has_field(document, name) for name in ID_COLUMNS
    )
    has_timestamp = timestamp_str.isNotNull() | payloads.has_field(
        document, "timestamp"
    )
    non_object_reason = (
        F.when(payloads.starts_with_token(body, "null"), F.lit(None))
        .when(payloads.starts_with_json_value(body), "not_object")
        .otherwise("malformed")
    )
    reason = (
        F.when(~_is_json_object(), non_object_reason)
        .when(reduce(or_, id_type_errors), "bad_id")
        .when(
            has_timestamp & parsing.parse_rfc3339(timestamp_str).isNull(),
            "bad_timestamp",
        )
    )
    id_exprs = {name: F.coalesce(name, F.lit("")) for name in ID_COLUMNS}
    return select_with_pushdown_barrier(
        parsed, requests.columns, {**id_exprs, "reason": reason}
    )


def with_arrival_time(requests: DataFrame) -> DataFrame:
    """Set ``viewed_at`` to server arrival time. Client timestamps are validated but not trusted."""
    return requests.withColumn("viewed_at", F.col("received_at"))


def encode_views(
    views: DataFrame, offset: Column, appended_at: Column, num_partitions: int = 3
) -> DataFrame:
    """Encode views as topic records keyed by video id, with a JSON value of ids and ``viewed_at``.

    A directory-backed topic stores ``offset``, ``appended_at`` and the partition in place of the
    metadata that a broker would assign.
    """
    key = F.col("video_id").cast("binary")
    return fill_missing_ids(views).select(
        (F.crc32(key) % num_partitions).cast("int").alias("msg_partition"),
        offset.alias("msg_offset"),
        appended_at.alias("appended_at"),
        key.alias("msg_key"),
        payloads.serialize_view().cast("binary").alias("msg_value"),
    )


def extract_ids(records: DataFrame, id_cols: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Add the ids from each record's value, and a ``readable`` flag for valid JSON objects.

    Missing, null and non-string ids default to ``''``.
    """
    id_exprs = {name: _get_id_or_empty(name) for name in id_cols}
    return select_with_pushdown_barrier(
        _parse_records(records),
        records.columns,
        {**id_exprs, "readable": _is_json_object()},
    )


def decode_views(
    records: DataFrame, id_cols: Sequence[str] = ID_COLUMNS, string_ids: bool = False
) -> DataFrame:
    """Add the ids and ``viewed_at`` from each record's value, with null for unparseable fields.

    A non-string id is returned as JSON text, unless ``string_ids`` is set, in which case ids follow
    :func:`extract_ids`. Timestamps may be RFC 3339, a UTC date or integer epoch seconds.
    """
    document = F.col("_document")
    timestamp_str = F.col("_time_text")
    id_exprs = {
        name: _get_id_or_empty(name) if string_ids else _get_raw_field(name)
        for name in id_cols
    }
    viewed_at = F.coalesce(
        parsing.parse_rfc3339(timestamp_str),
        parsing.parse_utc_date(timestamp_str),
        parsing.parse_epoch_seconds(
            payloads.extract_integer_field(document, "timestamp")
        ),
    )
    parsed = _parse_records(records).withColumn(
        "_time_text", _get_string_field("timestamp")
    )
    return select_with_pushdown_barrier(
        parsed, records.columns, {**id_exprs, "viewed_at": viewed_at}
    )


def decode_timestamped_views(records: DataFrame, string_ids: bool = False) -> DataFrame:
    """Decode ``video_id`` and ``viewed_at``, dropping records where either is null."""
    return (
        decode_views(records, ["video_id"], string_ids)
        .select("video_id", "viewed_at")
        .dropna()
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Add each record's ids and the ``reason`` the self-view filter drops it, if any.

    Viewer and owner ids are equal in an ``own_view``, but also when a record has ``no_ids`` or is
    ``unreadable``.
    """
    reason = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("user_id") == "", "no_ids")
        .otherwise("own_view")
    )
    return (
        extract_ids(records)
        .withColumn("reason", F.when(is_self_view(), reason))
        .drop("readable")
    )


# The helpers below share temporary columns: _text (the payload), _plain (the fast-path flag) and,
# for non-plain payloads, _document (the validated JSON) and _members (its fields as strings).


def _with_plain_flag(df: DataFrame, text: Column) -> DataFrame:
    payloads.allow_duplicate_json_keys(df.sparkSession)
    return df.withColumns({"_text": text, "_plain": payloads.is_plain_payload(text)})


def _parse_records(records: DataFrame) -> DataFrame:
    value = F.col("msg_value")
    flagged = _with_plain_flag(records, value.cast("string"))
    parsed = flagged.withColumn(
        "_sealed", _unless_plain(payloads.parse_with_checksum(value))
    )
    return _with_document(
        parsed, payloads.extract_verified_object(F.col("_sealed"), value)
    )


def _with_document(df: DataFrame, document: Column) -> DataFrame:
    fields = F.when(
        F.col("_document").isNotNull(), payloads.extract_view_fields(F.col("_text"))
    )
    return df.withColumn("_document", document).withColumn("_members", fields)


def _unless_plain(parsed: Column) -> Column:
    return F.when(~F.col("_plain"), parsed)


def _is_json_object() -> Column:
    return F.col("_plain") | F.col("_document").isNotNull()


def _get_field(name: str) -> Column:
    plain_value = F.when(
        F.col("_plain"), payloads.extract_plain_field(F.col("_text"), name)
    )
    return plain_value.otherwise(F.col("_members")[name])


def _get_raw_field(name: str) -> Column:
    return F.coalesce(
        payloads.extract_raw_number(F.col("_text"), F.col("_document"), name),
        _get_field(name),
    )


def _get_string_field(name: str) -> Column:
    return F.when(
        F.col("_plain") | payloads.has_string_field(F.col("_document"), name),
        _get_field(name),
    )


def _get_id_or_empty(name: str) -> Column:
    return F.coalesce(_get_string_field(name), F.lit(""))
