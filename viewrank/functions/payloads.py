"""Strict JSON parsing for view payloads, validated with Spark's variant type.

``from_json`` cannot distinguish the number ``7`` from the string ``"7"``. A variant preserves each
field's type, and its parser rejects single quotes, trailing commas and other non-standard syntax.

Parsing is the main cost of every stream, and most payloads don't need it. These *plain* payloads
have only the standard fields in the standard order and no escapes, so they can be split on quotes.

The parser supports numbers of up to 1,000 digits and fewer than 1,000 levels of nesting. A payload
beyond those limits is treated as malformed, so it is quarantined or audited and never lost.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from viewrank.schemas import ID_COLUMNS

_JSON_WHITESPACE = " \t\r\n"
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_VIEW_FIELDS = (*ID_COLUMNS, "timestamp")
# Printable ASCII except double quote and backslash. An explicit list matches faster than ranges.
_UNESCAPED_CHARS = "".join(
    rf"\x{code:02x}" for code in range(0x20, 0x7F) if chr(code) not in '"\\'
)
*_PLAIN_IDS, _PLAIN_TIME = (
    f'"{name}":"[{_UNESCAPED_CHARS}]*"' for name in _VIEW_FIELDS
)
_PLAIN_VIEW_PATTERN = rf"\A\{{{','.join(_PLAIN_IDS)}(?:,{_PLAIN_TIME})?\}}\z"
# Captures the text before the next number outside a string (group 1) and that number (group 2).
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)'


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys, keeping the last value. Spark offers this only as a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_plain_payload(text: Column) -> Column:
    """Check whether a payload is plain, and therefore a valid JSON object. Never returns null."""
    return text.isNotNull() & text.rlike(_PLAIN_VIEW_PATTERN)


def extract_plain_field(text: Column, name: str) -> Column:
    """Extract a field from a plain payload, or null if it is absent."""
    closing_quote_index = 4 * (_VIEW_FIELDS.index(name) + 1)
    value = F.substring_index(
        F.substring_index(text, '"', closing_quote_index), '"', -1
    )
    return value if name in ID_COLUMNS else F.when(text.contains(f'"{name}":'), value)


def starts_with_token(text: Column, token: str) -> Column:
    """Check whether the text starts with ``token``, ignoring leading JSON whitespace."""
    return F.ltrim(text, F.lit(_JSON_WHITESPACE)).startswith(token)


def parse_leading_object(text: Column) -> Column:
    """Parse the leading JSON object, ignoring trailing text. Return null if there is none."""
    return F.when(starts_with_token(text, "{"), F.try_parse_json(text))


def starts_with_json_value(text: Column) -> Column:
    """Check whether the text starts with a complete JSON value of any type."""
    starts_with_literal = text.rlike(
        rf"\A[{_JSON_WHITESPACE}]*(?:null|true|false|-?\d)"
    )
    return starts_with_literal | F.try_parse_json(text).isNotNull()


def parse_with_checksum(payload: Column) -> Column:
    """Parse UTF-8 bytes as ``[payload, checksum]``; unwrap with :func:`extract_verified_object`.

    The parser stops after the first value and would ignore trailing text. The checksum is parsed
    as the second element only if the payload is exactly one JSON value.
    """
    text = payload.cast("string")
    checksum = F.xxhash64(payload).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    return F.when(
        F.is_valid_utf8(text) & starts_with_token(text, "{"), F.try_parse_json(wrapped)
    )


def extract_verified_object(parsed: Column, payload: Column) -> Column:
    """Return the object from :func:`parse_with_checksum` if it was the whole payload, else null."""
    checksum_matches = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(
        payload
    )
    return F.when(checksum_matches, F.try_variant_get(parsed, "$[0]", "variant"))


def has_field(document: Column, name: str) -> Column:
    """Check whether a top-level field is present and not JSON null."""
    return F.try_variant_get(document, f"$.{name}", "string").isNotNull()


def has_string_field(document: Column, name: str) -> Column:
    """Check whether a top-level field is a string."""
    # Strings are the only JSON type that can be cast to binary.
    return F.try_variant_get(document, f"$.{name}", "binary").isNotNull()


def extract_integer_field(document: Column, name: str) -> Column:
    """Return a top-level field if it is a 64-bit integer, else null."""
    value = F.try_variant_get(document, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def extract_view_fields(text: Column) -> Column:
    """Extract a valid object's view fields as a struct: strings unescaped, others as JSON text.

    These are not read from the variant because it decodes strings with the JVM's default charset,
    which is ASCII on many executors.
    """
    return F.from_json(text, ", ".join(f"{name} string" for name in _VIEW_FIELDS))


def extract_raw_number(text: Column, document: Column, name: str) -> Column:
    """Return the original text of a top-level field if it is a number, else null.

    The parser would round and reformat numbers, so they are quoted before parsing.
    """
    field_type = F.schema_of_variant(
        F.try_variant_get(document, f"$.{name}", "variant")
    )
    quoted = F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')
    return F.when(
        field_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), extract_view_fields(quoted)[name]
    )


def serialize_view() -> Column:
    """Serialize a row's IDs and ``viewed_at`` as the JSON payload published to topics."""
    return F.to_json(
        F.struct(*ID_COLUMNS, F.col("viewed_at").alias("timestamp")), _TIMESTAMP_OPTIONS
    )
