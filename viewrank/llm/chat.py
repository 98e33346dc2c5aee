"""Render conversations as training text that is guaranteed to parse back into the same turns.

The grammar, in which no text contains a control string::

    conversation = "<s>" turn*
    turn         = "<<SYS>>" text "<</SYS>>"               system
                 | "[INST]" text "[/INST]"                 user
                 | "[REPLY]" text "</s>"                   assistant
                 | "[ROLE]" text "[SAYS]" text "[/ROLE]"   any other role
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.llm.frames import let, text_or_empty

BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_SAYS = "[SAYS]"
ROLE_CLOSE = "[/ROLE]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *sum(ROLE_DELIMITERS.values(), ()),
    ROLE_OPEN,
    ROLE_SAYS,
    ROLE_CLOSE,
)
# The escape character and the two characters that can start a control string.
ESCAPE_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_TEXT_PATTERN = f"(?>.*?(?={_CONTROL_PATTERN}))"
_OPENING_PATTERNS = [re.escape(opening) for opening, _ in ROLE_DELIMITERS.values()]
_OPENING_PATTERNS.append(re.escape(ROLE_OPEN) + _TEXT_PATTERN + re.escape(ROLE_SAYS))
_TURN_PATTERN = (
    f"(?s)({'|'.join(_OPENING_PATTERNS)})({_TEXT_PATTERN})(?:{_CONTROL_PATTERN})"
)


def format_turns(turns: DataFrame) -> DataFrame:
    """Render each (``conv_id``, ``turn``, ``role``, ``text``) row independently, with no shuffle.

    ``rendered`` holds the turn's ``opening``, ``body`` and ``closing``. Each turn is first rendered
    unescaped and parsed back. If the round trip fails, its control strings are escaped. If it fails
    again, all special characters are escaped. ``rendered.escaping`` records the level used (0-2).
    Null roles and texts become empty strings, and other columns are ignored.
    """
    role, text = F.col("role"), F.col("text")

    def keep_if_round_trips(rendered: Column) -> Column:
        return F.when(
            parse_turns(_concat_turn(rendered)) == F.array(F.struct(role, text)),
            rendered,
        )

    attempts = (
        let(_render_turn(role, escape(role), escape(text), level), keep_if_round_trips)
        for level, escape in enumerate((lambda raw: raw, _escape_controls, _escape_all))
    )
    cleaned = [text_or_empty(name).alias(name) for name in ("role", "text")]
    return turns.select("conv_id", "turn", *cleaned).withColumn(
        "rendered", F.coalesce(*attempts)
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Return one row per ``conv_id`` with its ``text``, ``loss_mask`` and ``escaped_turns`` count.

    The mask lists the ``start`` and ``end`` offsets, in code points, of each assistant text. Turns
    are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are all rendered,
    and rows with a null ``conv_id`` form one conversation. The final text is parsed again, and the
    job fails if any conversation does not round-trip.

    Each conversation becomes a single value, so it must fit in one task's memory;
    :func:`format_turns` has no such limit.
    """
    window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turn_text = _concat_turn(F.col("rendered"))
    end = (
        len(BOS_TOKEN)
        + F.sum(F.length(turn_text)).over(running_window)
        - F.length("rendered.closing")
    )
    span = F.struct((end - F.length("rendered.body")).alias("start"), end.alias("end"))
    message = F.struct("role", "text")
    turn_struct = F.struct(
        span.alias("span"), turn_text.alias("piece"), message.alias("said")
    )
    conversations = (
        format_turns(turns)
        .select("conv_id", "rendered.escaping", turn_struct.alias("placed"))
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list("placed")).alias("turns"),
            F.count_if(F.col("escaping") > 0).alias("escaped_turns"),
        )
    )

    def validate_round_trip(text: Column) -> Column:
        error_msg = F.format_string(
            "conversation %s does not read back as written", "conv_id"
        )
        return F.when(parse_turns(text) == F.col("turns.said"), text).otherwise(
            F.raise_error(error_msg)
        )

    text = let(
        F.concat(F.lit(BOS_TOKEN), F.array_join("turns.piece", "")), validate_round_trip
    )
    mask = F.filter("turns", lambda turn: turn["said"]["role"] == "assistant")["span"]
    return conversations.select(
        "conv_id", text.alias("text"), mask.alias("loss_mask"), "escaped_turns"
    )


def parse_turns(rendered: Column) -> Column:
    """Parse the ``role`` and ``text`` of each rendered turn. Any control string ends a text."""

    def parse_turn(opening: Column, body: Column) -> Column:
        name_length = F.length(opening) - len(ROLE_OPEN + ROLE_SAYS)
        custom_role = unescape(F.substring(opening, len(ROLE_OPEN) + 1, name_length))
        known_roles = (
            F.when(opening == delimiter, role)
            for role, (delimiter, _) in ROLE_DELIMITERS.items()
        )
        return F.struct(
            F.coalesce(*known_roles, custom_role).alias("role"),
            unescape(body).alias("text"),
        )

    openings, bodies = (
        F.regexp_extract_all(rendered, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(openings, bodies, parse_turn)


def extract_masked_texts(rendered: Column, loss_mask: Column) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""

    def extract_span(utf32: Column, span: Column) -> Column:
        # Decode the preceding character too, so a leading U+FEFF is not read as a byte order mark.
        start = span["start"] - 1
        length = span["end"] - span["start"] + 1
        span_bytes = F.substring(
            utf32, (4 * start + 1).cast("int"), (4 * length).cast("int")
        )
        return unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

    # With four bytes per character, the cost of a slice does not depend on its offset.
    encoded = F.encode(rendered, "UTF-32")
    return let(
        encoded,
        lambda utf32: F.transform(loss_mask, lambda span: extract_span(utf32, span)),
    )


def unescape(text: Column) -> Column:
    """Replace escape entities with their original characters."""
    for character, entity in reversed(ESCAPE_ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _escape_controls(text: Column) -> Column:
    for control in CONTROL_STRINGS:
        text = F.replace(
            text, F.lit(control), F.lit(ESCAPE_ENTITIES[control[0]] + control[1:])
        )
    return text


def _escape_all(text: Column) -> Column:
    for character, entity in ESCAPE_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def _render_turn(
    role: Column, escaped_role: Column, body: Column, escape_level: int
) -> Column:
    def get_delimiter(index: int, default: Column) -> Column:
        return F.coalesce(
            *(
                F.when(role == r, delimiters[index])
                for r, delimiters in ROLE_DELIMITERS.items()
            ),
            default,
        )

    return F.struct(
        get_delimiter(
            0, F.concat(F.lit(ROLE_OPEN), escaped_role, F.lit(ROLE_SAYS))
        ).alias("opening"),
        body.alias("body"),
        get_delimiter(1, F.lit(ROLE_CLOSE)).alias("closing"),
        F.lit(escape_level).alias("escaping"),
    )


def _concat_turn(rendered: Column) -> Column:
    return F.concat(rendered["opening"], rendered["body"], rendered["closing"])
