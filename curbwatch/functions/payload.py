"""Telemetry payload handling: cut the transport prefix, then parse strict JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbwatch.functions.text import INTEGER_PATTERN, full_match, trim_spaces
from curbwatch.schemas import MESSAGE

# Strict JSON: no single quotes, no NaN/Infinity tokens, no comments.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}


def brace_position(value: Column) -> Column:
    """1-based byte offset of the first '{' byte, 0 when there is none.

    Latin-1 maps every byte to one character, so the character index is the
    byte index even when the prefix holds bytes that are not UTF-8.
    """
    return F.instr(F.decode(value, "ISO-8859-1"), "{")


def prefix_bytes(value: Column) -> Column:
    """Number of bytes before the first '{'; null without a brace or a value."""
    pos = brace_position(value)
    return F.when(pos > 0, (pos - 1).cast("int"))


def payload_text(value: Column) -> Column:
    """The bytes from the first '{' to the end as UTF-8 text.

    Invalid byte sequences become U+FFFD; no brace gives '', null stays null.
    A '{' byte never occurs inside a multi-byte UTF-8 sequence, so the first
    brace of the decoded text is the first brace byte.
    """
    return F.regexp_extract(value.cast("string"), r"(?s)\{.*", 0)


def parse_json_object(text: Column) -> tuple[Column, Column]:
    """(is_one_object, message) for a payload text.

    The text is parsed as the first of two elements of an array, the second of
    which names a hash of the text.  Both come back only when the text is one
    complete JSON object: truncated text swallows the second element, and text
    that closes the array early ends before it.  Fields of the wrong JSON type
    come out null without rejecting the record.
    """
    mark = F.xxhash64(text).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"DroneId":"'), mark, F.lit('"}]')), T.ArrayType(MESSAGE), JSON_OPTIONS)
    ok = F.coalesce((F.size(parsed) == 2) & (F.get(parsed, 1).DroneId == mark), F.lit(False))
    return ok, F.get(parsed, 0)


def code_number(code_text: Column) -> Column:
    """Code text trimmed of spaces, as an optionally signed INT, else null."""
    t = trim_spaces(code_text)
    return F.when(full_match(t, INTEGER_PATTERN), t.try_cast("int"))


def epoch_millis_text(ts: Column) -> Column:
    """Whole milliseconds since 1970-01-01 UTC as decimal text."""
    return F.unix_millis(ts).cast("string")
