"""Encoding and decoding of topic and feed records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackpulse.schemas import LINK_RECORD


def utf8_text(value: Column) -> Column:
    """The text of UTF-8 bytes; null if they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def is_json_object(text: Column) -> Column:
    """True when all of ``text`` is one JSON object with quoted keys.

    Spark reads an object's keys even if other text follows or the quotes are
    single; inside another object, what follows makes the whole unreadable.
    """
    within = F.concat(F.lit('{"record":'), text, F.lit("}"))
    return F.coalesce(F.json_object_keys(text).isNotNull() & F.json_object_keys(within).isNotNull()
                      & text.rlike(r'^\s*\{\s*["}]'), F.lit(False))


def decode_link_value(value: Column) -> Column:
    """The link record struct of a topic value (binary, UTF-8 JSON)."""
    return F.from_json(utf8_text(value), LINK_RECORD)


def encode_link_value(created_at: Column, expanded_url: Column) -> Column:
    """Bytes of ``{"created_at": ..., "expanded_url": ...}``; nulls are written
    as JSON null so both fields are always present."""
    return F.encode(
        F.to_json(
            F.struct(created_at.alias("created_at"), expanded_url.alias("expanded_url")),
            {"ignoreNullFields": "false"},
        ),
        "UTF-8",
    )
