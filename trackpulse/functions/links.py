"""Link expressions: first URL of a post and the track id inside a link."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text after the first "track/" up to the first "." or "?" (or the end).
# Case-sensitive and host-agnostic: "soundtrack/" and "/intl-es/track/" match,
# "TRACK/" and "spotify:track:" do not; "/" and "#" stay in the id.
TRACK_ID_PATTERN = r"track/([^.?]*)"


def track_id(url: Column) -> Column:
    """Track id of a link, or null when there is none or it is empty.

    regexp_extract scans for the leftmost "track/", so the first occurrence
    decides even when it yields an empty id.
    """
    return F.nullif(F.regexp_extract(url, TRACK_ID_PATTERN, 1), F.lit(""))


def url_list(entities: Column) -> Column:
    """The expanded URLs of a post, in order (null entries kept)."""
    return entities.getField("urls").getField("expanded_url")


def n_urls(entities: Column) -> Column:
    """Number of link entries (null entries included). Counted over the
    expanded_url projection so the scan reads only that nested field."""
    return F.size(url_list(entities))


def first_url(entities: Column) -> Column:
    """expanded_url of the first link entry; null when there is none.

    ``get`` returns null past the end instead of failing under ANSI mode.
    """
    return F.get(entities.getField("urls"), 0).getField("expanded_url")
