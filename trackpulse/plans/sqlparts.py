"""Shared pieces of the reference SQL (DuckDB dialect) that the tests run
over the same tables to check the jobs. Each piece restates a rule of the
pipeline independently of the Spark expressions."""

from __future__ import annotations

from trackpulse.plans.params import AS_OF, RANGE_HI, RANGE_LO


def utc(col: str) -> str:
    """A stored instant as naive UTC time."""
    return f"timezone('UTC', {col})"


def parse_time(s: str) -> str:
    """Feed time text or ISO 8601 with offset, as UTC cut to the second."""
    return (
        "date_trunc('second', timezone('UTC', CASE "
        f"WHEN regexp_full_match({s}, '[A-Za-z]{{3}} [A-Za-z]{{3}} [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}} [0-9]{{4}}') "
        f"THEN try_strptime(substr({s}, 5), '%b %d %H:%M:%S %z %Y') "
        f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,9}})?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)') "
        f"THEN try_cast({s} AS TIMESTAMPTZ) END))"
    )


def track_id(url: str) -> str:
    return f"nullif(regexp_extract({url}, 'track/([^.?]*)', 1), '')"


def url_texts(entities: str = "entities") -> str:
    return f"list_transform({entities}.urls, lambda x: x.expanded_url)"


def keyword(text: str = "text", entities: str = "entities", tokens=("spotify", "com"),
            urls: str | None = None) -> str:
    """All phrase tokens among the letter-or-digit runs of the lower-cased
    text and links; ``urls`` is a list of URL texts, else taken from
    ``entities``."""
    words = ", ".join(f"'{t}'" for t in tokens)
    url_list = urls or url_texts(entities)
    hay = (f"lower(concat_ws(' ', {text}, "
           f"array_to_string(list_filter({url_list}, lambda x: x IS NOT NULL), ' ')))")
    return f"coalesce(list_has_all(regexp_extract_all({hay}, '[\\p{{L}}\\p{{N}}]+'), [{words}]), false)"


def first_url(entities: str = "entities") -> str:
    return f"{entities}.urls[1].expanded_url"


CATALOG_ARTISTS = (
    "SELECT track_id, artists[1].name AS artist FROM catalog "
    "WHERE track_id IS NOT NULL AND artists[1].name IS NOT NULL"
)

SHARES = f"SELECT {utc('created_at')} AS created_at, artist, count FROM artist_shares"


def ts(text: str) -> str:
    return f"TIMESTAMP '{text}'"


def trailing(as_of: str = AS_OF) -> tuple[str, str, str]:
    t = f"date_trunc('second', {ts(as_of)})"
    hi = f"({t} - INTERVAL 30 SECOND)"
    lo = f"({hi} - INTERVAL 60 MINUTE)"
    return t, lo, hi


LO, HI = ts(RANGE_LO), ts(RANGE_HI)

# Link records decoded: ok when the value is a JSON object; the fields are
# read only from objects.
LINKS_DECODED = (
    "SELECT part_no, msg_offset, msg_time, value, ok, "
    "CASE WHEN ok THEN json_extract_string(v, '$.created_at') END AS created_at, "
    "CASE WHEN ok THEN json_extract_string(v, '$.expanded_url') END AS expanded_url FROM ("
    "SELECT part_no, msg_offset, timezone('UTC', msg_time) AS msg_time, value, "
    "decode(value) AS v, CASE WHEN json_valid(decode(value)) "
    "THEN json_type(decode(value)) = 'OBJECT' ELSE false END AS ok FROM link_messages)"
)


def json_object(v: str) -> str:
    return f"(CASE WHEN json_valid({v}) THEN json_type({v}) = 'OBJECT' ELSE false END)"
