"""Column expressions that split a raw access-log line into its fields.

Line layout (not the combined log format: a quoted host precedes the referer)::

    <ip> - - [<dd/MMM/yyyy:HH:mm:ss Z>] "<method> <url> <protocol>" <status> <bytes>
        "<host>" "<referer>" - "<agent>" "<xff>" <upstream> <upstream status> <t1> <t2>

The line is split on the double quote into pieces q0, q1, ...; q0 and q1 are
split again on single spaces.  Nothing is trimmed, recased or decoded, except
the status piece which is trimmed before its own split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations accepted in the bracketed time.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"
TIME_SHAPE = (
    r"^[0-9]{2}/(" + "|".join(MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"
)

# Reject reasons, in the order they are tested.
BLANK, SHORT, BAD_REQUEST, BAD_TIME = "blank", "short", "bad_request", "bad_time"

RAW_FIELDS = ("ip", "time", "method", "url", "protocal", "status", "bytessent", "referer", "ua")


def split_pieces(value: Column) -> dict[str, Column]:
    """The intermediate arrays: quote pieces, q0 words, q1 words, status words."""
    q = F.split(value, '"', -1)
    return {
        "_q": q,
        "_q0": F.split(F.get(q, 0), " ", -1),
        "_q1": F.split(F.get(q, 1), " ", -1),
        "_q2": F.split(F.trim(F.get(q, 2)), " ", -1),
    }


def time_text(q0: Column) -> Column:
    """The bracketed time: the 4th and 5th space pieces of q0 joined by one space."""
    return F.concat(F.get(q0, 3), F.lit(" "), F.get(q0, 4))


def time_inner(time: Column) -> Column:
    """Text between the first '[' and the last ']' of the time field."""
    return F.regexp_extract(time, r"\[(.*)\]", 1)


def parse_instant(time: Column) -> Column:
    """The instant a bracketed time denotes, honouring its own offset; null if not real."""
    inner = time_inner(time)
    return F.when(
        inner.rlike(TIME_SHAPE), F.try_to_timestamp(inner, F.lit(TIME_PATTERN))
    )


def raw_fields(q: Column, q0: Column, q1: Column, q2: Column) -> dict[str, Column]:
    """The nine raw fields of a line, from the split pieces."""
    return {
        "ip": F.get(q0, 0),
        "time": time_text(q0),
        "method": F.get(q1, 0),
        "url": F.get(q1, 1),
        "protocal": F.get(q1, 2),
        "status": F.get(q2, 0),
        "bytessent": F.get(q2, 1),
        "referer": F.get(q, 5),
        "ua": F.get(q, 7),
    }


def reject_reason(value: Column, q: Column, q0: Column, q1: Column, ts: Column) -> Column:
    """First failing rule of a line, or null when the line is kept."""
    request_ok = (
        (F.size(q1) >= 3)
        & (F.get(q1, 0) != "")
        & (F.get(q1, 1) != "")
        & (F.get(q1, 2) != "")
    )
    return (
        F.when(value.rlike(r"^\s*$"), F.lit(BLANK))
        .when((F.size(q) < 8) | (F.size(q0) < 5), F.lit(SHORT))
        .when(~request_ok, F.lit(BAD_REQUEST))
        .when(ts.isNull(), F.lit(BAD_TIME))
    )


def request_time(q: Column) -> Column:
    """Seconds the request took: the third space piece of trimmed q10, if a decimal number."""
    piece = F.get(F.split(F.trim(F.get(q, 10)), " ", -1), 2)
    return F.when(piece.rlike(r"^[0-9]+(\.[0-9]+)?$"), piece.try_cast("double"))


def forwarded_for(value: Column) -> Column:
    """The forwarded-for field of a raw line: the addresses that proxies name, with commas between them."""
    return F.get(F.split(value, '"', -1), 9)
