"""Order message expressions: JSON decoding, reject reasons and paid measures.

A message value is a flat JSON object of string fields ``time`` (yyyyMMddmmss,
no hour), ``userid``, ``courseid``, ``fee``, ``flag`` (``1`` paid) and
``orderid``.  A JSON number in any field counts as its text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_FIELDS = ("time", "userid", "courseid", "fee", "flag", "orderid")
ORDER_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ORDER_FIELDS])

BAD_JSON, NO_FLAG, BAD_TIME, BAD_FEE = "bad_json", "no_flag", "bad_time", "bad_fee"

WHOLE_NUMBER = r"^-?[0-9]+\z"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# A string with its quotes, or a number outside of strings.
STRING_OR_NUMBER = r'("(?:[^"\\]++|\\.)*+")|(-?[0-9][0-9.eE+-]*)'


def _quote_numbers(value: Column) -> Column:
    """JSON text with every number as a string of the same characters.

    Control characters, which JSON text cannot hold, mark where quotes go.
    """
    marked = F.regexp_replace(value, STRING_OR_NUMBER, "$1\u0001$2\u0002")
    return F.translate(F.replace(marked, F.lit("\u0001\u0002"), F.lit("")), "\u0001\u0002", '""')


def read_json(value: Column) -> dict[str, Column]:
    """A message value read as JSON: as it is, and again with its numbers as strings if it has any."""
    numbers = value.rlike(r":[ \t\n\r]*-?[0-9]")
    return {"_plain": F.from_json(value, ORDER_SCHEMA), "_quoted": F.when(numbers, F.from_json(_quote_numbers(value), ORDER_SCHEMA))}


def order_fields(plain: Column, quoted: Column) -> dict[str, Column]:
    """The fields of a message from ``read_json`` (null when absent).

    The JSON reader would write numbers its own way (1.50 as 1.5), so numbers
    are read as strings.  A list or an object in a field is left as it is.
    """
    return {f: F.when(quoted.isNull() | plain[f].rlike(r"^[\[{]"), plain[f]).otherwise(quoted[f]) for f in ORDER_FIELDS}


def decode(value: Column) -> Column:
    """The order struct of a message value; ``operators.orders.decode`` reads many messages faster."""
    read = read_json(value)
    return F.struct(*(c.alias(f) for f, c in order_fields(read["_plain"], read["_quoted"]).items()))


def is_json_object(value: Column) -> Column:
    """True when the value is one JSON object, with any JSON white space around it and nothing else."""
    # As the only element of an array, text after the object is an error or a second element.
    elements = F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(T.StringType()), STRICT_JSON)
    return value.rlike(r"^[ \t\n\r]*\{") & (F.size(elements) == 1) & F.get(elements, F.lit(0)).isNotNull()


def paid_fee_value(fee: Column) -> Column:
    """The fee as a signed 64-bit whole number, or null."""
    return F.when(fee.rlike(WHOLE_NUMBER), fee.try_cast("long"))


def reject_reason(value: Column, order: dict[str, Column]) -> Column:
    """First failing rule of a message, or null when kept."""
    return (
        F.when(~F.coalesce(is_json_object(value), F.lit(False)), F.lit(BAD_JSON))
        .when(order["flag"].isNull(), F.lit(NO_FLAG))
        .when(F.coalesce(F.length(order["time"]), F.lit(0)) < 8, F.lit(BAD_TIME))
        .when((order["flag"] == "1") & paid_fee_value(order["fee"]).isNull(), F.lit(BAD_FEE))
    )


def order_day(time: Column) -> Column:
    """The order's day: the first 8 characters of its time."""
    return F.substring(time, 1, 8)


def paid(flag: Column) -> Column:
    """1 when flag is exactly '1', else 0."""
    return F.when(flag == "1", F.lit(1)).otherwise(F.lit(0))


def paid_fee(flag: Column, fee: Column) -> Column:
    """The fee of a paid order; 0 for any other order (whose fee is not read)."""
    return F.when(flag == "1", paid_fee_value(fee)).otherwise(F.lit(0).cast("long"))
