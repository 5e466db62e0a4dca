"""Positional field extraction for Common Log Format lines.

ip - user [05/Jun/2024:09:15:00 -0330] "METHOD url protocol" status bytes
1  2 3    4                     5      6       7   8         9      10
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.parsing import matches_fully
from tallymill.functions.times import minutes

IP = 1
LOCAL_TIME = 4
ZONE_OFFSET = 5
METHOD = 6
URL = 7
PROTOCOL = 8
STATUS = 9
BYTES = 10

_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
_TIME_PATTERN = (
    rf"\[[0-9]{{2}}/(?:{'|'.join(_MONTHS)})/(?!0000)[0-9]{{4}}"
    r":(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r" [+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800)\]"
)


def split_fields(line: Column) -> Column:
    """Split a line on runs of spaces and tabs. Quotes and brackets get no special handling."""
    # Splitting on a single literal character bypasses the regex engine.
    return F.array_remove(F.split(F.replace(line, F.lit("\t"), F.lit(" ")), " "), "")


def get_field(fields: Column, position: int) -> Column:
    """Return the field at the 1-based ``position``, or '' if the line has too few fields."""
    return F.coalesce(F.get(fields, position - 1), F.lit(""))


def extract_request_method(fields: Column) -> Column:
    """Return the method field without its first character, normally the opening quote."""
    return F.substr(get_field(fields, METHOD), F.lit(2))


def extract_timestamp(fields: Column) -> Column:
    """Concatenate the local time and zone offset fields into one string."""
    return F.concat_ws(
        " ", get_field(fields, LOCAL_TIME), get_field(fields, ZONE_OFFSET)
    )


def parse_utc_timestamp(timestamp_str: Column) -> Column:
    """Parse a log timestamp to UTC. Return null if it is invalid or its offset exceeds 18 hours."""

    def parse_int_at(start: int, length: int = 2) -> Column:
        return F.substring(timestamp_str, start, length).try_cast("int")

    month = F.array_position(F.lit(_MONTHS), F.substring(timestamp_str, 5, 3)).cast(
        "int"
    )
    local_ts = F.try_make_timestamp_ntz(
        parse_int_at(9, 4),
        month,
        parse_int_at(2),
        parse_int_at(14),
        parse_int_at(17),
        parse_int_at(20),
    )
    sign = F.when(F.substring(timestamp_str, 23, 1) == "-", -1).otherwise(1)
    offset = minutes(sign * (parse_int_at(24) * 60 + parse_int_at(26)))
    return F.when(matches_fully(timestamp_str, _TIME_PATTERN), local_ts - offset)
