"""Edge-case rows for every table. All rows, including the corrupted ones, are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

NAN, INFINITY = float("nan"), float("inf")
FIRST_ID = 10**12
EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    'say "hi", twice',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "#no comment",
    "None",
    "Ёж 🎬",
    "\uffee",
]
EDGE_CASE_INTEGERS = [
    "007",
    "7",
    " +7 ",
    "-0",
    "7\n",
    "\t7",
    "7.0",
    "1e3",
    "٧",
    "",
    None,
    "2147483647",
    "2147483648",
    "-9223372036854775808",
    "9223372036854775808",
    "0" * 30 + "8",
]

# This wall-clock time does not exist in the tests' time zone.
_DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
_SUNDAY_NIGHT = datetime(2024, 6, 9, 23, 58)
_EARLY = date(2024, 6, 10)
_MIDDLE = date(2024, 7, 5)
_LATE = date(2024, 8, 5)


def _make_request(ip, ts, status_code=200, file_date=_EARLY, url="/odd", size=1):
    return ip, ts, "GET", url, status_code, size, file_date


def _after_sunday_night(**offset):
    return _SUNDAY_NIGHT + timedelta(**offset)


_TRAFFIC = [
    (None, None, None, None, None, None, _EARLY),
    (None, None, None, None, None, None, _LATE),
    ("", _DST_GAP_TIMESTAMP, "", "", 404, 2**40, _EARLY),
    _make_request("gap", _DST_GAP_TIMESTAMP),
    _make_request(
        "gap", _DST_GAP_TIMESTAMP + timedelta(minutes=30), url=None, size=None
    ),
    _make_request("gap", _DST_GAP_TIMESTAMP + timedelta(minutes=60, microseconds=1)),
    _make_request("ancient", datetime(1969, 12, 31, 23, 31, 0, 500)),
    _make_request("ancient", datetime(1970, 1, 1, 0, 29)),
    _make_request("bridged", _after_sunday_night(minutes=0)),
    _make_request("bridged", _after_sunday_night(minutes=50), file_date=_MIDDLE),
    _make_request("bridged", _after_sunday_night(minutes=25), 403, _LATE),
    _make_request("success-first", _after_sunday_night(minutes=5)),
    _make_request("success-first", _after_sunday_night(minutes=0), 500, _LATE),
    _make_request("failure-first", _after_sunday_night(minutes=0), 503),
    _make_request("failure-first", _after_sunday_night(minutes=0), 500),
    _make_request("failure-first", _after_sunday_night(minutes=0)),
    _make_request("failure-first", _after_sunday_night(minutes=4), file_date=_MIDDLE),
    _make_request("failure-first", _after_sunday_night(minutes=3), file_date=_LATE),
    _make_request("too-late", _after_sunday_night(minutes=0), 599),
    _make_request("too-late", _after_sunday_night(minutes=5, microseconds=1)),
    _make_request("same-time", _after_sunday_night(minutes=1), 404, url="/gone"),
    _make_request("same-time", _after_sunday_night(minutes=1), url="/gone"),
    _make_request(None, None, 404, url="/gone"),
    *[_make_request("burst", _after_sunday_night(seconds=90))] * 10,
    *[_make_request("burst", _after_sunday_night(seconds=149, microseconds=999_999))]
    * 10,
    *[_make_request("no-burst", _after_sunday_night(seconds=90))] * 10,
    *[_make_request("no-burst", _after_sunday_night(seconds=150))] * 10,
]

_LOG_LINES = [
    "",
    " \t ",
    "-",
    "- - -",
    "lonely",
    '  10.0.0.1\t-  Алиса [10/Mar/2024:02:30:00 +0000] "GET /a?b=1 HTTP/1.1" 404 - "x y"  ',
    '10.0.0.1 - - [01/Jan/2024:00:00:00 +1800] "get / HTTP/" 200 999999999999999999',
    '10.0.0.1 - - [31/Dec/1969:23:59:59 -0030] "GET / HTTP/1.1" 200 1',
    '10.0.0.1 - - [01/Jan/2024:00:00:00 +1801] "GET / HTTP/1.1" 200 1',
    '10.0.0.1 - - [01/Jan/2024:00:00:00 +0060] "GET / HTTP/1.1" 200 1',
    '10.0.0.1 - - [30/Feb/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 1',
    '10.0.0.1 - - [01/JAN/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 1',
    '10.0.0.1 - - [01/Jan/2024:24:00:00 +0000] "GET / HTTP/1.1" 200 1',
    '10.0.0.1 - - [01/Jan/2024:00:00:60 +0000] "GET / HTTP/1.1" 200 1',
    '10.0.0.1 - - [01/Jan/2024:00:00:00 +0000] "GET / HTTP/1.1" 2000 1',
    '10.0.0.1 - - [01/Jan/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 1234567890123456789',
    "10.0.0.1 - - [01/Jan/2024:00:00:00 +0000] 🎬GET",
    "10.0.0.1 - - [01/Jan/2024:00:00:00 +0000]",
]

_DAY = date(2023, 7, 1)
_SALES = [
    *[(name, 2, Decimal("1.05"), _DAY, _DAY) for name in EDGE_CASE_TEXTS],
    (None, None, None, None, _DAY),
    ("never priced", 3, None, _DAY, _LATE),
    ("returned", -(10**10), Decimal("9999999999999999.99"), date(2022, 12, 20), _LATE),
    *[("tied", 1, Decimal(price), _DAY, _DAY) for price in (1, 2)],
    *[("constant", 4, Decimal(price), None, _DAY) for price in range(1, 12)],
]

_WEATHER = [
    (None, _DAY, 20.0, 1e6, _DAY),
    (900, None, 99.0, INFINITY, _DAY),
    (900, _DAY, NAN, NAN, _LATE),
    (900, _DAY, -INFINITY, 1.0, _LATE),
    *[
        (900, _DAY + timedelta(days=day), 30.0, None, _DAY)
        for day in (0, 1, 2, 4, 5, 400)
    ],
    (900, _DAY + timedelta(days=3), INFINITY, None, _DAY),
    *[(901, _DAY, temperature, 0.0, _DAY) for temperature in (0.1, 0.2, -0.3)],
]

_BOOKS = [
    *[
        (text, 9001, text, Decimal("10.01"), date(2001, 1, 1))
        for text in EDGE_CASE_TEXTS
    ],
    (None, None, None, None, None),
    ("last of 2000", 9001, None, Decimal("0.01"), date(2000, 12, 31)),
    ("unpriced", 9002, None, None, date(2020, 1, 1)),
    ("orphan", 9003, "Novel", Decimal("99999"), date(2020, 1, 1)),
]

_HEADER = ("id", "name", "email", "city", "age", "salary", "registration_date")
_EXPORTS = [
    *[("2024-07-03-dev.csv", *[text] * 7) for text in [None, *EDGE_CASE_TEXTS]],
    ("2024-07-03-dev.csv", *_HEADER),
    *[
        ("2024-07-03-dev.csv", n, "A", "a@b.example", "C", n, n, None)
        for n in EDGE_CASE_INTEGERS
    ],
    *[
        ("2024-07-03-dev.csv", "1", "A", None, "C", "18", "150000", registration_date)
        for registration_date in (
            " 2024-02-29 ",
            "2023-02-29",
            "2024-2-9",
            "2024-02-09T00",
        )
    ],
    *[
        (file_name, "1", "A", "a@b.example", "C", "17", "9999", "2024-01-01")
        for file_name in (
            "2024-07-05 [a]{b}*?+ 100%=x:y#.csv",
            "2024-07-07",
            "2024-07-09.runs",
            "2024-07-11-SAFE.csv.csv",
            "2024-07-13-%41.csv",
            "2024-06-01-dev.csv",
            "2024-7-3-dev.csv",
            "_hidden.csv",
            ".hidden",
        )
    ],
    ("2025-01-01-dev.csv", *_HEADER),
]

_INSERTS = [
    *[
        (destination, number, name, number)
        for destination in ("last_name", "first_name", "patronymic", "scores", "Scores")
        for number, name in zip(
            EDGE_CASE_INTEGERS, [None, "🎬" * 40, "я" * 41, *EDGE_CASE_TEXTS]
        )
    ],
    *[
        ("first_name", None, name, None)
        for name in ("ь", "Ъ", "ЩЬ", " Артём", "артем", "АРТЭМ")
    ],
]

EDGE_CASE_ROWS = {
    "web_traffic": _TRAFFIC,
    "access_log": [(n, "odd.log", line) for n, line in enumerate(_LOG_LINES, 2_000)],
    "product_sales": _SALES,
    "weather_readings": _WEATHER,
    "books": [(n, *book) for n, book in enumerate(_BOOKS, FIRST_ID)],
    "authors": [
        (9001, "Twin"),
        (9001, "Twin"),
        (9001, None),
        (9001, ""),
        (9002, "Twin"),
    ],
    "movies": [
        (-1, None, None, None, None),
        (-1, "", "", date(1950, 1, 1), Decimal("0.01")),
        (-1, "two\r\nlines", "Drama", date(2030, 1, 1), Decimal(0)),
        *[(-2, "Copy", None, None, None)] * 2,
    ],
    "actors": [
        (-1, None, None, None),
        (-1, "", None, ""),
        *[(-2, "Twin", None, None)] * 2,
    ],
    "movie_actors": [
        (None, None),
        (-1, None),
        (None, -1),
        (-3, -3),
        *[(-1, -1), (-2, -2)] * 2,
    ],
    "table_inserts": [(n, *insert) for n, insert in enumerate(_INSERTS, -500)],
    "user_exports": [(1_000 + 3 * n, *record) for n, record in enumerate(_EXPORTS)],
    "lookup_entries": [
        ("names", "9998", "\u2003Ьъ Щ\u00a0\t"),
        ("names", "9999", "Ьъ Щ"),
    ],
    "documents": [
        (FIRST_ID, None, "en", "odd", 0),
        (FIRST_ID + 1, " \r\n", "en", "odd", 3),
        (FIRST_ID + 2, "\tmaß maße 🎬🎬🎬 ёжик a\u00a0b\u00a0c ёжик", "de", "odd", 29),
    ],
}
