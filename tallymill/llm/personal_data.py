"""PII types and their detection, validation and format-preserving encryption.

A pseudonym has the separators, field widths and check digits of a real value. Each value is
normalised to a canonical form, encrypted once, and rendered in its original format. Different
representations of the same card number, date or address therefore map to the same pseudonym value.
"""

import ipaddress
import re
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import cache
from string import ascii_lowercase, digits
from typing import NamedTuple
from unicodedata import ucd_3_2_0

from tallymill.llm.feistel import FormatPreservingCipher

DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
MONTHS = (
    "January February March April May June July August September October November December"
).split()

_SHORT_MONTHS = [name[:3] for name in MONTHS]
_HEX_LETTERS = "abcdef"
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SYMBOL_CHUNK_SIZE = 128
# Boundary assertions: a number must not be part of a longer word or dotted number.
_START = r"(?<!\w)(?<!\d\.)"
_END = r"(?!\w)(?!\.\d)"
# Scripts that need no space before an email address: Thai onwards, minus Georgian to Greek Extended.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u109f\u2000-\U0010ffff"
_SECRET_NAME_PATTERN = "password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key"


class PiiType(NamedTuple):
    """Detection and replacement rules for one type of PII.

    ``pattern`` captures candidates in the group ``value``; ``replace`` returns None for invalid
    ones. ``hint`` is a cheap prefilter regex without lookarounds that must match every text
    containing a candidate.
    """

    name: str
    hint: str
    pattern: str
    replace: Callable[[re.Match, FormatPreservingCipher], str | None]


def _pseudonymise_email(match: re.Match, cipher: FormatPreservingCipher) -> str:
    """Encrypt mailbox and domain separately so shared domains stay linked; preserve the TLD."""
    mailbox, domain = (
        _encrypt_alphanumerics(part, match[part], cipher)
        for part in ("mailbox", "domain")
    )
    return f"{mailbox}@{domain}{match['ending']}"


def _pseudonymise_secret(match: re.Match, cipher: FormatPreservingCipher) -> str:
    value = match["value"]
    chunks = (
        value[i : i + _SYMBOL_CHUNK_SIZE]
        for i in range(0, len(value), _SYMBOL_CHUNK_SIZE)
    )
    return "".join(
        _encrypt_alphanumerics("secret", chunk, cipher, keep_hex=True)
        for chunk in chunks
    )


def _pseudonymise_iban(match: re.Match, cipher: FormatPreservingCipher) -> str | None:
    country = match["value"][:2]
    check_digits = match["value"][2:4]
    account = match["value"][4:]
    if check_digits != _iban_check_digits(country, account):
        return None
    account = _encrypt_alphanumerics(f"account in {country}", account, cipher)
    return country + _iban_check_digits(country, account) + account


def _pseudonymise_card(match: re.Match, cipher: FormatPreservingCipher) -> str | None:
    """Encrypt a card number, preserving its first digit (the major industry identifier)."""
    industry, *account, check_digit = re.findall(r"\d", match["value"])
    if check_digit != _luhn_check_digit([industry, *account]):
        return None
    number = [
        industry,
        *cipher.replace(f"card {industry}", account, [digits] * len(account)),
    ]
    return _fill_template(r"\d", match["value"], [*number, _luhn_check_digit(number)])


def _pseudonymise_ssn(match: re.Match, cipher: FormatPreservingCipher) -> str | None:
    areas = [*range(1, 666), *range(667, 900)]
    valid_ranges = [areas, range(1, 100), range(1, 10_000)]
    parts = list(map(int, match["value"].split("-")))
    if not _all_in_range(parts, valid_ranges):
        return None
    return "{:03}-{:02}-{:04}".format(
        *cipher.replace("social security", parts, valid_ranges)
    )


def _pseudonymise_phone(match: re.Match, cipher: FormatPreservingCipher) -> str:
    number = re.findall(r"\d", match["value"])
    return _fill_template(
        r"\d", match["value"], cipher.replace("phone", number, [digits] * len(number))
    )


def _pseudonymise_ipv4(match: re.Match, cipher: FormatPreservingCipher) -> str | None:
    parts = match["value"].split(".")
    octets = list(map(int, parts))
    valid_ranges = [_OCTETS_BY_WIDTH[len(part)] for part in parts]
    if not _all_in_range(octets, valid_ranges):
        return None
    return ".".join(map(str, cipher.replace("ipv4", octets, valid_ranges)))


def _pseudonymise_ipv6(match: re.Match, cipher: FormatPreservingCipher) -> str | None:
    """Encrypt an address, preserving zero groups and leading zeros so short forms stay valid."""
    try:
        exploded = ipaddress.IPv6Address(match["value"]).exploded
    except ValueError:
        return None
    groups = [group.lstrip("0") for group in exploded.split(":")]
    symbols = "".join(groups)
    nonzero_groups = [group for group in groups if group]
    # A two-group match is usually source code, such as a slice, unless it looks like "fe80::1".
    has_prefix = len(groups[0]) == 4 and not symbols.isdigit() and not symbols.isalpha()
    if len(nonzero_groups) < (2 if has_prefix else 3):
        return None
    alphabets = [
        _HEX_LETTERS if symbol.isalpha() else digits if position else digits[1:]
        for group in nonzero_groups
        for position, symbol in enumerate(group)
    ]
    encrypted = iter(
        cipher.replace(f"ipv6 {list(map(len, groups))}", symbols, alphabets)
    )

    def replace_group(group: re.Match) -> str:
        return "".join(_match_case(next(encrypted), like=char) for char in group[0])

    return re.sub("[^0:][^:]*", replace_group, match["value"])


def _pseudonymise_date(match: re.Match, cipher: FormatPreservingCipher) -> str | None:
    """Return the next date in the keyed permutation with the same ``_date_format_signature``."""
    fields = sorted(("year", "month", "day"), key=match.start)
    month = match["month"]
    month_number = _SHORT_MONTHS.index(month[:3]) + 1 if month.isalpha() else int(month)
    try:
        ordinal = date(int(match["year"]), month_number, int(match["day"])).toordinal()
    except ValueError:
        return None
    if ordinal not in DATE_ORDINALS:
        return None
    signature = _date_format_signature(ordinal)
    encrypted = cipher.replace(
        "date",
        [ordinal],
        [DATE_ORDINALS],
        lambda new: _date_format_signature(*new) == signature,
    )
    new_date = date.fromordinal(*encrypted)
    formatted = {
        field: str(getattr(new_date, field)).zfill(len(match[field]))
        for field in fields
    }
    if month.isalpha():
        formatted["month"] = (_SHORT_MONTHS if month in _SHORT_MONTHS else MONTHS)[
            new_date.month - 1
        ]
    return _fill_template(r"\w+", match["value"], formatted.values())


def _date_format_signature(ordinal: int) -> tuple[bool, ...]:
    """Return the properties a pseudonym must preserve for the date format to stay identifiable.

    These are whether each field needs zero-padding, whether the day could be parsed as a month,
    and whether the month's name equals its abbreviation.
    """
    day = date.fromordinal(ordinal)
    return (
        day.day < 10,
        day.month < 10,
        day.day <= 12,
        MONTHS[day.month - 1] in _SHORT_MONTHS,
    )


def _encrypt_alphanumerics(
    tweak: str, value: str, cipher: FormatPreservingCipher, keep_hex: bool = False
) -> str:
    """Encrypt only letters and digits, preserving each one's character class, script and case."""

    def is_hex(symbols: Iterable[str]) -> bool:
        return keep_hex and set(symbols) <= set(digits + _HEX_LETTERS)

    def get_alphabet(symbol: str) -> str | None:
        if not symbol.isascii():
            return _build_script_alphabets().get(symbol)
        return digits if symbol.isdigit() else letters if symbol.isalpha() else None

    lowered = list(map(_to_lower_if_reversible, value))
    letters = _HEX_LETTERS if is_hex(filter(str.isalnum, lowered)) else ascii_lowercase
    symbols = list(filter(get_alphabet, lowered))
    alphabets = list(map(get_alphabet, symbols))
    encrypted = iter(
        cipher.replace(
            tweak, symbols, alphabets, lambda s: is_hex(s) == is_hex(symbols)
        )
    )
    pairs = zip(value, lowered, strict=True)
    return "".join(
        _match_case(next(encrypted), like=char) if get_alphabet(lower) else char
        for char, lower in pairs
    )


@cache
def _build_script_alphabets() -> dict[str, str]:
    """Map each non-ASCII letter and digit, except uppercase letters, to its substitution alphabet.

    The Unicode version is pinned so that pseudonyms are stable across Python upgrades.
    """
    symbol_groups = defaultdict(list)
    for symbol in filter(str.isalnum, map(chr, range(0x80, sys.maxunicode + 1))):
        if (name := ucd_3_2_0.name(symbol, "")) and _to_lower_if_reversible(
            symbol
        ) == symbol:
            has_uppercase = (
                symbol.upper() != symbol
                and _to_lower_if_reversible(symbol.upper()) == symbol
            )
            is_unspaced = bool(re.match(f"[{_UNSPACED_SCRIPT_RANGES}]", symbol))
            properties = (
                ucd_3_2_0.category(symbol),
                has_uppercase,
                is_unspaced,
                len(symbol.encode()),
            )
            symbol_groups[name.split()[0], properties].append(symbol)
    return {
        symbol: alphabet
        for alphabet in map("".join, symbol_groups.values())
        for symbol in alphabet
    }


def _to_lower_if_reversible(symbol: str) -> str:
    """Lowercase a character only if uppercasing the result restores the original."""
    lower = symbol.lower()
    return lower if len(lower) == 1 and lower.upper() == symbol else symbol


def _match_case(symbol: str, like: str) -> str:
    return symbol if _to_lower_if_reversible(like) == like else symbol.upper()


def _fill_template(slot_pattern: str, template: str, values: Iterable[str]) -> str:
    remaining = iter(values)
    return re.sub(slot_pattern, lambda _: next(remaining), template)


def _all_in_range(values: Sequence[int], valid_ranges: Sequence[Sequence[int]]) -> bool:
    return all(
        value in allowed for value, allowed in zip(values, valid_ranges, strict=True)
    )


def _luhn_check_digit(number: Sequence[str]) -> str:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in number[::-2])
    return str(-(doubled + sum(map(int, number[-2::-2]))) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(symbol, 36)) for symbol in account.replace(" ", "") + country
    )
    return f"{98 - int(number) * 100 % 97:02}"


def _build_numeric_pii_type(
    name: str, value_pattern: str, replace: Callable, end: str = _END
) -> PiiType:
    hint = re.sub(r"\?P<\w+>", "?:", value_pattern)
    return PiiType(name, hint, f"{_START}(?P<value>{value_pattern}){end}", replace)


def _build_email_pii_type(
    hint: str, letter: str, start: str, max_mailbox_length: int, ending: str
) -> PiiType:
    mailbox = f"(?P<mailbox>(?:{letter}|[.%+-]){{1,{max_mailbox_length}}}+)"
    domain = rf"(?P<domain>(?:{letter}(?:{letter}|-){{0,62}}+\.){{1,8}})"
    pattern = f"{start}(?P<value>{mailbox}@{domain}(?P<ending>(?:{ending}){{2,24}}))"
    return PiiType("email", hint, pattern, _pseudonymise_email)


_YEAR = r"(?P<year>\d{4})"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = f"(?P<month>{'|'.join(MONTHS + _SHORT_MONTHS)})"
_HEX_GROUP_PATTERN = "[0-9A-Fa-f]{1,4}"
# A letter or digit in any script, or a combining mark (accent or vowel sign) used within words.
_LETTER_PATTERN = (
    r"(?u:[\w\u0300-\u036f\u0591-\u05bd\u064b-\u065f\u0900-\u0963\u0981-\u0e4e])"
)
_SPACED_LETTER_PATTERN = f"(?:(?![{_UNSPACED_SCRIPT_RANGES}]){_LETTER_PATTERN})"

# Listed in priority order: when candidates overlap, the earlier type takes precedence.
PII_TYPES = (
    _build_email_pii_type(
        "@",
        _SPACED_LETTER_PATTERN,
        rf"(?<!{_SPACED_LETTER_PATTERN}|[.%+-])",
        256,
        ending="[A-Za-z]",
    ),
    _build_email_pii_type(
        r"[^\x00-\x7f]@|@\S*[^\x00-\x7f]",
        _LETTER_PATTERN,
        "",
        64,
        ending=rf"(?![\d_]){_LETTER_PATTERN}",
    ),
    PiiType(
        "secret", "A[KS]IA", r"\bA[KS]IA(?P<value>[A-Z0-9]{16})\b", _pseudonymise_secret
    ),
    PiiType(
        "secret",
        rf"(?i:{_SECRET_NAME_PATTERN})[\"']? ?[=:]",
        rf"(?i:{_SECRET_NAME_PATTERN})[\"']? ?(?:= ?[\"']?|: ?[\"']|: ?(?=[^\s\d]{{0,64}}\d))"
        r"(?P<value>[!#-&(-~]{8,})",
        _pseudonymise_secret,
    ),
    _build_numeric_pii_type(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
        _pseudonymise_iban,
    ),
    _build_numeric_pii_type(
        "card",
        r"\d{13,19}|\d{4}[ -](?:\d{4}[ -]\d{4}[ -]\d{4}|\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    _build_numeric_pii_type("social_security", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    _build_numeric_pii_type(
        "ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ipv4
    ),
    PiiType(
        "ip_address",
        r"::|(?::[0-9A-Fa-f]{1,4}){7}",
        rf"(?<![\w:])(?P<value>(?:::)?{_HEX_GROUP_PATTERN}(?:::?{_HEX_GROUP_PATTERN}){{1,7}}(?:::)?)(?!:?\w)",
        _pseudonymise_ipv6,
    ),
    _build_numeric_pii_type(
        "date",
        f"{_YEAR}[/-]{_MONTH}[/-]{_DAY}",
        _pseudonymise_date,
        end=rf"(?:{_END}|(?=T\d))",
    ),
    _build_numeric_pii_type(
        "date", f"{_DAY}[.-]{_MONTH}[.-]{_YEAR}", _pseudonymise_date
    ),
    _build_numeric_pii_type("date", f"{_MONTH}/{_DAY}/{_YEAR}", _pseudonymise_date),
    _build_numeric_pii_type("date", f"{_DAY}/{_MONTH}/{_YEAR}", _pseudonymise_date),
    _build_numeric_pii_type(
        "date", f"{_DAY}[ -]{_MONTH_NAME_PATTERN}[ -]{_YEAR}", _pseudonymise_date
    ),
    _build_numeric_pii_type(
        "date", f"{_MONTH_NAME_PATTERN} {_DAY},? {_YEAR}", _pseudonymise_date
    ),
    PiiType(
        "phone",
        r"\d{3}[ .-]\d{4}",
        _START
        + r"(?:\+?1[ .-]?)?(?P<value>(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})"
        + _END,
        _pseudonymise_phone,
    ),
    PiiType(
        "phone",
        r"\+\d",
        rf"{_START}\+[1-9](?P<value>(?:[ .-]?\(?\d\)?){{7,14}})(?!\w)",
        _pseudonymise_phone,
    ),
)
