"""Detection, validation and format-preserving pseudonymization for each supported PII format.

A format's ``convert`` takes a candidate string and a function that permutes the integers below any
given bound. It returns None if the candidate is invalid, and otherwise a valid pseudonym
in the same format. Converting with the inverse permutation restores the original.
"""

import datetime
import ipaddress
import math
import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

Permutation = Callable[[int, int], int]

_YEARS = range(1900, 2100)
_MONTH_NAMES = {
    "english": "January|February|March|April|May|June|July|August|September|October|November|December",
    "german": "Januar|Februar|März|April|Mai|Juni|Juli|August|September|Oktober|November|Dezember",
    "french": "janvier|février|mars|avril|mai|juin|juillet|août|septembre|octobre|novembre|décembre",
    "spanish": "enero|febrero|marzo|abril|mayo|junio|julio|agosto|septiembre|octubre|noviembre|diciembre",
}
# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
_IBAN_PATTERN = "|".join(
    rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
)
# Valid ranges for IPv4 octets (by digit count) and for the fields of a US social security number.
_OCTET_RANGES_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_FIELD_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Hex letters have their own alphabets, so that a hexadecimal secret stays hexadecimal.
_SECRET_ALPHABETS = (
    string.digits,
    "abcdef",
    "ABCDEF",
    string.ascii_lowercase[6:],
    string.ascii_uppercase[6:],
)
_ASCII_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
# Zeros are preserved, so that a network address gets the same pseudonym whether or not they are written out.
_IPV6_ALPHABETS = ("123456789", "abcdef", "ABCDEF")
_HEX_DIGIT_PATTERN = "[0-9A-Fa-f]"
# A secret may have several dot-separated segments, as in a JSON Web Token.
_SECRET_PATTERN = r"[\w+/-]{12,}(?:\.[\w+/-]{12,})*"
_SECRET_CHUNK_SIZE = 512
# Access token prefixes: the HTTP Bearer scheme and those used by common services.
_TOKEN_PREFIXES = "Bearer |AKIA|gh[oprsu]_|[ps]k_(?:live|test)_|xox[abp]-"
_SECRET_SYMBOLS = "!#$%&*?@^~"
# Skip keyword arguments that pass a function, as in sorted(names, key=len): these are source code, not secrets.
_NOT_SORT_KEY_PATTERN = r"(?!(?:(?<=[(,])|(?<=, ))key=(?:lambda\b|[A-Za-z_.]+[(),]))"
# "key" must be a whole word or an identifier component, to avoid false positives such as "monkey" and "turkey".
_ASSIGNMENT_PATTERN = re.compile(
    rf"(?:(?i:password|secret|token|(?:api|access|pass|private|secret|(?<![a-z]){_NOT_SORT_KEY_PATTERN})key)|Key)"
    r"""["']?\s*(?::=|=>|=(?!=+\s)|:(?!:))\s*""",
    re.ASCII,
)
_OPTIONAL_PREFIX_PATTERN = f"(?:{_TOKEN_PREFIXES}){{0,2}}"
_ASSIGNED_VALUE_PATTERN = re.compile(
    "|".join(
        rf"(?:{quote * 3}|{quote}){_OPTIONAL_PREFIX_PATTERN}((?:[^{quote}\\]+|\\.?)+)"
        for quote in "\"'"
    )
    + rf"""|{_OPTIONAL_PREFIX_PATTERN}([^\s"']\S*)""",
    re.ASCII,
)


class PiiFormat(NamedTuple):
    """A PII pattern and its converter. Formats of the same ``kind`` share a permutation.

    Group 1 of ``pattern`` captures the candidate, which never spans multiple lines.
    """

    kind: str
    pattern: re.Pattern
    convert: Callable[[str, Permutation], str | None]


def find_assigned_secrets(line: str) -> Iterator[tuple[int, int]]:
    """Yield the span of each value assigned to a key, password, secret or token, excluding any known prefix.

    An unquoted value ends at the next whitespace. A quoted value ends at its closing quote or the end of the line.
    """
    max_value_end = 0
    for assignment in (
        _ASSIGNMENT_PATTERN.finditer(line) if "=" in line or ":" in line else ()
    ):
        # An assignment nested in an earlier value is covered by that value's span, unless it opens a quote.
        is_new_value = assignment.end() > max_value_end or line.startswith(
            ('"', "'"), assignment.end()
        )
        if is_new_value and (
            value_match := _ASSIGNED_VALUE_PATTERN.match(line, assignment.end())
        ):
            max_value_end = max(max_value_end, value_match.end())
            yield value_match.span(value_match.lastindex)


def _permute_mixed_radix(
    values: Sequence, domains: Sequence[Sequence], permute: Permutation
) -> list:
    """Permute the values jointly, as a mixed-radix number in which each digit indexes its own domain."""
    number = 0
    for value, domain in zip(values, domains):
        number = number * len(domain) + domain.index(value)
    number = permute(number, math.prod(map(len, domains)))
    permuted_values = []
    for domain in reversed(domains):
        number, digit = divmod(number, len(domain))
        permuted_values.append(domain[digit])
    return permuted_values[::-1]


def _get_alphabet(character: str, ascii_alphabets: Sequence[str]) -> str:
    """Return a character's possible replacements. Non-ASCII alphanumerics use nearby code points of the same Unicode category."""
    if character.isascii() or not character.isalnum():
        return next(
            (alphabet for alphabet in ascii_alphabets if character in alphabet),
            character,
        )
    nearby_chars = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
    return "".join(
        char
        for char in nearby_chars
        if unicodedata.category(char) == unicodedata.category(character)
    )


def _permute_characters(
    text: str, permute: Permutation, alphabets: Sequence[str] = _ASCII_ALPHABETS
) -> str:
    return "".join(
        _permute_mixed_radix(
            text, [_get_alphabet(character, alphabets) for character in text], permute
        )
    )


def _luhn_check_digit(payload: str) -> str:
    digits = [int(character) for character in reversed(payload) if character.isdigit()]
    return str(
        -(sum(digits[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]))
        % 10
    )


def _permute_card(text: str, permute: Permutation) -> str | None:
    if _luhn_check_digit(text[:-1]) != text[-1]:
        return None
    payload = _permute_characters(text[:-1], permute)
    return payload + _luhn_check_digit(payload)


def _permute_iban(text: str, permute: Permutation) -> str | None:
    def with_check_digits(account: str) -> str:
        number = int(
            "".join(
                str(int(character, 36))
                for character in account.replace(" ", "") + text[:2]
            )
        )
        return f"{text[:2]}{98 - number * 100 % 97:02}{account}"

    return (
        with_check_digits(_permute_characters(text[4:], permute))
        if with_check_digits(text[4:]) == text
        else None
    )


def _permute_ssn(text: str, permute: Permutation) -> str | None:
    fields = [int(field) for field in text.split("-")]
    if not all(
        field in valid_range for field, valid_range in zip(fields, _SSN_FIELD_RANGES)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(
        *_permute_mixed_radix(fields, _SSN_FIELD_RANGES, permute)
    )


def _permute_phone(text: str, permute: Permutation) -> str:
    country_code = re.match(r"\+[17]|\+\d\d|1(?=\D)|", text)[0]
    return country_code + _permute_characters(text[len(country_code) :], permute)


def _permute_ipv4(text: str, permute: Permutation) -> str | None:
    octets = text.split(".")
    octet_ranges = [_OCTET_RANGES_BY_LENGTH[len(octet)] for octet in octets]
    if not all(
        int(octet) in valid_range for octet, valid_range in zip(octets, octet_ranges)
    ):
        return None
    return ".".join(
        map(str, _permute_mixed_radix(list(map(int, octets)), octet_ranges, permute))
    )


def _permute_ipv6(text: str, permute: Permutation) -> str | None:
    """Permute an IPv6 address.

    Short or word-like addresses, such as ``::1`` and ``face::add``, are skipped: they identify no one or are source code.
    """
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return None
    is_identifying = len(re.findall("[^:]+", text)) >= 3 and re.search("[1-9]", text)
    return (
        _permute_characters(text, permute, _IPV6_ALPHABETS) if is_identifying else None
    )


def _permute_secret(text: str, permute: Permutation) -> str:
    """Permute a secret in chunks, so that the running time is linear in its length.

    Symbols are preserved as separators, unless the secret has no letters or digits.
    """
    alphabets = _SECRET_ALPHABETS if any(map(str.isalnum, text)) else (_SECRET_SYMBOLS,)
    chunks = (
        text[start : start + _SECRET_CHUNK_SIZE]
        for start in range(0, len(text), _SECRET_CHUNK_SIZE)
    )
    return "".join(_permute_characters(chunk, permute, alphabets) for chunk in chunks)


def _permute_email(text: str, permute: Permutation) -> str:
    address, _, tld = text.rpartition(".")
    return f"{_permute_characters(address, permute)}.{tld}"


def _permute_day(date: datetime.date, permute: Permutation) -> datetime.date:
    """Permute a date, treating days 1-12 of the month and the later days as separate groups.

    As a result, the pseudonym can be parsed both day-first and month-first exactly when the original can.
    """
    n_months = 12 * len(_YEARS)
    day_offset = 12 * (date.day > 12)

    def get_month_start(month_idx: int) -> datetime.date:
        return datetime.date(_YEARS.start + month_idx // 12, month_idx % 12 + 1, 1)

    def count_group_days_before(month_idx: int) -> int:
        return (
            (get_month_start(month_idx) - get_month_start(0)).days - 12 * month_idx
            if day_offset
            else 12 * month_idx
        )

    ordinal = (
        count_group_days_before(12 * (date.year - _YEARS.start) + date.month - 1)
        + date.day
        - 1
        - day_offset
    )
    ordinal = permute(ordinal, count_group_days_before(n_months))
    month_idx = bisect_right(range(n_months), ordinal, key=count_group_days_before) - 1
    return get_month_start(month_idx) + datetime.timedelta(
        day_offset + ordinal - count_group_days_before(month_idx)
    )


def _permute_date_string(
    order: str, text: str, permute: Permutation, months: str = ""
) -> str | None:
    """Permute a formatted date. ``order`` is the field order, such as ``dmy``; ``months`` holds pipe-separated month names, if any."""
    parts = re.split(rf"(\d+(?:er)?|{months or '(?!)'})", text)
    fields = dict(zip(order, parts[1::2]))
    month_names = months.split("|")
    try:
        month = month_names.index(fields["m"]) + 1 if months else int(fields["m"])
        date = datetime.date(
            int(fields["y"]), month, int(fields["d"].removesuffix("er"))
        )
    except ValueError:
        return None
    if date.year not in _YEARS:
        return None
    permuted_date = _permute_day(date, permute)
    formatted_fields = {
        "y": str(permuted_date.year),
        "m": (
            month_names[permuted_date.month - 1]
            if months
            else f"{permuted_date.month:02}"
        ),
        "d": str(permuted_date.day) if months else f"{permuted_date.day:02}",
    }
    parts[1::2] = [formatted_fields[field] for field in order]
    return "".join(parts)


def _build_named_month_format(language: str, order: str, template: str) -> PiiFormat:
    months = _MONTH_NAMES[language]
    pattern = _compile_with_boundaries(template.replace("MONTH", f"(?:{months})"))
    return PiiFormat(
        "date", pattern, partial(_permute_date_string, order, months=months)
    )


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile a pattern so that it cannot match inside a longer word or a decimal number."""
    return re.compile(
        rf"(?<![0-9A-Za-z])(?<!\d\.)({pattern})(?![0-9A-Za-z]|\.\d)", re.ASCII
    )


# When matches overlap, the format listed first takes precedence.
FORMATS = {
    "email": PiiFormat(
        "email",
        re.compile(r"(?<!\w)(\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})"),
        _permute_email,
    ),
    "prefixed_secret": PiiFormat(
        "secret",
        re.compile(rf"\b(?:{_TOKEN_PREFIXES}){{1,2}}({_SECRET_PATTERN})", re.ASCII),
        _permute_secret,
    ),
    "secret": PiiFormat(
        "secret",
        re.compile(
            rf"""(?ai)(?:(?=key){_NOT_SORT_KEY_PATTERN}key|password|secret|token)["']? ?[=:] ?["']?({_SECRET_PATTERN})"""
        ),
        _permute_secret,
    ),
    "ipv6": PiiFormat(
        "ipv6",
        _compile_with_boundaries(
            rf"{_HEX_DIGIT_PATTERN}{{1,4}}(?:::?{_HEX_DIGIT_PATTERN}{{1,4}}){{2,7}}(?:::)?"
        ),
        _permute_ipv6,
    ),
    "mac": PiiFormat(
        "mac",
        _compile_with_boundaries(
            rf"(?=[-:A-Fa-f]{{0,16}}\d)(?:(?:{_HEX_DIGIT_PATTERN}{{2}}:){{5}}|(?:{_HEX_DIGIT_PATTERN}{{2}}-){{5}}){_HEX_DIGIT_PATTERN}{{2}}"
        ),
        partial(_permute_characters, alphabets=_IPV6_ALPHABETS),
    ),
    "iban": PiiFormat(
        "iban",
        _compile_with_boundaries(rf"(?=[A-Z]{{2}}\d)(?:{_IBAN_PATTERN})"),
        _permute_iban,
    ),
    "unlisted_iban": PiiFormat(
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d[A-Z\d]{0,2})?"
        ),
        _permute_iban,
    ),
    "north_american_phone": PiiFormat(
        "phone",
        _compile_with_boundaries(
            r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
        ),
        _permute_phone,
    ),
    "international_phone": PiiFormat(
        "phone",
        _compile_with_boundaries(r"\+[1-9](?:[ -]?\(?\d\)?){6,13}[ -]?\d"),
        _permute_phone,
    ),
    "card": PiiFormat(
        "card",
        _compile_with_boundaries(
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _permute_card,
    ),
    "spaced_phone": PiiFormat(
        "phone", _compile_with_boundaries(r"(?:[2-9]\d\d ){2}\d{4}"), _permute_phone
    ),
    "social_security": PiiFormat(
        "social_security", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _permute_ssn
    ),
    "ipv4": PiiFormat(
        "ipv4", _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _permute_ipv4
    ),
    "year_first_date": PiiFormat(
        "date",
        re.compile(r"(?<![0-9A-Za-z])(\d{4}([-/])\d\d\2\d\d)(?!\d)", re.ASCII),
        partial(_permute_date_string, "ymd"),
    ),
    "month_first_date": PiiFormat(
        "date",
        _compile_with_boundaries(r"\d\d?/\d\d?/\d{4}"),
        partial(_permute_date_string, "mdy"),
    ),
    "day_first_date": PiiFormat(
        "date",
        _compile_with_boundaries(r"\d\d?[./]\d\d?[./]\d{4}"),
        partial(_permute_date_string, "dmy"),
    ),
    "american_date": _build_named_month_format("english", "mdy", r"MONTH \d\d?, \d{4}"),
    "english_date": _build_named_month_format("english", "dmy", r"\d\d? MONTH \d{4}"),
    "german_date": _build_named_month_format("german", "dmy", r"\d\d?\.? MONTH \d{4}"),
    "french_date": _build_named_month_format(
        "french", "dmy", r"(?:\d\d?|1er) MONTH \d{4}"
    ),
    "spanish_date": _build_named_month_format(
        "spanish", "dmy", r"\d\d? (?:de )?MONTH (?:del? )?\d{4}"
    ),
}
# The same formats with day-first dates taking precedence, so 05/01/1950 is parsed as 5 January.
DAY_FIRST_FORMATS = dict(
    sorted(FORMATS.items(), key=lambda item: item[0] == "month_first_date")
)

# Every format requires at least one of these, so lines without a match can be skipped.
PII_PREFILTER_PATTERN = re.compile(f"[0-9@=:]|{_TOKEN_PREFIXES}")
