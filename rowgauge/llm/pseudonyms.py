"""Format-preserving pseudonymization of PII with a secret key.

Card numbers still pass their checksum, and dates and addresses remain valid. The mapping is deterministic
and one-to-one across documents, and needs neither a lookup table nor a shuffle. Anyone with the key can
restore the original text.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from datetime import date
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgauge.llm.documents import pack_rows, unpack_rows
from rowgauge.llm.feistel import FeistelCipher

# Characters are replaced within their class: digits, ASCII, Western Latin, Eastern Latin, Greek or Cyrillic letters.
_CHARACTER_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüý",
    "āăąćčďđēėęěğģīįķĺļľłńņňőœŕřśşšţťūůűųźżžșț",
    "άέήίαβγδεζηθικλμνξοπρστυφχψωόύώ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюяёђєіїјљњћўџґ",
)
_ALPHABETS = {
    symbol: alphabet for alphabet in _CHARACTER_CLASSES for symbol in alphabet
}
_HEX_ALPHABETS = _ALPHABETS | {
    symbol: alphabet
    for alphabet in ("abcdef", string.ascii_lowercase[6:])
    for symbol in alphabet
}
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for an SSN.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Country codes by IBAN length (ISO 13616). The length separates an IBAN from a word or number that follows it.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_NUMBERS = {
    name[:3].lower(): number for number, name in enumerate(_MONTHS, start=1)
}
_DATE_PART_PATTERN = re.compile(r"[0-9]+|[A-Za-z]+")

_RESULT_TYPE = (
    "struct<text: string, found: array<struct<kind: string, start: int, end: int>>>"
)
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)

Permutation = Callable[[str, FeistelCipher], str | None]


class _PiiCandidate(NamedTuple):
    """A text span that matches a PII pattern, with the function that validates and permutes it."""

    kind: str
    permute: Permutation
    start: int
    end: int


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize the PII in ``text`` and add a ``pii`` column with each match's ``kind``, ``start`` and ``end``.

    :data:`PII_FORMATS` lists the supported kinds. Candidates that fail validation, such as 31 February or a card
    with a wrong check digit, are left as is and do not mask overlapping valid values. Separators and case are
    preserved, as is length except for month names. Spans are end-exclusive code point offsets into the output text.
    A value maps consistently regardless of spacing, case or date format. Only digits and common Latin, Greek and
    Cyrillic letters are replaced.

    Texts and values are never truncated. Null text stays null, and null or empty text has no matches.
    Rows are processed independently, so ids, duplicates and other columns pass through, except that an existing
    ``pii`` column is overwritten. Empty input returns an empty DataFrame.
    """
    return _rewrite_documents(docs, FeistelCipher(key))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Undo :func:`pseudonymize` with the same key."""
    return _rewrite_documents(docs, FeistelCipher(key, inverse=True))


def rewrite_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with its PII permuted, and the ``(kind, start, end)`` span of each replacement."""
    pieces, spans, cursor, offset = [], [], 0, 0
    for match, pseudonym in sorted(
        _generate_pseudonyms(text, cipher), key=lambda pair: pair[0].start
    ):
        pieces += text[cursor : match.start], pseudonym
        spans.append(
            (match.kind, match.start + offset, match.start + offset + len(pseudonym))
        )
        cursor = match.end
        offset = offset + len(pseudonym) - (match.end - match.start)
    return "".join([*pieces, text[cursor:]]), spans


def _rewrite_documents(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    def rewrite_batch(texts: pa.Array) -> pa.Array:
        results = (
            rewrite_text(text.as_py(), cipher) if text.is_valid else (None, [])
            for text in texts
        )
        return pa.array(
            results, pa.struct([("text", pa.string()), ("found", pa.list_(_SPAN_TYPE))])
        )

    packed_df = pack_rows(
        docs,
        F.arrow_udf(rewrite_batch, _RESULT_TYPE)(F.make_valid_utf8("text")).alias(
            "result"
        ),
    )
    return unpack_rows(packed_df, text=F.col("result.text"), pii=F.col("result.found"))


def _generate_pseudonyms(
    text: str, cipher: FeistelCipher
) -> Iterator[tuple[_PiiCandidate, str]]:
    """Yield each valid PII match with its pseudonym.

    A pseudonym could accidentally make an overlapping rejected candidate valid, which restoring would match instead.
    Such pseudonyms are permuted again (cycle walking). Restoring reverses these steps, from last match to first.
    """
    matches = list(_find_valid_matches(text, cipher))
    replaced_chars = {}

    def is_valid_after_rewrite(candidate: _PiiCandidate) -> bool:
        rewritten = "".join(
            replaced_chars.get(pos, text[pos])
            for pos in range(candidate.start, candidate.end)
        )
        return candidate.permute(rewritten, cipher) is not None

    for match, pseudonym, overlapping in (
        reversed(matches) if cipher.inverse else matches
    ):
        while overlapping:
            replaced_chars.update(zip(range(match.start, match.end), pseudonym))
            if not any(map(is_valid_after_rewrite, overlapping)):
                break
            pseudonym = match.permute(pseudonym, cipher)
        yield match, pseudonym


def _find_valid_matches(
    text: str, cipher: FeistelCipher
) -> Iterator[tuple[_PiiCandidate, str, list[_PiiCandidate]]]:
    """Yield each valid match, its permuted value and the rejected candidates that overlap it, from left to right.

    A prefilter skips lines with no digit or marker that could be part of a PII value, which is most lines.
    """
    end = 0
    while prefilter_match := _PREFILTER_PATTERN.search(text, end):
        start, end, rejected = (
            text.rfind("\n", end, prefilter_match.start()) + 1,
            prefilter_match.end(),
            [],
        )
        while first_match := _ANY_PII_PATTERN.search(text, start, end):
            rejected, start = [
                span for span in rejected if span.end > first_match.start()
            ], first_match.start() + 1
            for kind, regex, permute in _PII_MATCHERS[int(first_match.lastgroup[1:]) :]:
                if match := regex.match(text, first_match.start(), end):
                    candidate = _PiiCandidate(kind, permute, *match.span())
                    if (pseudonym := permute(match[0], cipher)) is not None:
                        yield candidate, pseudonym, rejected
                        start = match.end()
                        break
                    rejected.append(candidate)


def _replace_symbols(value: str, symbols: str) -> str:
    """Replace the letters and digits of ``value`` with ``symbols`` in order, preserving case and separators."""
    replacements = iter(symbols)
    return "".join(
        (
            char
            if char.lower() not in _ALPHABETS
            else next(replacements).upper() if char.isupper() else next(replacements)
        )
        for char in value
    )


def _extract_symbols(value: str) -> str:
    return "".join(symbol for symbol in map(str.lower, value) if symbol in _ALPHABETS)


def _permute_symbols(
    symbols: str,
    cipher: FeistelCipher,
    tweak: str,
    alphabets: dict[str, str] = _ALPHABETS,
) -> str:
    return "".join(
        cipher.symbols(symbols, [alphabets[symbol] for symbol in symbols], tweak)
    )


def _luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _permute_card(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a card number, preserving the two-digit network prefix and recomputing the check digit.

    In 16-digit numbers, each group of four also keeps its contribution to the Luhn checksum. Within a longer sequence
    of groups, the same ones therefore form a valid card number before and after.
    """
    digits = _extract_symbols(value)
    if _luhn_remainder(digits):
        return None
    group_size = 4 if len(digits) == 16 else len(digits)
    groups = [
        digits[start : start + group_size]
        for start in range(0, len(digits), group_size)
    ]
    payload = "".join(group[:-1] for group in groups)
    bodies = map(
        "".join,
        batched(
            payload[:2] + _permute_symbols(payload[2:], cipher, f"card {payload[:2]}"),
            group_size - 1,
        ),
    )
    checks = (
        (body, _luhn_remainder(group) - _luhn_remainder(f"{body}0"))
        for body, group in zip(bodies, groups)
    )
    return _replace_symbols(
        value, "".join(f"{body}{check % 10}" for body, check in checks)
    )


def _permute_iban(value: str, cipher: FeistelCipher) -> str | None:
    """Permute an IBAN, preserving the country code and recomputing the check digits."""
    symbols = _extract_symbols(value)
    country = symbols[:2]

    def build_iban(account: str) -> str:
        remainder = (
            int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
            % 97
        )
        return f"{country}{98 - remainder:02}{account}"

    if symbols != build_iban(symbols[4:]):
        return None
    return _replace_symbols(
        value, build_iban(_permute_symbols(symbols[4:], cipher, f"iban {country}"))
    )


def _permute_ssn(value: str, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if any(part not in valid_values for part, valid_values in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.symbols(parts, _SSN_PARTS, "ssn"))


def _permute_ipv4_address(value: str, cipher: FeistelCipher) -> str | None:
    octets, valid_ranges = zip(
        *((int(part), _OCTETS_BY_LENGTH[len(part)]) for part in value.split("."))
    )
    if any(
        octet not in valid_range for octet, valid_range in zip(octets, valid_ranges)
    ):
        return None
    return ".".join(map(str, cipher.symbols(octets, valid_ranges, "ip")))


def _permute_ipv6_address(value: str, cipher: FeistelCipher) -> str | None:
    """Permute an IPv6 address without expanding zeros, so compressed and full forms get different pseudonyms."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    return _replace_symbols(
        value, _permute_symbols(_extract_symbols(value), cipher, "ipv6", _HEX_ALPHABETS)
    )


def _permute_date(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a date within 1900-2099, or else within its own century, preserving its :func:`_date_format_flags`."""
    fields = _infer_date_field_order(value)
    parts = _DATE_PART_PATTERN.findall(value)
    numbers = (
        int(part) if part.isdigit() else _MONTH_NUMBERS[part[:3].lower()]
        for part in parts
    )
    try:
        parsed_date = date(**dict(zip(fields, numbers)))
    except ValueError:
        return None
    century = parsed_date.year // 100 * 100
    first_year, last_year = (
        (1900, 2099) if century in (1900, 2000) else (max(century, 1), century + 99)
    )
    days = range(
        date(first_year, 1, 1).toordinal(), date(last_year, 12, 31).toordinal() + 1
    )
    candidates = (
        date.fromordinal(days[i])
        for i in cipher.ring(days.index(parsed_date.toordinal()), len(days), "date")
    )
    new_date = next(
        candidate
        for candidate in candidates
        if _date_format_flags(candidate) == _date_format_flags(parsed_date)
    )
    new_parts = (
        _format_date_part(part, getattr(new_date, field))
        for part, field in zip(parts, fields)
    )
    return _DATE_PART_PATTERN.sub("{}", value).format(*new_parts)


def _date_format_flags(day: date) -> tuple[bool, ...]:
    """Return the properties that affect date format detection, which a pseudonym must preserve.

    The flags are whether month and day can be zero-padded, whether the day could be read as a month, and whether the
    month is May, which has no abbreviation. Preserving them lets one pseudonym round-trip exactly in every format.
    """
    return day.month < 10, day.day < 10, day.day <= 12, day.month == 5


def _infer_date_field_order(value: str) -> tuple[str, str, str]:
    """Infer the order of a date's fields. Ambiguous slash-separated dates are read as month first."""
    first_part = _DATE_PART_PATTERN.match(value)[0]
    if first_part.isdigit() and len(first_part) == 4:
        return "year", "month", "day"
    month_first = first_part.isalpha() or ("/" in value and int(first_part) <= 12)
    return ("month", "day", "year") if month_first else ("day", "month", "year")


def _format_date_part(part: str, number: int) -> str:
    if part.isdigit():
        return str(number).zfill(len(part))
    name = _MONTHS[number - 1][: 3 if len(part) == 3 else None]
    return name.upper() if part.isupper() else name.lower() if part.islower() else name


def _permute_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a phone number, preserving +1 or a delimited country code so national formats map consistently."""
    digits = _extract_symbols(value)
    if not 8 <= len(digits) <= 15:
        return None
    country_code = re.match(r"\+(\d{1,3}(?=\D)|\d)|()", value)[1] or ""
    return _replace_symbols(
        value,
        country_code + _permute_symbols(digits[len(country_code) :], cipher, "phone"),
    )


def _permute_email(value: str, cipher: FeistelCipher) -> str:
    """Permute an email address, preserving the top-level domain."""
    address, dot, tld = value.rpartition(".")
    return (
        _replace_symbols(
            address,
            _permute_symbols(_extract_symbols(address), cipher, f"email {tld.lower()}"),
        )
        + dot
        + tld
    )


def _permute_secret(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a secret, preserving its identifying keyword or prefix. Hexadecimal values remain hexadecimal."""
    prefix = re.match(
        f"{_SECRET_KEYWORD_PATTERN}{_ASSIGNMENT_PATTERN}|{_KEY_PREFIX_PATTERN}", value
    )[0]
    secret = value[len(prefix) :]
    if not (symbols := _extract_symbols(secret)):
        return None
    return prefix + _replace_symbols(
        secret, _permute_symbols(symbols, cipher, "secret", _HEX_ALPHABETS)
    )


# Secret keywords (strong ones are unlikely to be ordinary prose) and well-known access key prefixes.
_STRONG_SECRET_KEYWORD_PATTERN = r"(?ai:password|passwd|api[_-]?key)"
_SECRET_KEYWORD_PATTERN = rf"(?:{_STRONG_SECRET_KEYWORD_PATTERN}|(?ai:secret|token))"
_KEY_PREFIX_PATTERN = r"(?:AKIA|gh[pousr]_)"
_ASSIGNMENT_PATTERN = r"""["']? *+[:=] *+"""
_SECRET_PATTERNS = (
    rf"""{_SECRET_KEYWORD_PATTERN}{_ASSIGNMENT_PATTERN}(?:"(?:[^"\\]|\\.)++"|'(?:[^'\\]|\\.)++')(?![^\W_])""",
    rf"""(?:{_STRONG_SECRET_KEYWORD_PATTERN}{_ASSIGNMENT_PATTERN}|{_SECRET_KEYWORD_PATTERN}["']? *+= *+)\S*[^\W_]""",
    # "secret:" may be followed by ordinary prose, so exclude plain words.
    rf"{_SECRET_KEYWORD_PATTERN}{_ASSIGNMENT_PATTERN}(?![^\W\d_]{{1,15}}+[^\w\s]?(?!\S))\S*[^\W_]",
    rf"{_KEY_PREFIX_PATTERN}[A-Za-z0-9_+/-]{{8,}}",
)
_TOKEN_BOUNDARY_TEMPLATE = (
    r"(?<![^\W_])(?<![0-9]\.)(?:{})(?:(?![^\W_]|\.[0-9])|(?=T[0-9][0-9]:))"
)
_MONTH_NAMES_PATTERN = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in _MONTHS)
_MONTH_PATTERN = f"(?:{_MONTH_NAMES_PATTERN}|{_MONTH_NAMES_PATTERN.upper()}|{_MONTH_NAMES_PATTERN.lower()})"
_DATE_PATTERNS = (
    *("{y}-{n}-{n}", "{y}/{n}/{n}", "{n}/{n}/{y}", "{n}-{n}-{y}", r"{n}\.{n}\.{y}"),
    *("{n} {month} {y}", "{n}-{month}-{y}", "{month} {n},? {y}"),
)
_IBAN_PATTERNS = (
    "|".join(
        rf"(?:{'|'.join(codes.split())})(?:[ \xa0-]?[A-Z0-9]){{{length - 2}}}"
        for length, codes in _IBAN_COUNTRIES.items()
    ),
    r"(?-i:[A-Z0-9]{15,34})",
    r"(?-i:[A-Z0-9]{4}(?: [A-Z0-9]{4}){3,7}(?: [0-9]{1,3})?)",
)
# Placeholders: G is a group of four digits and S is a group separator.
_CARD_PATTERNS = (
    r"[0-9]{13,19}",
    # Skip the first of five groups if it is delimited differently or is below 2200, the lowest card network prefix.
    r"(?!(?:(?:[01][0-9]|2[01])[0-9]{2}S|G[ \xa0](?=G-G-G-G))G(?:SG){3}(?![0-9]))G(?:SG){3}",
    r"G(?:SG){3}S[0-9]{1,3}",
    r"G(?:SG){2}S[0-9]{1,3}",
    r"GS[0-9]{6}S[0-9]{4,5}",
)
_PHONE_PATTERNS = (
    r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    r"\+[0-9](?:(?:[ .-]| ?\(|\) ?)?[0-9]){7,14}(?![-/][0-9])",
)
_IPV6_PATTERN = "H{4}(?:(?::H{1,4}){7}|(?::H{1,4}){1,5}:(?::H{1,4}){1,5})".replace(
    "H", "[0-9A-Fa-f]"
)

# Maps each PII kind to its candidate patterns and the function that validates and permutes a match.
PII_FORMATS: dict[str, tuple[list[str], Permutation]] = {
    "email": ([r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+[A-Za-z]{2,}"], _permute_email),
    "secret": ([rf"(?<![^\W_])(?:{'|'.join(_SECRET_PATTERNS)})"], _permute_secret),
    "iban": (
        [
            _TOKEN_BOUNDARY_TEMPLATE.format(
                f"(?ai:(?=[A-Z]{{2}}[0-9]{{2}})(?:{pattern}))"
            )
            for pattern in _IBAN_PATTERNS
        ],
        _permute_iban,
    ),
    "card": (
        [
            _TOKEN_BOUNDARY_TEMPLATE.format(
                pattern.replace("G", "[0-9]{4}").replace("S", r"[ \xa0-]")
            )
            for pattern in _CARD_PATTERNS
        ],
        _permute_card,
    ),
    "ip": (
        [_TOKEN_BOUNDARY_TEMPLATE.format(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}")],
        _permute_ipv4_address,
    ),
    "ipv6": ([_TOKEN_BOUNDARY_TEMPLATE.format(_IPV6_PATTERN)], _permute_ipv6_address),
    "ssn": (
        [_TOKEN_BOUNDARY_TEMPLATE.format(r"[0-9]{3}-[0-9]{2}-[0-9]{4}")],
        _permute_ssn,
    ),
    "date": (
        [
            _TOKEN_BOUNDARY_TEMPLATE.format(
                "|".join(_DATE_PATTERNS).format(
                    y="[0-9]{4}", n="[0-9]{1,2}", month=_MONTH_PATTERN
                )
            )
        ],
        _permute_date,
    ),
    "phone": (
        [_TOKEN_BOUNDARY_TEMPLATE.format("|".join(_PHONE_PATTERNS))],
        _permute_phone,
    ),
}

_PII_MATCHERS = [
    (kind, re.compile(pattern), permute)
    for kind, (patterns, permute) in PII_FORMATS.items()
    for pattern in patterns
]
_ANY_PII_PATTERN = re.compile(
    r"(?<![^\W_])(?:"
    + "|".join(
        f"(?P<_{i}>{regex.pattern})" for i, (_, regex, _) in enumerate(_PII_MATCHERS)
    )
    + ")"
)
_PREFILTER_PATTERN = re.compile(r"(?:[0-9@=:_]|AKIA).*")
