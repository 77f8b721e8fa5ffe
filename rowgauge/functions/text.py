"""String expressions for trimming, case normalization and pattern matching."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# All 29 whitespace characters. By default, Spark's trim removes only U+0020.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Matches a valid email address.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

_FIRST_VISIBLE, _LAST_VISIBLE = "!", "~"
_CASED_LETTER_PATTERN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    return F.coalesce(_text_if_already_trimmed(text), _trim(text))


def strip_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    trimmed = _trim(text)
    return F.coalesce(_text_if_already_trimmed(text), F.when(trimmed != "", trimmed))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only text. The result is never null."""
    text = _as_column(text)
    starts_with_visible_ascii = (text >= _FIRST_VISIBLE) & (text <= _LAST_VISIBLE)
    return F.coalesce(
        F.when(starts_with_visible_ascii, False), null_to_empty(_trim(text)) == ""
    )


def normalize_key(text: Column | str) -> Column:
    """Normalize a name for matching: trim, lowercase and replace null with an empty string."""
    return null_to_empty(F.lower(strip(text)))


def title_case(text: Column | str) -> Column:
    """Capitalize every run of cased letters: "o'vel b2b-labs" gives "O'Vel B2B-Labs".

    ``initcap`` starts words only after spaces, so a dummy word is put before each run for the call.
    """
    with_placeholders = F.regexp_replace(text, f"{_CASED_LETTER_PATTERN}+", " A $0")
    return F.replace(F.initcap(with_placeholders), F.lit(" A "))


def is_full_match(text: Column, pattern: str) -> Column:
    """Return true if the entire text matches the pattern, allowing one trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\n?\z")


def format_field_label(field: Column | str) -> Column:
    """Format a column name as a report label: "revenue_usd" becomes "Revenue Usd"."""
    return title_case(F.translate(field, "_", " "))


def to_character_mask(text: Column | str) -> Column:
    """Replace ASCII digits with "9", uppercase letters with "A" and lowercase letters with "a"."""
    characters = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return F.translate(text, characters, "9" * 10 + "A" * 26 + "a" * 26)


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams (three consecutive code points)."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def _trim(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def _text_if_already_trimmed(text: Column | str) -> Column:
    """Return the text if both ends are visible ASCII, else null. This common-case check is 4x cheaper than a trim."""
    last_byte = F.call_function(
        "string", F.substring(F.call_function("binary", text), -1, 1)
    )
    is_trimmed = (F.least(text, last_byte) >= _FIRST_VISIBLE) & (
        F.greatest(text, last_byte) <= _LAST_VISIBLE
    )
    return F.when(is_trimmed, _as_column(text))


def _as_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text
