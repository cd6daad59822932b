"""Name normalization and archive keys built from place names."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    regexp_extract,
    regexp_replace,
    translate,
)

from stationflow.functions.clock import TIME_PATTERN, format_time, parse_time

ARCHIVE_KEY_FORMAT = "weather_raw/weather_%s_%s_%s.json"

# There are no cased or accented letters beyond the first two Unicode planes.
_LAST_CASED_CODE_POINT = 0x1FFFF


def _fold_char(char: str) -> str:
    """Case-fold a character and strip its accents."""
    decomposed = unicodedata.normalize("NFD", char.upper().casefold())
    unaccented = "".join(
        part for part in decomposed if not unicodedata.category(part).startswith("M")
    )
    return unicodedata.normalize("NFC", unaccented)


@cache
def _build_fold_table() -> tuple[str, str]:
    """Build the `translate` arguments for characters that fold to a different single character."""
    chars = map(chr, range(_LAST_CASED_CODE_POINT + 1))
    folded_chars = {
        char: _fold_char(char)
        for char in chars
        if char.upper() != char.lower() or unicodedata.decomposition(char)
    }
    replacements = {
        char: folded
        for char, folded in folded_chars.items()
        if len(folded) == 1 and folded != char
    }
    return "".join(replacements), "".join(replacements.values())


def fold(text: Column | str) -> Column:
    """Normalize text into a case- and accent-insensitive key.

    Strips combining marks in any script, whether precomposed or not. Unlike with Spark's
    accent-insensitive collation, spaces, punctuation and distinct letters such as `ø` remain
    significant. The result is a plain string, so it can be hashed, stored and used as a join key.
    """
    without_marks = regexp_replace(text, r"\p{M}", "")
    return translate(regexp_replace(without_marks, "[ßẞ]", "ss"), *_build_fold_table())


def archive_key(
    city_name: Column | str, country_name: Column | str, timestamp: Column | str
) -> Column:
    """Build the archive object key for a record from its city, country and timestamp."""
    return format_string(
        ARCHIVE_KEY_FORMAT, city_name, country_name, format_time(timestamp)
    )


def archive_key_time(key: Column | str) -> Column:
    """Extract an archive key's trailing timestamp, or null. Place names may contain underscores."""
    return parse_time(regexp_extract(key, rf"_({TIME_PATTERN})\.json\z", 1))
