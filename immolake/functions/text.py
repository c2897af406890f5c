"""Column expressions for the listing text rules.

Every function here maps ``Column -> Column`` and compiles to built-in Spark SQL
expressions, so it runs inside the JVM (no Python UDF) on any number of rows.
The word lists are parameters with the project's values as defaults.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace removed by ``strip``: Unicode white space plus the four information
# separators U+001C..U+001F, which Python's str.strip also treats as space.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+\z"

# A cased letter (upper, lower or title case). Title-casing starts a word after any
# character outside this class, e.g. "m'diq" -> "M'Diq", "ain-sebaa" -> "Ain-Sebaa".
_CASED_RUNS = r"([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)"

# First number: a run of decimal digits, optionally one '.' or ',' and more digits.
_FIRST_NUMBER = r"(\p{Nd}+(?:[.,]\p{Nd}+)?)"

# City aliases: lowercased spelling -> canonical city name.
CITY_ALIASES: dict[str, str] = {
    "casa": "Casablanca",
    "casablanca": "Casablanca",
    "rabat": "Rabat",
    "marrakech": "Marrakech",
    "tanger": "Tanger",
    "tangier": "Tanger",
    "agadir": "Agadir",
    "fes": "Fes",
    "fès": "Fes",
    "oujda": "Oujda",
    "tamaris": "Tamaris",
}

# Cities searched for in free text, in this order (the first hit wins).
KNOWN_CITIES: tuple[str, ...] = (
    "casablanca", "rabat", "marrakech", "tanger", "agadir", "fes", "oujda", "tamaris",
)

# Districts searched for in titles, in this order (the first hit wins).
KNOWN_DISTRICTS: tuple[str, ...] = (
    "almaz", "hivernage", "bourgogne", "maarif", "mers sultan", "hay mohammadi",
    "sidi bernoussi", "roches noires", "val fleuri", "tanja balia", "boustane",
)

LOCATION_PREFIX = "Appartements dans"
UNKNOWN_DISTRICT = "Non renseigne"
UNTITLED = "Annonce sans titre"


@lru_cache(maxsize=1)
def _digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII value, for ``translate``.

    Built from the Unicode database rather than written out: each code point of
    category Nd maps to the digit it stands for.
    """
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if cp >= 0x80 and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


def fold_digits(c: Column) -> Column:
    """Replace every non-ASCII decimal digit by its ASCII digit (``'٨٥'`` -> ``'85'``)."""
    src, dst = _digit_table()
    return F.translate(c, src, dst)


def strip_ws(c: Column) -> Column:
    """Strip Unicode whitespace (tabs, no-break spaces, U+001C..U+001F) at both ends."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


# A private-use character stands in for real spaces while title-casing, so that the
# spaces inserted as word marks can be told apart from them.
_SPACE_STAND_IN = "\ue000"


def title_case(c: Column) -> Column:
    """Python-style title case: a cased letter after any uncased character starts a word.

    Spark's ``initcap`` starts words only after a space, so a space is inserted after
    every uncased character, ``initcap`` is applied, and the inserted spaces are
    removed again (real spaces are kept aside as a private-use character meanwhile).
    Everything stays in built-in, code-generated string functions.
    """
    kept = F.replace(c, F.lit(" "), F.lit(_SPACE_STAND_IN))
    marked = F.regexp_replace(kept, r"([^\p{Lu}\p{Ll}\p{Lt}])", "$1 ")
    capped = F.replace(F.initcap(marked), F.lit(" "), F.lit(""))
    return F.replace(capped, F.lit(_SPACE_STAND_IN), F.lit(" "))


def _py_title(s: str) -> str:
    return s.title()


def parse_number(c: Column) -> Column:
    """First number in the text after removing U+0020 spaces; ',' or '.' is the decimal mark.

    Null when the text is null or holds no digit. Signs and exponents are ignored,
    so ``'-40'`` gives 40 and ``'1.250.000'`` gives 1.25.
    """
    found = F.regexp_extract(F.replace(c, F.lit(" "), F.lit("")), _FIRST_NUMBER, 1)
    text = F.translate(fold_digits(found), ",", ".")
    return F.nullif(text, F.lit("")).try_cast("double")


def parse_integer(c: Column) -> Column:
    """``parse_number`` truncated toward zero; values beyond the int range become null."""
    return parse_number(c).try_cast("int")


def digits_only(c: Column) -> Column:
    """Keep only the decimal digits of the text, folded to ASCII; null if none is left."""
    return F.nullif(fold_digits(F.regexp_replace(c, r"\P{Nd}", "")), F.lit(""))


def card_price_number(c: Column) -> Column:
    """The digits of a price text read as one whole number (``'1 250 000,00'`` -> 125000000)."""
    return digits_only(c).try_cast("bigint")


def _alias_map(aliases: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])


def standardize_city_key(key: Column, aliases: dict[str, str] | None = None) -> Column:
    """Canonical city for an already stripped and lowercased key."""
    aliases = CITY_ALIASES if aliases is None else aliases
    return F.coalesce(F.try_element_at(_alias_map(aliases), key), title_case(key))


def standardize_city(c: Column, aliases: dict[str, str] | None = None) -> Column:
    """Strip, lowercase, map known aliases to a canonical name, otherwise title-case."""
    return standardize_city_key(F.lower(strip_ws(c)), aliases)


def _first_substring(low: Column, words: Sequence[str], names: Sequence[str]) -> Column:
    out = F.lit(None).cast("string")
    for word, name in reversed(list(zip(words, names))):
        out = F.when(low.contains(F.lit(word)), F.lit(name)).otherwise(out)
    return out


def city_from_text(c: Column, cities: Sequence[str] = KNOWN_CITIES,
                   aliases: dict[str, str] | None = None, lowered: bool = False) -> Column:
    """First known city, in list order, found as a substring of the lowercased text.

    Pass ``lowered=True`` when ``c`` is already lowercased (saves one pass).
    """
    aliases = CITY_ALIASES if aliases is None else aliases
    names = [aliases.get(w, _py_title(w)) for w in cities]
    return _first_substring(c if lowered else F.lower(c), cities, names)


def district_from_title(c: Column, districts: Sequence[str] = KNOWN_DISTRICTS,
                        lowered: bool = False) -> Column:
    """First known district, in list order, found in the lowercased title, title-cased."""
    return _first_substring(c if lowered else F.lower(c), districts, [_py_title(d) for d in districts])


# The first two non-empty comma-separated parts of a location (parts are stripped of
# Unicode whitespace); no match means there are fewer than two such parts.
_WSC = r"[\s\x{1c}-\x{1f}]"
TWO_PARTS = (
    rf"(?U)^(?:{_WSC}*,)*{_WSC}*([^,]*[^,\s\x{{1c}}-\x{{1f}}]){_WSC}*,"
    rf"(?:{_WSC}*,)*{_WSC}*([^,]*[^,\s\x{{1c}}-\x{{1f}}])"
)


def split_location(c: Column, prefix: str = LOCATION_PREFIX,
                   unknown_district: str = UNKNOWN_DISTRICT) -> Column:
    """Split ``'Appartements dans <city>, <district>'`` into a struct ``(city, district)``.

    With two or more non-empty comma parts the city is part 1 and the district part 2
    (title-cased); otherwise the whole stripped text is the city and the district is
    unknown. The prefix is removed case-sensitively before the city is standardized.
    """
    stripped = strip_ws(c)
    first = F.regexp_extract(stripped, TWO_PARTS, 1)
    second = F.regexp_extract(stripped, TWO_PARTS, 2)
    two = second != ""
    city_text = F.when(two, first).otherwise(stripped)
    city = standardize_city(F.replace(city_text, F.lit(prefix), F.lit("")))
    district = F.when(two, title_case(second)).otherwise(F.lit(unknown_district))
    return F.when(
        c.isNull(),
        F.struct(F.lit(None).cast("string").alias("city"), F.lit(unknown_district).alias("district")),
    ).otherwise(F.struct(city.alias("city"), district.alias("district")))
