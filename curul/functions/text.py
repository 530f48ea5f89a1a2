"""Text helpers, including slugs: URL-safe join keys for sources that spell names differently."""

import operator
import string
import unicodedata
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring_index,
    transform,
    translate,
    when,
)

from curul.functions.columns import ColumnLike, as_column

# Two-letter slug replacements, keyed by each ligature's lowercase and uppercase forms.
LIGATURES = {"ßẞ": "ss", "æÆ": "ae", "œŒ": "oe"}
QUOTES = "'\""
COMBINING_MARKS = "".join(map(chr, range(0x300, 0x370)))
ACCENTED_LETTERS = [
    letter
    for letter in map(chr, range(0xC0, 0x180))
    if not unicodedata.is_normalized("NFD", letter)
]

# Use an explicit case-folding map because ``lower`` would also turn symbols such as the Kelvin sign into letters.
_NORMALISATION_MAP = {
    **{letter: letter.lower() for letter in string.ascii_uppercase},
    **{
        letter: unicodedata.normalize("NFD", letter)[0].lower()
        for letter in ACCENTED_LETTERS
    },
    **{upper: lower for lower, upper in LIGATURES},
}


def normalise_text(text: ColumnLike) -> Column:
    """Lowercase Latin text, strip accents and quotes, and expand ligatures."""
    normalised = translate(
        text,
        "".join(_NORMALISATION_MAP) + COMBINING_MARKS + QUOTES,
        "".join(_NORMALISATION_MAP.values()),
    )
    for (lower, _), replacement in LIGATURES.items():
        normalised = replace(normalised, lit(lower), lit(replacement))
    return normalised


def slugify(text: ColumnLike) -> Column:
    """Normalise the text and replace each run of characters outside ``a-z 0-9 - _`` with a hyphen.

    Strips all trailing hyphens but only one leading hyphen; published URLs depend on this. Nulls are preserved.
    """
    # Java 17 matches this character class ten times more slowly when it is written as a union of ranges.
    hyphenated = regexp_replace(normalise_text(text), r"[^\w-]+", "-")
    return regexp_replace(rtrim(hyphenated, lit("-")), "^-", "")


def person_slug(listed_name: ColumnLike) -> Column:
    """Slugify a name in "Surnames, Given names" format, putting given names first. Return ``''`` for null."""
    first_two_parts = substring_index(concat(listed_name, lit(",")), ",", 2)
    return name_slug(
        substring_index(first_two_parts, ",", -1), substring_index(listed_name, ",", 1)
    )


def name_slug(*parts: ColumnLike) -> Column:
    """Slugify a name split across several columns, treating null parts as ``''``."""
    return slugify(concat_ws(" ", *(coalesce(part, lit("")) for part in parts)))


def empty_to_null(text: ColumnLike) -> Column:
    """Replace empty strings with null."""
    return when(as_column(text) != "", as_column(text))


def list_slugs(text: ColumnLike, separator: str = ";") -> Column:
    """Split a delimited string and return the distinct, non-empty slugs of its items."""
    slugs = transform(split(text, separator), lambda item: slugify(item))
    return array_remove(array_distinct(slugs), "")


def contains_any(text: ColumnLike, fragments: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings (case-sensitive). Return false for null."""
    has_match = reduce(
        operator.or_,
        (as_column(text).contains(fragment) for fragment in fragments),
        lit(False),
    )
    return coalesce(has_match, lit(False))
