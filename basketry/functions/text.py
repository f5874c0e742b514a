"""Field parsers for the text formats. A field that does not exactly match its format parses to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.functions.sets import canonical_set

# Field patterns, as Java regular expressions. Eighteen digits always fit in a BIGINT. The formats do not
# support escaping, so names cannot contain delimiters or leading or trailing whitespace.
ID_PATTERN = "[0-9]{1,18}"
NAME_PATTERN = r"[^,\[\]\s](?:[^,\[\]\t\r\n]*[^,\[\]\s])?"
DECIMAL_PATTERN = r"[0-9]+\.[0-9]+(?:E-?[0-9]+)?"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
VALID_RATINGS = ("1", "2", "3", "4", "5")
PADDING_CHARS = " \t\r"

ITEM_PATTERNS = {"bigint": ID_PATTERN, "string": NAME_PATTERN}


def strip(text: Column | str) -> Column:
    """Remove spaces, tabs and carriage returns from both ends."""
    return F.btrim(text, F.lit(PADDING_CHARS))


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``. Avoids ``$``, which would accept a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_id(field: Column) -> Column:
    """Parse an ID as a BIGINT, so ``07`` becomes 7."""
    return F.when(matches_pattern(field, ID_PATTERN), field.try_cast("bigint"))


def parse_rating(field: Column) -> Column:
    """Parse an integer rating from 1 to 5."""
    return F.when(field.isin(*VALID_RATINGS), field.try_cast("int"))


def parse_date(field: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(matches_pattern(field, DATE_PATTERN), field.try_cast("date"))


def build_list_pattern(item_type: str, separator: str = ",") -> str:
    """Build a regex for one or more items. The possessive quantifier prevents a stack overflow on long lists."""
    item_pattern = ITEM_PATTERNS[item_type]
    return f"{item_pattern}(?:{separator}{item_pattern})*+"


def parse_itemset(field: Column, item_type: str, separator: str = ",") -> Column:
    """Parse an already validated, delimited list into a canonical set."""
    return canonical_set(F.split(field, separator).try_cast(f"array<{item_type}>"))
