"""String length limits and integer parsing, as defined by the registry's tables."""

from pyspark.sql import Column
from pyspark.sql.functions import left, length, lit, rtrim, substring, when

BUILDING_PREFIX_LENGTH = 6


def too_long(text: Column, max_length: Column | int) -> Column:
    """Check whether a string exceeds `max_length` code points, ignoring trailing spaces; null for null input."""
    return length(rtrim(text)) > max_length


def trim_excess_padding(text: Column, max_length: Column | int) -> Column:
    """Truncate a string to `max_length`, assuming that only trailing spaces exceed it."""
    return left(text, lit(max_length))


def parse_int(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 32-bit integer; null if invalid or out of range."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("int"))


def building_key(num: str = "num") -> Column:
    """Return the prefix of a house number that identifies its building."""
    return substring(num, 1, BUILDING_PREFIX_LENGTH)
