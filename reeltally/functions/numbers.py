"""Numeric parsing and arithmetic. Parsers return null for invalid input instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0
LIKE_THRESHOLD = 4.0

WORD_BITS = 64

# Lookup from the common rating strings, "5.0" down to "0.5", to their values.
_HALF_STAR_RATINGS = {
    f"{half_stars / 2:.1f}": half_stars / 2 for half_stars in range(10, 0, -1)
}

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"


def parse_rating(text: Column) -> Column:
    """Parse a finite decimal number such as ``4``, `` +3.`` or ``45e-1``.

    A plain cast would also accept ``NaN``, ``inf``, ``4f`` and ``0x1p2``. Common rating strings
    are looked up first, so nearly all rows skip the regex match.
    """
    rating_map = F.create_map(
        *[F.lit(part) for entry in _HALF_STAR_RATINGS.items() for part in entry]
    )
    value = text.try_cast("double")
    fallback = F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)
    return F.coalesce(F.try_element_at(rating_map, text), fallback)


def parse_id(text: Column) -> Column:
    """Parse an id of 1 to 18 ASCII digits, which always fits in a 64-bit integer."""
    return _parse_digits(text, 18)


def parse_epoch_seconds(text: Column) -> Column:
    """Parse Unix epoch seconds (1 to 10 ASCII digits) into a timestamp."""
    return F.timestamp_seconds(_parse_digits(text, 10))


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide an integer by a positive divisor with full 64-bit precision."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def bit(position: Column, word_index: int = 0) -> Column:
    """Return the 64-bit word at ``word_index`` of a bitmap with only ``position`` set."""
    bit_offset = (position - word_index * WORD_BITS).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    return F.when(bit_offset.between(0, WORD_BITS - 1), mask).otherwise(0)


def quantize_score(score: Column) -> Column:
    """Scale a score by 1e9 and round it, so floating-point error does not affect rankings."""
    return F.floor(score * 1e9 + 0.5)


def _parse_digits(text: Column, max_digits: int) -> Column:
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("long"))
