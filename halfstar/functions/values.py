"""Value rules shared by all jobs: the star scale, strict number parsing, title years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The valid star values: half steps from 0.5 to 5.0.
STAR_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# A base-10 integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_star(rating) -> Column:
    """True for a rating on the half-star scale; null ratings are not."""
    return F.coalesce(_col(rating).isin(STAR_VALUES), F.lit(False))


def parse_decimal(text) -> Column:
    """The text as a double if it is a plain decimal number, else null."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_integer(text) -> Column:
    """The text as a bigint if it is a base-10 integer within range, else null."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def title_year_text(title) -> Column:
    """Characters 5 to 2 from the end of the title; shorter titles give what exists."""
    return F.substring(_col(title), -5, 4)


def movie_year(title) -> Column:
    """Release year read from the title, e.g. 'Toy Story (1995)' -> 1995.0; null if not a number."""
    return parse_decimal(F.trim(title_year_text(title)))
