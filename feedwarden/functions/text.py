"""String helpers for the two definitions of a missing id.

Quality checks and analyses treat any whitespace-only value as missing. The reporting views only trim plain spaces, so
an id consisting of a tab is missing for the former and present for the latter.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column | str) -> Column:
    """Return true if the string is null, empty or contains only Unicode whitespace."""
    text = F.col(text) if isinstance(text, str) else text
    # Fast path: nearly all ids start with a visible ASCII character, and comparing bytes is much cheaper than a regex.
    return text.isNull() | ~(text.between("!", "~") | text.rlike(r"\P{IsWhite_Space}"))


def is_blank_sql(column: str) -> str:
    """Return a SQL predicate that is true if the column is null, empty or contains only plain spaces."""
    return f"({column} IS NULL OR trim({column}) = '')"


def is_spaces(column: str) -> Column:
    return F.expr(is_blank_sql(column))


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_extract(text, r"(?s)\P{IsWhite_Space}(.*\P{IsWhite_Space})?", 0)


def all_non_blank(*columns: str) -> Column:
    """Return true if every column contains a non-whitespace character."""
    return reduce(operator.and_, (~is_blank(column) for column in columns))
