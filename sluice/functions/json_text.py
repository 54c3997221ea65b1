"""Numbers in JSON text kept as they are written.

Spark's JSON readers turn a number into a value and back, so ``1.50`` becomes ``1.5`` and
``1e3`` becomes ``1000.0``.  Here every number is first made a string that starts with a mark,
which all readers pass on unchanged, and the mark is taken off what they return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "\ufdd0"
"""A code point that Unicode reserves for internal use, so that texts do not hold it."""
NUMBERS = (r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
           r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)")
"""What comes before a number, whole strings included, and the number."""
INTEGER = r"\A-?[0-9]+\z"


def mark_numbers(json: Column) -> Column:
    """JSON text with its numbers as marked strings; text that is not JSON stays malformed."""
    return F.regexp_replace(json, NUMBERS, f'$1"{MARK}$2"')


def unmark_numbers(text: Column) -> Column:
    """A value read from marked JSON, or JSON text made from one, with its numbers as they were written."""
    return F.when(F.contains(text, F.lit(MARK)), F.regexp_replace(text, f'"{MARK}([^"]*+)"|{MARK}', "$1")).otherwise(text)


def marked_number(text: Column) -> Column:
    """The digits of a marked number; NULL for other strings."""
    return F.when(F.startswith(text, F.lit(MARK)), F.substring(text, 2, 1 << 30))
