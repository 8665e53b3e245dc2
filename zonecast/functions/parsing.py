"""Reading typed form fields as numbers, the way the scenario form reads them.

A field's value is its longest leading decimal number after leading white
space: optional sign, ASCII digits with at most one point and at least one
digit, then an optional exponent with at least one digit.  Anything else,
including the words ``Infinity`` and ``NaN``, reads as 0, as do non-finite
results and negative zero.  Everything is a JVM regular expression, so a whole
table of submissions is coerced inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space skipped before a number: tab, line feed, vertical tab, form feed,
# carriage return, every Unicode space separator (which includes the no-break
# space), the line and paragraph separators and the byte-order mark.
WHITE_SPACE = r"[\t\n\x0B\f\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]"

# A decimal number: sign, digits with one optional point, optional exponent.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

LEADING_NUMBER = rf"^{WHITE_SPACE}*({NUMBER})"
BLANK = rf"^{WHITE_SPACE}*$"
CLEAN_NUMBER = rf"^{WHITE_SPACE}*{NUMBER}{WHITE_SPACE}*$"


def leading_number(text: Column) -> Column:
    """The numeric value of the longest leading number of ``text``, or 0.

    Never null: null text, text without a leading number and results that
    are infinite read as 0.0; -0.0 becomes 0.0.
    """
    digits = F.regexp_extract(text, LEADING_NUMBER, 1)
    parsed = F.when(digits != F.lit(""), digits.try_cast("double"))
    finite = parsed.isNotNull() & ~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf")))
    return F.when(finite, parsed + F.lit(0.0)).otherwise(F.lit(0.0))


def field_class(text: Column) -> Column:
    """Validation class of a typed field.

    'null'; 'blank' (empty or only white space); 'no_number' (no leading
    number, which covers Infinity and NaN); 'trailing_text' (a number followed
    by anything but white space, e.g. '12abc', '1e', '1,5'); else 'clean'.
    """
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(text.rlike(BLANK), F.lit("blank"))
        .when(~text.rlike(LEADING_NUMBER), F.lit("no_number"))
        .when(text.rlike(CLEAN_NUMBER), F.lit("clean"))
        .otherwise(F.lit("trailing_text"))
    )
