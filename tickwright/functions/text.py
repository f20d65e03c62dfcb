"""Text forms of numbers and bytes, computed with built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(x: Column) -> Column:
    """The shortest decimal text that reads back as the same double, in plain notation.

    Spark's double-to-text cast gives the shortest digits with at least one digit after the point
    (``0.0``, ``15.5``, ``43.68333333333333``) but switches to scientific notation below 1e-3 and
    from 1e7 on; those forms are rewritten into plain digits here (``1.0E7`` -> ``10000000.0``).
    """
    s = x.cast("string")
    sign = F.when(F.startswith(s, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(s, "^-", "")
    mantissa = F.substring_index(body, "E", 1)
    digits = F.regexp_replace(mantissa, r"\.", "")
    # number of digits before the decimal point once the exponent is applied
    point = F.substring_index(body, "E", -1).cast("int") + F.lit(1)
    n = F.length(digits)
    int_part = F.when(point <= 0, F.lit("0")).otherwise(F.rpad(digits.substr(F.lit(1), point), point, F.lit("0")))
    frac = F.when(point <= 0, F.concat(F.repeat(F.lit("0"), -point), digits)).otherwise(
        F.when(n > point, digits.substr(point + 1, n)).otherwise(F.lit("")))
    frac = F.regexp_replace(frac, "0+$", "")
    plain = F.concat(sign, int_part, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))
    finite = ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.when(F.contains(s, F.lit("E")) & finite, plain).otherwise(s)


def utf8_text(b: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(b.cast("string"))
