"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
HASH_SPAN = float(1 << HASH_BITS)


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 60-bit non-negative hash of ``seed`` and ``cols``.

    Built from the first 15 hex digits of md5 over ``seed:c1:c2...`` with
    nulls written as empty text, so the value depends only on the row's
    values (not on partitioning or row order) and can be recomputed by any
    SQL engine with md5.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(c).cast("string") if isinstance(c, str)
                                             else c.cast("string"), F.lit("")) for c in cols]
    hexed = F.substring(F.md5(F.concat_ws(":", *parts)), 1, 15)
    return F.conv(hexed, 16, 10).cast("bigint")


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """A value in [0, 1) derived from :func:`seeded_hash`."""
    return seeded_hash(seed, *cols) / F.lit(HASH_SPAN)


def strict_int(text: Column) -> Column:
    """Integer value of text that is exactly an optionally signed digit run, else null."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("int"))


def location_part(location: Column, i: int) -> Column:
    """Part ``i`` (0, 1 or 2) of a location split at its first two commas.

    Parts are not trimmed; a missing part is null and further commas stay in
    the last part.
    """
    return F.get(F.split(location, ",", 3), i)


def trunc_round9(x: Column) -> Column:
    """Round to 9 decimals, then truncate toward zero to a long."""
    return F.round(x, 9).cast("bigint")


def isbn10_valid(isbn: Column) -> Column:
    """True when ``isbn`` is nine digits and a matching ISBN-10 check character.

    The check character is 0-9 or upper-case X (value 10); the weighted sum
    of the ten values with weights 10..1 must be divisible by 11.
    """
    shape = isbn.rlike(r"\A[0-9]{9}[0-9X]\z")
    digits = [F.substring(isbn, i + 1, 1) for i in range(10)]
    values = [d.try_cast("int") for d in digits[:9]]
    check = F.when(digits[9] == "X", F.lit(10)).otherwise(digits[9].try_cast("int"))
    total = sum(((10 - i) * v for i, v in enumerate(values)), F.lit(0)) + check
    return F.coalesce(shape & (F.pmod(total, F.lit(11)) == 0), F.lit(False))


def isbn10_check(digits: Column) -> Column:
    """The check character that makes nine digits a valid ISBN-10."""
    total = sum(((10 - i) * F.substring(digits, i + 1, 1).try_cast("int") for i in range(9)), F.lit(0))
    check = F.pmod(-total, F.lit(11))
    return F.when(check == 10, F.lit("X")).otherwise(check.cast("string"))


def numeric_key(text: Column) -> Column:
    """Drop ASCII letters and read the rest as a long; null when nothing numeric is left."""
    stripped = F.regexp_replace(text, "[A-Za-z]", "")
    return F.when(stripped.rlike(r"\A[0-9]+\z"), stripped.try_cast("bigint"))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two numeric arrays of equal length, in double."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, v: acc + v)
