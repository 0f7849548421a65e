"""Column expressions for the declared rules.

All helpers return JVM-side Column expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_failure(rules: Sequence[tuple[str, Column]], ok: str = "ok") -> Column:
    """The code of the first rule whose condition is TRUE, else ``ok``.

    A condition that evaluates to NULL does not reject, matching how a
    guarded ``IF cond THEN RAISE`` behaves; ``filter(~cond)`` would instead
    drop such rows.
    """
    expr = None
    for code, cond in rules:
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return F.lit(ok) if expr is None else expr.otherwise(F.lit(ok))


def chars(col: str | Column) -> Column:
    """Length in Unicode code points."""
    return F.length(F.col(col) if isinstance(col, str) else col)


def over_limit(col: str | Column, limit: int) -> Column:
    """TRUE when the value is too long even after trailing spaces are removed.

    An excess made only of spaces is not a violation: it is cut off on store.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.length(F.rtrim(c)) > F.lit(limit)


def cut_to_limit(col: str | Column, limit: int) -> Column:
    """Cut a value whose excess over ``limit`` is only spaces; keep any other value whole."""
    c = F.col(col) if isinstance(col, str) else col
    cut = (F.length(c) > F.lit(limit)) & (F.length(F.rtrim(c)) <= F.lit(limit))
    return F.when(cut, F.substring(c, 1, limit)).otherwise(c)


def round_cents(col: str | Column, precision: int = 12) -> Column:
    """Round a decimal to cents, halves away from zero."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 2).cast(f"decimal({precision},2)")


def to_cents(col: str | Column) -> Column:
    """Exact integer cents of a decimal with at most two fractional digits."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * F.lit(100)).cast("long")


def from_cents(col: str | Column, precision: int = 12) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def round_to_second(col: str | Column) -> Column:
    """Round a timestamp to the nearest whole second, halves upward."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("second", c + F.expr("INTERVAL 500 MILLISECONDS"))


def utc_day(col: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def is_true(col: str | Column) -> Column:
    """TRUE only for TRUE; NULL and FALSE give FALSE."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(False))
