"""Column expressions that read sheet text into typed values.

Everything here is a native Spark expression, so parsing runs inside
whole-stage code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Read typed money text such as ``R$ 1.299,90`` as ``decimal(18,6)``.

    Only digits, ``.``, ``,`` and ``-`` are kept. With both separators the
    dots group thousands and the comma is the decimal point. Otherwise every
    comma becomes a dot, and when more than one dot remains they all group
    thousands. Text that is still not a number gives null. One regular
    expression runs per value; the rest replace literal bytes, which is several
    times faster than ``translate``.
    """
    dot, comma, nothing = F.lit("."), F.lit(","), F.lit("")
    kept = F.regexp_replace(_col(c), r"[^0-9.,\-]", "")
    undotted = F.replace(kept, dot, nothing)
    both = (F.length(undotted) < F.length(kept)) & kept.contains(",")
    dotted = F.replace(kept, comma, dot)
    dots = F.length(kept) - F.length(F.replace(dotted, dot, nothing))
    text = (F.when(both, F.replace(undotted, comma, dot))
            .when(dots > 1, F.replace(dotted, dot, nothing))
            .otherwise(dotted))
    return text.try_cast(MONEY)


def quantity(c: Column | str) -> Column:
    """Read a typed quantity such as ``12 un``: keep digits and ``-``, parse a long.

    Text without a valid integer gives null (``3.0`` reads as 30, as typed).
    """
    return F.regexp_replace(_col(c), r"[^0-9\-]", "").try_cast("bigint")


# Date forms shop owners type into the date column, tried in this order.
# The first form that gives a valid calendar date wins; two-digit years are 20yy.
_ISO = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
_SLASH = r"^\d{2}/\d{2}/(\d{2}|\d{4})$"


def sheet_timestamp(c: Column | str, day_first: bool = False) -> Column:
    """Read typed date text as ``timestamp_ntz`` (no time zone is involved).

    Forms, in order: ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd``, ``MM/dd/yyyy``,
    ``dd/MM/yyyy``, ``MM/dd/yy``, ``dd/MM/yy``; ``day_first`` swaps the
    month-first and day-first forms. Invalid dates such as ``31/02/2025``
    fall through to the next form and finally give null. Each form is
    recognised by an anchored pattern; its fields sit at fixed positions.
    """
    t = F.trim(_col(c))
    year = F.when(F.length(t) == 10, F.substring(t, 7, 4)).otherwise(F.concat(F.lit("20"), F.substring(t, 7, 2)))

    def dated(month: int, day: int) -> Column:
        return F.concat_ws("-", year, F.substring(t, month, 2), F.substring(t, day, 2)).try_cast("timestamp_ntz")

    month_first, month_second = dated(1, 4), dated(4, 1)
    slashed = F.coalesce(month_second, month_first) if day_first else F.coalesce(month_first, month_second)
    return F.when(t.rlike(_ISO), t.try_cast("timestamp_ntz")).when(t.rlike(_SLASH), slashed)


def month_key(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp; null stays null."""
    return F.date_format(_col(ts), "yyyy-MM")


def has_text(c: Column | str) -> Column:
    """True when a cell holds something other than blanks."""
    return F.coalesce(F.trim(_col(c)) != "", F.lit(False))


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Floor of the elapsed time from ``start`` to ``end`` in 24-hour days."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("decimal(20,0)")
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
