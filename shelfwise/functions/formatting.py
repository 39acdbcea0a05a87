"""Brazilian display text for report tables.

Formatting is the last step of a report, after sorting, so ordering always
works on typed values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_DATE = "—"  # em dash shown for a missing date


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def brl(c: Column | str, cents: bool = True) -> Column:
    """Money as ``R$ 1.299,90`` (or ``R$ 1.300`` without cents).

    The amount is read as a double and rounded half to even; dots group
    thousands, the comma marks decimals and a minus sign follows ``R$ ``.
    A null amount is shown as zero.
    """
    amount = F.coalesce(_col(c).cast("double"), F.lit(0.0))
    us_style = F.format_number(amount, 2 if cents else 0)
    return F.concat(F.lit("R$ "), F.translate(us_style, ",.", ".,"))


def day_first_date(c: Column | str) -> Column:
    """``dd/MM/yyyy`` of a timestamp, or an em dash when it is missing."""
    return F.coalesce(F.date_format(_col(c), "dd/MM/yyyy"), F.lit(MISSING_DATE))
