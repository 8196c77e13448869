"""Sale-date parsing.

Till exports write the day first (``dd.mm.yyyy``) and some lines drop the
leading zeros (``2.1.2013``).  The pattern ``d.M.yyyy`` accepts both and
rejects impossible days such as ``31.02.2013``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_FORMATS = ("d.M.yyyy",)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: Column | str, formats: tuple[str, ...] = DAY_FIRST_FORMATS) -> Column:
    """DATE from day-first text; null where no format matches."""
    c = _col(c)
    parsed = [F.try_to_date(c, fmt) for fmt in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def strict_day_first(c: Column | str, formats: tuple[str, ...] = DAY_FIRST_FORMATS) -> Column:
    """Like ``parse_day_first`` but the running job fails on a bad date.

    The check is evaluated inside the scan, so it costs no extra pass.
    """
    c = _col(c)
    parsed = parse_day_first(c, formats)
    return F.when(parsed.isNull(), F.raise_error(F.concat(F.lit("unparsable sale date: "), F.coalesce(c, F.lit("NULL"))))).otherwise(parsed)


def month_start(d: Column | str) -> Column:
    """First day of the calendar month."""
    return F.trunc(_col(d), "month")
