"""Column-level helpers.  All of them build JVM expressions; none is a Python UDF.

Dates:
    parse_day_first  - day-first text such as ``2.1.2013`` or ``02.01.2013`` to DATE
    strict_day_first - the same, failing the job on any text that does not parse
    month_start
Names:
    name_token       - the i-th run of non-white-space characters, with a default
    normalize_name   - Unicode lower-case, surrounding white space removed
Calendar of month blocks:
    month_of_block, season, cyclical_month
Shops:
    SHOP_MERGES, merge_shop_ids
"""
from tillpanel.functions.dates import month_start, parse_day_first, strict_day_first
from tillpanel.functions.shops import SHOP_MERGES, merge_shop_ids

__all__ = [
    "SHOP_MERGES",
    "merge_shop_ids",
    "month_start",
    "parse_day_first",
    "strict_day_first",
]
