"""Null- and zero-safe arithmetic on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """Quotient as a double, or 0 when the divisor is 0 or either side is NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_or_null(num: Column, den: Column) -> Column:
    """Quotient as a double, NULL when the divisor is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def sum_when_all(*cols: Column) -> Column:
    """Row-level sum that is NULL unless every addend is non-NULL."""
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out


def contains_any(text: Column, fragments, exact_domain: bool = False) -> Column:
    """True when ``text`` contains any fragment (case-sensitive).

    An empty fragment list admits nothing; a NULL text is never admitted.
    With ``exact_domain`` a fragment such as ``@corp.example`` must end the
    address (case-insensitively), so look-alike domains are refused.
    """
    fragments = list(fragments)
    if not fragments:
        return F.lit(False)
    cond = F.lit(False)
    for frag in fragments:
        if exact_domain:
            cond = cond | F.lower(text).endswith(frag.lower())
        else:
            cond = cond | text.contains(frag)
    return F.coalesce(cond, F.lit(False))
