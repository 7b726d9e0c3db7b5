"""Column expressions that clean raw survey values.

All functions return ``Column`` expressions built from ``pyspark.sql.functions`` so they
stay inside whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Town-size codes of a count site and the label the dashboard shows for each.
# The second label keeps the survey's own spelling "5,0001".
POPULATION_LABELS = {
    1: "a. <5,000",
    2: "b. 5,0001 - 25,000",
    3: "c. 25,000 - 100,000",
    4: "d. >100,000",
}

# Exact texts of the counted-area code of a count site and their labels.
SITE_SIZE_LABELS = {
    "0.01": "a. <1 sq. m",
    "1.01": "b. 1 - 100 sq. m",
    "100.01": "c. 100 - 375 sq. m",
    "375.01": "d. >375 sq. m",
}

# Texts read as true and as false by the lenient boolean reading (compared lower-cased).
TRUE_TEXTS = ("1", "t", "true", "y", "yes")
FALSE_TEXTS = ("0", "f", "false", "n", "no")


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Read text as a whole number the forgiving way.

    Surrounding spaces are ignored, decimals and exponents are allowed, the value is
    rounded half away from zero, and anything unreadable or outside the ``int`` range
    becomes NULL.  Parsing goes through a wide decimal so ``2.5`` rounds exactly.
    """
    as_decimal = F.trim(_as_column(c).cast("string")).try_cast("decimal(38,18)")
    return F.round(as_decimal, 0).try_cast("int")


def lenient_bool(c: Column | str) -> Column:
    """Read a flag as true, false or NULL.

    True for 1, t, true, y, yes and false for 0, f, false, n, no in any case.  Padded
    text, other numbers and junk give NULL.
    """
    text = F.lower(_as_column(c).cast("string"))
    return (
        F.when(text.isin(*TRUE_TEXTS), F.lit(True))
        .when(text.isin(*FALSE_TEXTS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def is_truthy(c: Column | str) -> Column:
    """True exactly when the flag reads as true; NULL and false both give false."""
    return F.coalesce(lenient_bool(c), F.lit(False))


def country_of(code: Column | str) -> Column:
    """Country part of a subdivision code: its first two characters."""
    return F.left(_as_column(code), F.lit(2))


def region_of(code: Column | str) -> Column:
    """Region part of a subdivision code: its last two characters (not a split)."""
    return F.right(_as_column(code), F.lit(2))


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Calendar date from parts; NULL when any part is NULL."""
    return F.make_date(
        _as_column(year).cast("int"), _as_column(month).cast("int"), _as_column(day).cast("int")
    )


def label_numeric_code(c: Column | str, mapping: dict[int, str] | None = None) -> Column:
    """Label a code that must equal one of the mapping's numbers.

    ``1.0`` and ``4.000`` match while ``1.4``, ``1.0004`` and ``5001`` do not.  Anything else
    gives NULL.
    """
    mapping = POPULATION_LABELS if mapping is None else mapping
    value = _as_column(c).cast("string").try_cast("decimal(38,18)")
    out = None
    for code, label in mapping.items():
        cond = value == F.lit(code)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(None).cast("string"))


def label_text_code(c: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Label a code by exact text match (``1.010`` is not ``1.01``); else NULL."""
    mapping = SITE_SIZE_LABELS if mapping is None else mapping
    text = _as_column(c).cast("string")
    out = None
    for code, label in mapping.items():
        cond = text == F.lit(code)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(None).cast("string"))


def season_of(d: Column | str) -> Column:
    """Survey season of a date: November and December belong to the next year's season."""
    d = _as_column(d)
    return (F.year(d) + F.when(F.month(d) >= 11, F.lit(1)).otherwise(F.lit(0))).cast("int")
