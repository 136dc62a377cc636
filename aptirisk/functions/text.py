"""Scalar column functions over the raw text cells of a sitting.

All of them are built-in Spark expressions, so they run inside the scan stage
with no Python in the task and no shuffle. Given a column name they are built
from Spark SQL text (one call to the JVM per expression); given a ``Column``
they are built with the DataFrame API.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell or token is a number when it reads as a decimal: optional sign, digits,
# optional fraction. Spark's own cast also accepts '1d', '2f', 'inf' and 'nan',
# which the raw export never means as numbers, so every cast is guarded by this.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?$"
# The same pattern as a Spark SQL string literal (backslash escaped).
DECIMAL_SQL = DECIMAL_PATTERN.replace("\\", "\\\\")

# A usable test month: four year digits, a month 1-12 of one or two digits and an
# optional '.0' left by a float export.
MONTH_PATTERN = r"^[0-9]{4}(0?[1-9]|1[0-2])(\.0)?$"
MONTH_SQL = MONTH_PATTERN.replace("\\", "\\\\")


def q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(c) -> Column:
    """True when the text is a decimal number, false for other text, NULL for NULL."""
    return _col(c).rlike(DECIMAL_PATTERN)


def to_number_sql(c: str) -> str:
    return f"CASE WHEN {q(c)} RLIKE '{DECIMAL_SQL}' THEN CAST({q(c)} AS DOUBLE) END"


def to_number(c) -> Column:
    """The cell as a double when it is a decimal number, else NULL."""
    if isinstance(c, str):
        return F.expr(to_number_sql(c))
    return F.when(c.rlike(DECIMAL_PATTERN), c.cast("double"))


def decode_age(c: str) -> Column:
    """Age band text to whole years: leading digits, plus 0 for 'a', else 5 for 'b'.

    '60a' -> 60, '40b' -> 45, '40ab' -> 40; NULL when there are no leading
    digits or neither lower-case letter. Case matters; nothing is trimmed.
    """
    d = f"regexp_extract({q(c)}, '^([0-9]+)', 1)"
    return F.expr(f"CAST(CASE WHEN {d} = '' THEN NULL "
                  f"WHEN contains({q(c)}, 'a') THEN try_cast({d} AS INT) "
                  f"WHEN contains({q(c)}, 'b') THEN try_cast({d} AS INT) + 5 END AS INT)")


def _year_sql(c: str) -> str:
    head = f"substring({q(c)}, 1, 4)"
    return f"CASE WHEN {head} RLIKE '{DECIMAL_SQL}' THEN CAST(CAST({head} AS DOUBLE) AS INT) END"


def _month_sql(c: str) -> str:
    tail = f"substring({q(c)}, 5)"
    return f"CASE WHEN {tail} RLIKE '{DECIMAL_SQL}' THEN CAST(CAST({tail} AS DOUBLE) AS INT) END"


def date_year(c: str) -> Column:
    """First four characters of a YYYYMM text as an integer; NULL when not numeric."""
    return F.expr(_year_sql(c))


def date_month(c: str) -> Column:
    """The characters after the year read as a number and truncated; no range check."""
    return F.expr(_month_sql(c))


def year_digits(c: str) -> Column:
    """First four characters as an integer, only when they are all digits (split year)."""
    head = f"substring({q(c)}, 1, 4)"
    return F.expr(f"CASE WHEN {head} RLIKE '^[0-9]+$' THEN CAST({head} AS INT) END")


def fractional_year_sql(c: str) -> str:
    return (f"CASE WHEN {q(c)} RLIKE '{MONTH_SQL}' THEN {_year_sql(c)} + {_month_sql(c)} / 12.0D "
            f"ELSE 0.0D END")


def fractional_year(c: str) -> Column:
    """``year + month / 12`` for a valid month, else 0 (also for NULL).

    202112 -> 2022.0, 202106 -> 2021.5, 20215 -> 2021.4167, 202213 -> 0.
    """
    return F.expr(fractional_year_sql(c))


def clip_unit(c) -> Column:
    """Clamp into [0, 1]; NULL stays NULL and NaN stays NaN.

    Built from ``when`` because ``least``/``greatest`` skip NULL and Spark
    orders NaN above every number.
    """
    c = _col(c)
    return (F.when(F.isnan(c), c)
            .when(c < 0, F.lit(0.0))
            .when(c > 1, F.lit(1.0))
            .otherwise(c))


MONTH_TEXT = r"^[0-9]{4}(0?[1-9]|1[0-2])(\.0)?$"  # a year and a month, as exports write them


def readable_month(c: str) -> Column:
    """The test month as the number YYYYMM; NULL unless the text is a year and a month."""
    month = F.substring(c, 1, 4).cast("int") * 100 + F.regexp_extract(c, MONTH_TEXT, 1).cast("int")
    return F.when(F.col(c).rlike(MONTH_TEXT), month)
