"""Formatting and splitting of identifiers and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TITLE_SEPARATOR = " - "


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_title_code(col) -> Column:
    """Project code: the title text before the first ``' - '`` (whole title if none)."""
    return F.substring_index(_c(col), TITLE_SEPARATOR, 1)


def split_title_name(col) -> Column:
    """Project name: the title text after the first ``' - '``; ``''`` if none."""
    c = _c(col)
    pos = F.instr(c, TITLE_SEPARATOR)
    rest = F.substring(c, pos + F.lit(len(TITLE_SEPARATOR)), F.lit(1 << 30))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(pos > 0, rest).otherwise(F.lit(""))


def padded_number(col) -> Column:
    """At least three digits: 7 -> ``007``, 1000 -> ``1000``; NULL stays NULL."""
    c = _c(col)
    return F.when(c.isNotNull(), F.format_string("%03d", c))


def sheet_id(proj_num, lem_number) -> Column:
    """Sheet id ``PROJ-007``; a NULL number gives ``PROJ-``."""
    return F.concat(_c(proj_num), F.lit("-"), F.coalesce(padded_number(lem_number), F.lit("")))


def invoice_number(prefix: str, as_of, code) -> Column:
    """``prefix-YY-MM-code`` dated by the run (``as_of``), NULL when code is NULL."""
    c = _c(code)
    stamp = F.lit(as_of.strftime("%y-%m"))
    return F.when(c.isNotNull(), F.concat(F.lit(prefix + "-"), stamp, F.lit("-"), c))


def day_label(col) -> Column:
    """Month-day-year label ``MM-dd-yy``."""
    return F.date_format(_c(col), "MM-dd-yy")


def csv_field(col) -> Column:
    """One CSV field: NULL is empty; text with a comma, quote or line break is quoted."""
    c = _c(col).cast("string")
    quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(c.rlike('[,"\r\n]'), quoted).otherwise(c)
