"""Text cleaning and rendering expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters with code point U+0000..U+0020 (space, tab,
# line breaks and other control characters): what a Java-style trim removes.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def trim_control(c: Column) -> Column:
    """Remove leading and trailing characters up to U+0020.

    Spark's ``trim`` removes only spaces; list files also carry tabs and
    carriage returns around their entries.
    """
    return F.regexp_replace(c, _EDGE_CONTROL, "")


def is_blank(c: Column) -> Column:
    """True for null text and text made only of characters up to U+0020."""
    return c.isNull() | (F.length(trim_control(c)) == 0)


def render_cell(c: Column, width: int = 30, keep: int = 27) -> Column:
    """Report cell: null as ``NULL``; text longer than ``width`` code points
    is cut to its first ``keep`` code points followed by ``...``."""
    s = c.cast("string")
    return (F.when(s.isNull(), F.lit("NULL"))
            .when(F.length(s) > width, F.concat(F.substring(s, 1, keep), F.lit("...")))
            .otherwise(s))


def role_column_name(c: Column) -> Column:
    """Matrix column name of a role: every space and '.' becomes '_'."""
    return F.translate(c, " .", "__")


def top_level_folder(name: Column) -> Column:
    """Text before the first '/'; null without a '/'; '' for a leading '/'."""
    return F.when(F.instr(name, "/") > 0, F.substring_index(name, "/", 1))
