"""Date-time text conversion for order and payment documents.

Both conversions print ``yyyy-MM-dd HH:mm:ss.SSS`` and never fail: text that
is not a valid ISO-8601 date-time is returned unchanged.  The printed text is
built from the ``timestamp_ntz`` cast to string, so it does not depend on the
session time zone (``date_format`` would move wall-clock times that fall in
a daylight-saving gap of the session zone).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retail_ops.functions.text import is_blank

LIMA = "America/Lima"

# ISO local date-time: seconds optional, then an optional fraction of 0-9 digits.
_LOCAL = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d{0,9})?)?"
# Zone designator: Z or an offset within -18:00..+18:00.
_OFFSET = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
ZONED_PATTERN = f"^({_LOCAL})({_OFFSET})\\z"
LOCAL_PATTERN = f"^({_LOCAL})\\z"
# Rule used to decide whether a payment date carries a zone at all.
_ENDS_WITH_OFFSET = r"[-+]\d{2}:\d{2}\z"


def _print_millis(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` from a timestamp_ntz, fraction truncated."""
    parts = F.split(ts.cast("string"), r"\.")  # years before 0001 print with a sign, so the length varies
    frac = F.substring(F.coalesce(F.get(parts, F.lit(1)), F.lit("")), 1, 3)
    return F.concat(parts[0], F.lit("."), F.rpad(frac, 3, "0"))


def _parse_local(text: Column) -> Column:
    return text.try_cast("timestamp_ntz")


def to_local_time(raw: Column, zone: str = LIMA) -> Column:
    """Zoned ISO date-time text -> the same instant in ``zone``.

    Null or blank text gives null.  Text without a zone, date-only text,
    impossible dates (2025-02-30) and offsets beyond 18 hours come back
    unchanged.
    """
    local = F.regexp_extract(raw, ZONED_PATTERN, 1)
    offset = F.regexp_extract(raw, ZONED_PATTERN, 2)
    wall = F.when(F.length(local) > 0, _parse_local(local))
    shifted = F.convert_timezone(F.when(offset == "Z", F.lit("+00:00")).otherwise(offset),
                                 F.lit(zone), wall)
    return (F.when(is_blank(raw), F.lit(None).cast("string"))
            .when(wall.isNotNull(), _print_millis(shifted))
            .otherwise(raw))


def reformat_wall_clock(raw: Column) -> Column:
    """Date-time text reprinted with its written wall-clock time.

    Text that looks zoned (has a 'T' and a 'Z', a '+', or ends with an
    offset) must be a valid zoned ISO date-time; other text must be a valid
    local ISO date-time.  The offset is dropped without conversion.  Null or
    blank text gives null; anything that fails to parse comes back unchanged.
    """
    looks_zoned = raw.contains("T") & (raw.contains("Z") | raw.contains("+")
                                       | raw.rlike(_ENDS_WITH_OFFSET))
    zoned_local = F.regexp_extract(raw, ZONED_PATTERN, 1)
    plain_local = F.regexp_extract(raw, LOCAL_PATTERN, 1)
    local = F.when(looks_zoned, zoned_local).otherwise(plain_local)
    wall = F.when(F.length(local) > 0, _parse_local(local))
    return (F.when(is_blank(raw), F.lit(None).cast("string"))
            .when(wall.isNotNull(), _print_millis(wall))
            .otherwise(raw))
