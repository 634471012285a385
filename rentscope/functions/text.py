"""Text cleaning, lenient number reading and local times."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: digits, optionally one '.' followed by digits.
PLAIN_NUMBER = r"[0-9]+(?:\.[0-9]+)?"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space at both ends (Python ``str.strip`` semantics)."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def lenient_number(c) -> Column:
    """Read text as a number when it is a plain decimal, optionally padded with
    white space; anything else, including null, reads as 0.0."""
    text = col_(c).cast("string")
    digits = F.regexp_extract(text, r"(?U)^\s*(" + PLAIN_NUMBER + r")\s*$", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("double")), F.lit(0.0))


def zero_if_missing(c) -> Column:
    """A numeric column with null and NaN replaced by 0.0."""
    v = col_(c).cast("double")
    return F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0))


def parse_local_ts(c) -> Column:
    """Parse local time text in one of three shapes into ``timestamp_ntz``:
    ``YYYY-MM-DDTHH:MM:SS.ffffff``, ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DD``
    (midnight).  Anything else gives null.  The cast is time-zone free."""
    t = col_(c)
    shape = (
        t.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}$")
        | t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
        | t.rlike(r"^\d{4}-\d{2}-\d{2}$")
    )
    return F.when(shape, t.try_cast("timestamp_ntz"))


def local_time(at: dt.datetime) -> Column:
    """A local time as a ``timestamp_ntz`` literal.  Going through text keeps the
    time zones of the session and of Python out of it."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
