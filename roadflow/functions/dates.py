"""Day-first date parsing for the raw ``QT_INTERVAL_COUNT`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day and month of one or two digits, a four-digit year, nothing else (no blanks).
DAY_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DAY_FIRST_FORMAT = "d/M/yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: Column | str) -> Column:
    """The date named by ``d/M/yyyy`` text, or NULL.

    Padded and unpadded day and month are accepted.  NULL, empty, blank-padded,
    ISO, month-first and impossible dates (``31/11/2024``) give NULL; nothing
    raises, whatever the session's ANSI setting.
    """
    text = _col(c)
    return F.when(text.rlike(DAY_FIRST_SHAPE), F.try_to_date(text, DAY_FIRST_FORMAT))


def feed_folder(c: Column | str) -> Column:
    """The text of a delivered file's path before its last ``/`` (the feed folder)."""
    return F.regexp_extract(_col(c), r"^(.*)/", 1)


def is_weekday(date: Column | str) -> Column:
    """True Monday to Friday, false on weekends and for a NULL date."""
    return F.coalesce(F.weekday(_col(date)) < 5, F.lit(False))


def day_name(date: Column | str) -> Column:
    """Full English day name, such as ``Thursday``."""
    return F.date_format(_col(date), "EEEE")
