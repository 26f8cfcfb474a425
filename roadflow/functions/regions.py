"""Region spellings: reported text to the canonical region key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def region_key(c: Column | str) -> Column:
    """Reported region with outer blanks removed, upper-cased; NULL stays NULL."""
    text = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(text))


def lane_key(c: Column | str) -> Column:
    """Lane type trimmed, inner blank runs collapsed to one space, lower-cased."""
    text = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(F.trim(text), r"\s+", " "))
