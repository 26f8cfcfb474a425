"""Quarter-hour slot expressions: clamps, labels, reading arrays and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow import schema as S


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp(c: Column | str) -> Column:
    """Negative readings (controller error codes) become 0; NULL stays NULL.

    ``greatest(c, 0)`` would turn NULL into 0, so a ``when`` is used.
    """
    v = _col(c)
    return F.when(v < 0, F.lit(0)).otherwise(v)


# Slot start labels, built from the slot rule: slot n starts at n div 4 hours, n mod 4 quarters.
SLOT_LABELS = [f"{n // 4:02d}:{n % 4 * S.SLOT_MINUTES:02d}" for n in range(S.SLOTS)]


def time_label(slot: Column | str) -> Column:
    """Slot start as zero-padded ``HH:mm``: slot 69 gives ``17:15``.

    A lookup in a constant array of the 96 labels (NULL outside 0..95), which is
    much cheaper per row than formatting text.
    """
    labels = F.array(*[F.lit(label) for label in SLOT_LABELS])
    return F.try_element_at(labels, _col(slot).cast("int") + 1)


def slot_of_label(label: Column | str) -> Column:
    """Inverse of :func:`time_label`: ``17:15`` gives 69."""
    lab = _col(label)
    return (
        F.substring(lab, 1, 2).cast("int") * 4 + F.floor(F.substring(lab, 4, 2).cast("int") / 15)
    ).cast("int")


def clock_hour_of_label(label: Column | str) -> Column:
    """The clock hour (0..23) in the first two characters of a slot label."""
    return F.substring(_col(label), 1, 2).cast("int")


def readings_array(prefix: str = "") -> Column:
    """The 96 wide reading columns as one ``array<int>`` in slot order, NULLs kept."""
    return F.array(*[F.col(f"{prefix}{c}").cast("int") for c in S.READING_COLUMNS])


def clamped_elements(readings: Column | str, n: int = S.SLOTS) -> list[Column]:
    """The first ``n`` elements of a reading array, each clamped (negatives to 0).

    Indexing before clamping keeps the work in generated code: over an array
    built from the wide columns, ``array(V00, ..)[i]`` folds back to ``Vi``.
    """
    arr = _col(readings)
    return [clamp(arr[i]) for i in range(n)]


def total_of(values: list[Column]) -> Column:
    """Sum of the non-NULL values as a long, NULL when every value is NULL."""
    total = None
    all_null = None
    for v in values:
        term = F.coalesce(v.cast("bigint"), F.lit(0).cast("bigint"))
        total = term if total is None else total + term
        all_null = v.isNull() if all_null is None else all_null & v.isNull()
    return F.when(all_null, F.lit(None).cast("bigint")).otherwise(total)


def array_total(values: Column | str) -> Column:
    """Sum of the non-NULL elements as a long, NULL when every element is NULL."""
    return F.aggregate(
        _col(values),
        F.lit(None).cast("bigint"),
        lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast("bigint")) + x),
    )


def count_where(values: Column | str, predicate) -> Column:
    """Number of array elements for which ``predicate`` holds, as a long."""
    return F.size(F.filter(_col(values), predicate)).cast("bigint")


def fact_id(site: Column | str, date: Column | str, detector: Column | str, slot: Column | str) -> Column:
    """Lowercase hex SHA-256 of ``site-yyyy-MM-dd-detector-slot``.

    Repeated raw lines share an id; NULL parts are skipped with their separator.
    """
    return F.sha2(
        F.concat_ws(
            "-",
            _col(site).cast("string"),
            F.date_format(_col(date), "yyyy-MM-dd"),
            _col(detector).cast("string"),
            _col(slot).cast("string"),
        ),
        256,
    )


def detector_id(site: Column | str, detector: Column | str) -> Column:
    """Stable 64-bit detector id: ``site * 2**32 + detector``."""
    return _col(site).cast("bigint") * F.lit(4294967296) + _col(detector).cast("bigint")


def congestion_level(volume: Column | str, bands=S.CONGESTION_BANDS) -> Column:
    """Band label of a quarter-hour volume; strict bounds, NULL is ``Normal``."""
    v = _col(volume)
    expr = None
    for label, bound in bands:
        expr = F.when(v > bound, F.lit(label)) if expr is None else expr.when(v > bound, F.lit(label))
    return expr.otherwise(F.lit(S.NORMAL_LEVEL))


def congestion_flag(volume: Column | str, bands=S.CONGESTION_BANDS) -> Column:
    """True when the volume is above the lowest band's bound; false for NULL."""
    lowest = min(bound for _, bound in bands)
    return F.coalesce(_col(volume) > lowest, F.lit(False))
