"""Typed reads of landing text, as Spark column expressions.

Landing feeds carry every value as text. These expressions turn text into the
warehouse types and map anything unparseable to NULL instead of failing the
job, which matters because Spark runs with ANSI mode on and a plain ``cast``
would raise on the first junk value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(15,5)"

# A plain decimal number: optional sign, digits with an optional fraction.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(text: Column | str) -> Column:
    return F.coalesce(F.trim(_col(text)).rlike(_PLAIN_DECIMAL), F.lit(False))


def to_decimal(text: Column | str, dtype: str = MONEY) -> Column:
    """Decimal of plain decimal text ('12.50'); NULL for 'N/A', '', '12,50', overflow."""
    text = F.trim(_col(text))
    return F.when(is_plain_decimal(text), text.try_cast(dtype)).cast(dtype)


def to_units(text: Column | str) -> Column:
    """Integer of decimal text, truncating any fraction ('2.0' gives 2)."""
    text = F.trim(_col(text))
    return F.when(
        is_plain_decimal(text), text.try_cast("decimal(38,10)").try_cast("int")
    ).cast("int")


def to_int(text: Column | str, kind: str = "int") -> Column:
    """Integer of integer text ('03' gives 3); NULL when not an integer of that kind."""
    text = F.trim(_col(text))
    return F.when(
        F.coalesce(text.rlike(_PLAIN_INTEGER), F.lit(False)), text.try_cast(kind)
    ).cast(kind)


def to_day(text: Column | str) -> Column:
    """Midnight of the ``yyyyMMdd`` date in the first 8 characters, as TIMESTAMP_NTZ."""
    head = F.substring(_col(text), 1, 8)
    return F.when(
        F.coalesce(head.rlike(r"^[0-9]{8}$"), F.lit(False)),
        F.try_to_date(head, "yyyyMMdd").cast("timestamp_ntz"),
    ).cast("timestamp_ntz")


def to_event_time(text: Column | str) -> Column:
    """TIMESTAMP_NTZ of ``yyyyMMdd HH:mm:ss`` text; any other shape gives NULL."""
    text = _col(text)
    shaped = F.coalesce(
        text.rlike(r"^[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), F.lit(False)
    )

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    stamp = F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(13, 2), part(16, 2)
    )
    return F.when(shaped, stamp).cast("timestamp_ntz")
