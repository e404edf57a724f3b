"""Campaign calendar arithmetic as Spark column expressions.

A campaign label is ``YYYYCC``: a four-digit year and a two-digit campaign number
from 01 to ``periods`` (18 by default). Every label maps to an integer ordinal
``year * periods + number - 1`` so that shifting and distances are plain integer
arithmetic, evaluated JVM-side inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS_PER_YEAR = 18

_LABEL_PATTERN = r"^[0-9]{6}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_campaign_label(label: Column | str, periods: int = PERIODS_PER_YEAR) -> Column:
    """True for six digits whose last two form a number from 1 to ``periods``."""
    label = _col(label)
    number = F.substring(label, 5, 2).try_cast("int")
    return (
        F.coalesce(label.rlike(_LABEL_PATTERN), F.lit(False))
        & number.between(1, periods)
    )


def campaign_ordinal(label: Column | str, periods: int = PERIODS_PER_YEAR) -> Column:
    """Ordinal of a campaign label; NULL when the label is not a valid campaign."""
    label = _col(label)
    year = F.substring(label, 1, 4).try_cast("int")
    number = F.substring(label, 5, 2).try_cast("int")
    return F.when(
        is_campaign_label(label, periods), year * periods + number - 1
    ).cast("int")


def ordinal_label(ordinal: Column | str, periods: int = PERIODS_PER_YEAR) -> Column:
    """Campaign label of an ordinal: four-digit year and two-digit number."""
    ordinal = _col(ordinal)
    year = F.floor(ordinal / periods).cast("int")
    number = (F.pmod(ordinal, F.lit(periods)) + 1).cast("int")
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"), F.lpad(number.cast("string"), 2, "0")
    )


def campaign_shift(
    label: Column | str, n: int | Column, periods: int = PERIODS_PER_YEAR
) -> Column:
    """The label ``n`` campaigns after (negative: before) ``label``."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return ordinal_label(campaign_ordinal(label, periods) + n_col, periods)


def campaign_diff(
    a: Column | str, b: Column | str, periods: int = PERIODS_PER_YEAR
) -> Column:
    """ordinal(a) - ordinal(b): campaigns from ``b`` to ``a``."""
    return (campaign_ordinal(a, periods) - campaign_ordinal(b, periods)).cast("int")


def shift_label(label: str, n: int, periods: int = PERIODS_PER_YEAR) -> str:
    """Driver-side twin of :func:`campaign_shift` for run parameters."""
    ordinal = int(label[:4]) * periods + int(label[4:6]) - 1 + n
    return f"{ordinal // periods:04d}{ordinal % periods + 1:02d}"


def label_ordinal(label: str, periods: int = PERIODS_PER_YEAR) -> int:
    """Driver-side twin of :func:`campaign_ordinal` for run parameters."""
    return int(label[:4]) * periods + int(label[4:6]) - 1
