"""Declared typed schemas and the projection of text rows onto them.

Warehouse tables have fixed, all-nullable schemas. ``conform`` checks that every
declared column can be produced, then emits them in declared order with the
declared types; values that do not parse become NULL instead of failing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from campaignlake.functions import parse


@dataclass(frozen=True)
class Field:
    """A declared output column: its name, type and the input column it reads."""

    name: str
    kind: str = "text"  # text | money | units | int | day | event_time
    source: str | None = None

    @property
    def input(self) -> str:
        return self.source or self.name


_READERS: dict[str, Callable[[Column], Column]] = {
    "text": lambda c: c.cast("string"),
    "money": parse.to_decimal,
    "units": parse.to_units,
    "int": parse.to_int,
    "long": lambda c: parse.to_int(c, "long"),
    "day": parse.to_day,
    "event_time": parse.to_event_time,
}


def conform(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Project ``rows`` onto ``fields``; fail naming every missing input column."""
    missing = sorted({f.input for f in fields if f.input not in rows.columns})
    if missing:
        raise ValueError(f"missing declared columns: {', '.join(missing)}")
    return rows.select([_READERS[f.kind](F.col(f.input)).alias(f.name) for f in fields])


def cast_failures(rows: DataFrame, fields: Sequence[Field]) -> Column:
    """1 when some non-NULL text of a typed column became NULL, else 0 (per row)."""
    typed = [f for f in fields if f.kind != "text"]
    if not typed:
        return F.lit(0)
    failed = [
        F.col(f.input).isNotNull() & _READERS[f.kind](F.col(f.input)).isNull()
        for f in typed
    ]
    any_failed = failed[0]
    for term in failed[1:]:
        any_failed = any_failed | term
    return F.when(any_failed, 1).otherwise(0)


def conform_observed(rows: DataFrame, fields: Sequence[Field], metrics: str | Observation) -> DataFrame:
    """:func:`conform`, with the rows that lose a value to a failed cast counted while they are read.

    The count is the metric ``cast_failures`` of the observation ``metrics``; it takes no pass of its own.
    """
    return conform(rows.observe(metrics, F.coalesce(F.sum(cast_failures(rows, fields)), F.lit(0)).alias("cast_failures")), fields)


def count_cast_failures(rows: DataFrame, fields: Sequence[Field]) -> int:
    """Rows of ``rows`` with at least one value lost to a failed cast."""
    return rows.select(F.sum(cast_failures(rows, fields)).alias("n")).first()["n"] or 0


SALE_LINE_FIELDS: tuple[Field, ...] = (
    Field("pt_country"),
    Field("aniocampana"),
    Field("aniocampanaref"),
    Field("codcanalventa"),
    Field("codebelista"),
    Field("codterritorio"),
    Field("codtipodocumento"),
    Field("nrodocumento"),
    Field("fechaproceso", "day"),
    Field("codproducto"),
    Field("codtipooferta"),
    Field("codventa"),
    Field("codigopalanca"),
    Field("canalingreso"),
    Field("descuento", "money"),
    Field("oportunidadahorro", "money"),
    Field("realuuvendidas", "units"),
    Field("realuuanuladas", "units"),
    Field("realuudevueltas", "units"),
    Field("realuufaltantes", "units"),
    Field("realvtamnneto", "money"),
    Field("realvtamnfactura", "money"),
    Field("realvtamnfaltneto", "money"),
    Field("realanulmnneto", "money"),
    Field("realdevmnneto", "money"),
)

CATALOG_FIELDS: tuple[Field, ...] = (
    Field("pt_country"),
    Field("codpais", source="pt_country"),
    Field("aniocampana"),
    Field("codcanalventa"),
    Field("codtipooferta"),
    Field("codsap", source="codproducto"),
    Field("codventa"),
    Field("codcatalogo"),
    Field("vehiculoventa"),
    Field("preciooferta", "money"),
    Field("precionormalmn", "money"),
    Field("nropagina", "int"),
    Field("desexposicion"),
)

INVOICE_FIELDS: tuple[Field, ...] = (
    Field("pt_country"),
    Field("codpais", source="pt_country"),
    Field("aniocampana"),
    Field("nrofactura", source="nrodocumento"),
    Field("codebelista"),
    Field("codterritorio"),
    Field("codacceso"),
    Field("codcanalventa"),
    Field("codtipodocumento"),
    Field("canalingreso"),
    Field("flagordenanulado", "int"),
    Field("flagprol", "int"),
    Field("realvtamnfactura", "money"),
    Field("saldobanco", "money"),
    Field("fechaemisionfactura", "day", source="fechaemisiondocumento"),
)

PORTAL_LOGIN_FIELDS: tuple[Field, ...] = (
    Field("pt_country"),
    Field("codpais", source="pt_country"),
    Field("aniocampana"),
    Field("aniocampanaweb", source="aniocampana"),
    Field("codebelista"),
    Field("iporigen"),
    Field("fechahora", "event_time"),
    Field("correovalidado", "int"),
)

STATUS_CODE_FIELDS: tuple[Field, ...] = (
    Field("pt_country"),
    Field("codpais"),
    Field("codstatus", "int"),
    Field("desstatus"),
    Field("codstatuscorp", "int"),
    Field("desstatuscorp"),
    Field("codstatus_sicc", "int"),
    Field("desstatus_sicc"),
)

PRODUCT_FIELDS: tuple[Field, ...] = tuple(
    Field(c)
    for c in (
        "codsap", "cuc", "descripcuc", "desproducto", "codmarca", "desmarca", "codclase",
        "codcategoria", "descategoria", "codtipo", "destipo", "desobservaciones",
    )
)

OFFER_TYPE_FIELDS: tuple[Field, ...] = (
    Field("pt_country"),
    Field("codpais", source="pt_country"),
    Field("codcanalventa"),
    Field("codtipooferta"),
    Field("destipooferta"),
    Field("abrtipooferta"),
    Field("codtipoprofit"),
    Field("destipoprofit"),
    Field("codsubgrupoto1"),
    Field("dessubgrupoto1"),
)

GEOGRAPHY_FIELDS: tuple[Field, ...] = (
    Field("pt_country"),
    Field("codpais", source="pt_country"),
    Field("aniocampana"),
    Field("codterritorio"),
    Field("codregion"),
    Field("codzona"),
    Field("codseccion"),
    Field("desregion"),
    Field("deszona"),
    Field("desciudad"),
    Field("codlider"),
)
