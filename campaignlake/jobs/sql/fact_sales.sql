-- The sales fact: current lines, reference campaign resolved, units valued at the
-- offer price of the catalogue row of the referred campaign.
WITH lines AS (
    SELECT * REPLACE (
        CASE WHEN coalesce(trim(aniocampanaref), '') = '' THEN aniocampana ELSE aniocampanaref END
            AS aniocampanaref)
    FROM ({{conform_sale_lines}})
),
catalog AS (
    SELECT pt_country, aniocampana, codtipooferta, codproducto, codventa,
           CASE WHEN regexp_full_match(trim(preciooferta), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(trim(preciooferta) AS DECIMAL(15,5)) END AS price
    FROM ({{latest_catalog}})
)
SELECT
    l.pt_country, l.pt_country AS codpais, l.aniocampana, l.aniocampanaref, l.codcanalventa,
    l.codebelista, l.codterritorio, l.codtipodocumento, l.nrodocumento AS nrofactura,
    l.fechaproceso, l.codproducto AS codsap, l.codtipooferta, l.codventa,
    l.codigopalanca AS codpalancapersonalizacion, l.canalingreso, l.descuento,
    l.oportunidadahorro AS oportunidadahorromn, l.realuuvendidas, l.realuuanuladas,
    l.realuudevueltas, l.realuufaltantes, l.realvtamnneto, l.realvtamnfactura,
    l.realvtamnfaltneto, l.realanulmnneto, l.realdevmnneto,
    TRY_CAST(l.realuuvendidas * c.price AS DECIMAL(15,5)) AS realvtamncatalogo,
    TRY_CAST(l.realuuanuladas * c.price AS DECIMAL(15,5)) AS realanulmncatalogo,
    TRY_CAST(l.realuudevueltas * c.price AS DECIMAL(15,5)) AS realdevmncatalogo,
    TRY_CAST(l.realuufaltantes * c.price AS DECIMAL(15,5)) AS realvtamnfaltcatalogo
FROM lines l
LEFT JOIN catalog c
  ON c.pt_country = l.pt_country AND c.aniocampana = l.aniocampanaref
 AND c.codtipooferta = l.codtipooferta AND c.codproducto = l.codproducto
 AND c.codventa = l.codventa
