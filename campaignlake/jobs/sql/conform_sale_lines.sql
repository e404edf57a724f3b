-- Current sales lines on the declared typed schema; unparseable values become NULL.
SELECT
    pt_country, aniocampana, aniocampanaref, codcanalventa, codebelista, codterritorio,
    codtipodocumento, nrodocumento,
    CASE WHEN regexp_full_match(substr(fechaproceso, 1, 8), '[0-9]{8}')
         THEN CAST(try_strptime(substr(fechaproceso, 1, 8), '%Y%m%d') AS TIMESTAMP) END AS fechaproceso,
    codproducto, codtipooferta, codventa, codigopalanca, canalingreso,
    CASE WHEN regexp_full_match(trim(descuento), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim(descuento) AS DECIMAL(15,5)) END AS descuento,
    CASE WHEN regexp_full_match(trim(oportunidadahorro), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim(oportunidadahorro) AS DECIMAL(15,5)) END AS oportunidadahorro,
    CASE WHEN regexp_full_match(trim(realuuvendidas), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trunc(TRY_CAST(trim(realuuvendidas) AS DECIMAL(38,10))) AS INTEGER) END AS realuuvendidas,
    CASE WHEN regexp_full_match(trim(realuuanuladas), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trunc(TRY_CAST(trim(realuuanuladas) AS DECIMAL(38,10))) AS INTEGER) END AS realuuanuladas,
    CASE WHEN regexp_full_match(trim(realuudevueltas), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trunc(TRY_CAST(trim(realuudevueltas) AS DECIMAL(38,10))) AS INTEGER) END AS realuudevueltas,
    CASE WHEN regexp_full_match(trim(realuufaltantes), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trunc(TRY_CAST(trim(realuufaltantes) AS DECIMAL(38,10))) AS INTEGER) END AS realuufaltantes,
    CASE WHEN regexp_full_match(trim(realvtamnneto), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim(realvtamnneto) AS DECIMAL(15,5)) END AS realvtamnneto,
    CASE WHEN regexp_full_match(trim(realvtamnfactura), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim(realvtamnfactura) AS DECIMAL(15,5)) END AS realvtamnfactura,
    CASE WHEN regexp_full_match(trim(realvtamnfaltneto), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim(realvtamnfaltneto) AS DECIMAL(15,5)) END AS realvtamnfaltneto,
    CASE WHEN regexp_full_match(trim(realanulmnneto), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim(realanulmnneto) AS DECIMAL(15,5)) END AS realanulmnneto,
    CASE WHEN regexp_full_match(trim(realdevmnneto), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim(realdevmnneto) AS DECIMAL(15,5)) END AS realdevmnneto
FROM ({{latest_sale_lines}})
