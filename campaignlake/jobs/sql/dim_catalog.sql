-- The typed campaign catalogue.
SELECT pt_country, pt_country AS codpais, aniocampana, codcanalventa, codtipooferta,
       codproducto AS codsap, codventa, codcatalogo, vehiculoventa,
       CASE WHEN regexp_full_match(trim(preciooferta), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(preciooferta) AS DECIMAL(15,5)) END AS preciooferta,
       CASE WHEN regexp_full_match(trim(precionormalmn), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(precionormalmn) AS DECIMAL(15,5)) END AS precionormalmn,
       CASE WHEN regexp_full_match(trim(nropagina), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(nropagina) AS INTEGER) END AS nropagina,
       desexposicion
FROM ({{latest_catalog}})
