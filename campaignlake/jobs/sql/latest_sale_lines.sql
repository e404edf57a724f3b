-- Current sales lines: the newest batch stamp per line key, stamps compared as numbers.
SELECT *
FROM sale_line_feed
QUALIFY row_number() OVER (
    PARTITION BY pt_country, aniocampana, codcanalventa, codproducto, codterritorio, codebelista,
                 codtipooferta, codtipodocumento, nrodocumento, codventa, aniocampanaref, fechaproceso
    ORDER BY CAST(pt_year AS BIGINT) DESC, CAST(pt_month AS BIGINT) DESC,
             CAST(pt_day AS BIGINT) DESC, CAST(pt_secs AS BIGINT) DESC,
             codigopalanca NULLS FIRST, canalingreso NULLS FIRST, descuento NULLS FIRST,
             oportunidadahorro NULLS FIRST, realuuvendidas NULLS FIRST, realuuanuladas NULLS FIRST,
             realuudevueltas NULLS FIRST, realuufaltantes NULLS FIRST, realvtamnneto NULLS FIRST,
             realvtamnfactura NULLS FIRST, realvtamnfaltneto NULLS FIRST, realanulmnneto NULLS FIRST,
             realdevmnneto NULLS FIRST
) = 1
