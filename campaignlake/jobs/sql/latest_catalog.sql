-- Current catalogue rows: the newest batch stamp per catalogue key.
SELECT *
FROM catalog_feed
QUALIFY row_number() OVER (
    PARTITION BY pt_country, codcanalventa, aniocampana, codproducto, codtipooferta, codventa
    ORDER BY CAST(pt_year AS BIGINT) DESC, CAST(pt_month AS BIGINT) DESC,
             CAST(pt_day AS BIGINT) DESC, CAST(pt_secs AS BIGINT) DESC,
             codcatalogo NULLS FIRST, vehiculoventa NULLS FIRST, preciooferta NULLS FIRST,
             precionormalmn NULLS FIRST, nropagina NULLS FIRST, desexposicion NULLS FIRST
) = 1
