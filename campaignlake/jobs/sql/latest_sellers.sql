-- Current seller master rows: the newest batch stamp per (country, seller).
SELECT *
FROM seller_feed
QUALIFY row_number() OVER (
    PARTITION BY pt_country, codebelista
    ORDER BY CAST(pt_year AS BIGINT) DESC, CAST(pt_month AS BIGINT) DESC,
             CAST(pt_day AS BIGINT) DESC, CAST(pt_secs AS BIGINT) DESC,
             aniocampanaingreso NULLS FIRST, aniocampanaprimerpedido NULLS FIRST,
             desnombre NULLS FIRST, desapepaterno NULLS FIRST, desapematerno NULLS FIRST,
             tipodocidentidad NULLS FIRST, docidentidad NULLS FIRST, fechanacimiento NULLS FIRST,
             fecharegistro NULLS FIRST, correoelectronico NULLS FIRST, telefonomovil NULLS FIRST,
             desdireccion NULLS FIRST, desestadocivil NULLS FIRST, codterritorio NULLS FIRST
) = 1
