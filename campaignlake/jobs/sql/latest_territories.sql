-- Current territory geography: the newest batch stamp per (country, campaign, territory).
SELECT *
FROM territory_feed
QUALIFY row_number() OVER (
    PARTITION BY pt_country, aniocampana, codterritorio
    ORDER BY CAST(pt_year AS BIGINT) DESC, CAST(pt_month AS BIGINT) DESC,
             CAST(pt_day AS BIGINT) DESC, CAST(pt_secs AS BIGINT) DESC,
             codregion NULLS FIRST, codzona NULLS FIRST, codseccion NULLS FIRST,
             desregion NULLS FIRST, deszona NULLS FIRST, desciudad NULLS FIRST, codlider NULLS FIRST
) = 1
