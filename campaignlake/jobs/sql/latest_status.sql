-- Current seller status snapshots: the newest batch stamp per (country, campaign, seller).
SELECT *
FROM status_feed
QUALIFY row_number() OVER (
    PARTITION BY pt_country, aniocampana, codebelista
    ORDER BY CAST(pt_year AS BIGINT) DESC, CAST(pt_month AS BIGINT) DESC,
             CAST(pt_day AS BIGINT) DESC, CAST(pt_secs AS BIGINT) DESC,
             codcanalventa NULLS FIRST, codterritorio NULLS FIRST, codstatus NULLS FIRST,
             flagpasopedido NULLS FIRST, realnroordenes NULLS FIRST, flagdigital NULLS FIRST,
             constancia NULLS FIRST, codcomportamientorolling NULLS FIRST,
             descomportamientorolling NULLS FIRST, frecuenciacompra NULLS FIRST
) = 1
