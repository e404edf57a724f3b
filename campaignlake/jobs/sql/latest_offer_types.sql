-- Current offer types: the newest batch stamp per (country, offer type).
SELECT *
FROM offer_type_feed
QUALIFY row_number() OVER (
    PARTITION BY pt_country, codtipooferta
    ORDER BY CAST(pt_year AS BIGINT) DESC, CAST(pt_month AS BIGINT) DESC,
             CAST(pt_day AS BIGINT) DESC, CAST(pt_secs AS BIGINT) DESC,
             codcanalventa NULLS FIRST, destipooferta NULLS FIRST, abrtipooferta NULLS FIRST,
             codtipoprofit NULLS FIRST, destipoprofit NULLS FIRST, codsubgrupoto1 NULLS FIRST,
             dessubgrupoto1 NULLS FIRST
) = 1
