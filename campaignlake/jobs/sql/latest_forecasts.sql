-- Current rows of one feed of the mixed landing table: the newest batch stamp per item, offer type and month.
SELECT *
FROM mixed_feed
WHERE feed = 'sales_forecast_feed'
QUALIFY row_number() OVER (
    PARTITION BY pt_country, aniocampana, aniocontable, mes, codproducto, codtipooferta
    ORDER BY CAST(pt_year AS BIGINT) DESC, CAST(pt_month AS BIGINT) DESC, CAST(pt_day AS BIGINT) DESC, CAST(pt_secs AS BIGINT) DESC,
             codcanalventa NULLS FIRST, codversion NULLS FIRST, desversion NULLS FIRST,
             fechaversionamiento NULLS FIRST, estuuvendidas NULLS FIRST, estvtamnneto NULLS FIRST,
             estvtadolneto NULLS FIRST, estpup NULLS FIRST, estutilidad NULLS FIRST, precioofertamn
             NULLS FIRST, precioofertadol NULLS FIRST, precionormalmn NULLS FIRST, precionormaldol
             NULLS FIRST, demandaanormal NULLS FIRST
) = 1
