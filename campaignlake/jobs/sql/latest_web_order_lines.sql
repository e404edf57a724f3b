-- Current rows of one feed of the mixed landing table: the newest batch stamp per web order line.
SELECT *
FROM mixed_feed
WHERE feed = 'web_order_feed'
QUALIFY row_number() OVER (
    PARTITION BY pt_country, aniocampana, codebelista, pedidoid, pedidodetalleid
    ORDER BY CAST(pt_year AS BIGINT) DESC, CAST(pt_month AS BIGINT) DESC, CAST(pt_day AS BIGINT) DESC, CAST(pt_secs AS BIGINT) DESC,
             codventa NULLS FIRST, cantidad NULLS FIRST, importetotal NULLS FIRST, flagofertaweb
             NULLS FIRST, flagprocesado NULLS FIRST, ordenpedidowd NULLS FIRST, origenpedidoweb
             NULLS FIRST, fechacreacion NULLS FIRST
) = 1
