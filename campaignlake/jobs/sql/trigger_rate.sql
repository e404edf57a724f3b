-- Per seller and single offer: campaigns bought in the offer's units over ordering
-- campaigns with the product exposed in the catalogue.
WITH offers AS (
    SELECT DISTINCT codtactica, trim(codcuc) AS cuc, unidades FROM offer_params
    WHERE codpais = 'PE' AND aniocampanaproceso = '202317' AND aniocampanaexpo = '202318'
      AND tipopersonalizacion = 'OPT' AND tipoarp = 'E' AND perfil = 'X' AND flagcarga = 1
      AND tipotactica = 'Individual' AND preciooferta > 0
),
q AS (SELECT * FROM ({{qualifying_sales}})),
catalog AS (SELECT DISTINCT aniocampana, codproducto, codtipooferta, codventa FROM ({{latest_catalog}}) WHERE pt_country = 'pe'),
exposed AS (
    SELECT DISTINCT q.cuc, q.aniocampana FROM q
    JOIN catalog c ON c.aniocampana = q.aniocampana AND c.codproducto = q.codsap
                  AND c.codtipooferta = q.codtipooferta AND c.codventa = q.codventa
),
ordering AS (
    SELECT DISTINCT codebelista, aniocampana FROM ({{latest_status}})
    WHERE pt_country = 'pe' AND aniocampana BETWEEN '202212' AND '202317' AND flagpasopedido = '1'
),
buyers AS (SELECT DISTINCT q.codebelista, o.codtactica, q.cuc FROM q JOIN offers o USING (cuc)),
bought AS (
    SELECT codebelista, codtactica, cuc, count(DISTINCT aniocampana) AS n FROM (
        SELECT q.codebelista, o.codtactica, q.cuc, q.aniocampana, q.codsap
        FROM q JOIN offers o USING (cuc)
        WHERE q.realuuvendidas >= o.unidades
        GROUP BY ALL HAVING sum(q.realvtamnneto) > 0)
    GROUP BY ALL
),
chances AS (
    SELECT b.codebelista, b.codtactica, b.cuc, count(*) AS n
    FROM buyers b JOIN ordering r ON r.codebelista = b.codebelista
    JOIN exposed e ON e.cuc = b.cuc AND e.aniocampana = r.aniocampana
    GROUP BY ALL
)
SELECT b.codebelista, b.codtactica, b.cuc,
       CASE WHEN coalesce(x.n, 0) = 0 OR coalesce(c.n, 0) = 0 THEN 0.0
            ELSE CAST(x.n AS DOUBLE) / c.n END AS trigger_rate
FROM buyers b
LEFT JOIN bought x USING (codebelista, codtactica, cuc)
LEFT JOIN chances c USING (codebelista, codtactica, cuc)
