-- Forecast and actual units and net sales per campaign, item and offer type, in campaigns with a forecast.
WITH forecasts AS (
    SELECT pt_country, aniocampana, trim(codproducto) AS codsap, codtipooferta,
           sum(coalesce(CASE WHEN regexp_full_match(trim(estuuvendidas), '[+-]?[0-9]+') THEN TRY_CAST(trim(estuuvendidas) AS INTEGER) END, 0)) AS units,
           sum(coalesce(CASE WHEN regexp_full_match(trim(estvtamnneto), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                             THEN TRY_CAST(trim(estvtamnneto) AS DECIMAL(18,3)) END, 0)) AS net
    FROM ({{latest_forecasts}}) GROUP BY ALL
),
sales AS (
    SELECT pt_country, aniocampana, trim(codproducto) AS codsap, codtipooferta,
           sum(coalesce(realuuvendidas, 0)) AS units, sum(coalesce(realvtamnneto, 0)) AS net
    FROM ({{conform_sale_lines}}) l
    WHERE EXISTS (SELECT 1 FROM forecasts f WHERE f.pt_country IS NOT DISTINCT FROM l.pt_country
                                              AND f.aniocampana IS NOT DISTINCT FROM l.aniocampana)
    GROUP BY ALL
)
SELECT coalesce(f.pt_country, s.pt_country) AS pt_country, coalesce(f.aniocampana, s.aniocampana) AS aniocampana,
       coalesce(f.codsap, s.codsap) AS codsap, coalesce(f.codtipooferta, s.codtipooferta) AS codtipooferta,
       coalesce(f.units, 0) AS forecast_units, coalesce(s.units, 0) AS actual_units,
       coalesce(s.units, 0) - coalesce(f.units, 0) AS unit_error,
       CAST(coalesce(f.net, 0) AS DECIMAL(28,3)) AS forecast_net, CAST(coalesce(s.net, 0) AS DECIMAL(25,5)) AS actual_net
FROM forecasts f FULL JOIN sales s
  ON f.pt_country IS NOT DISTINCT FROM s.pt_country AND f.aniocampana IS NOT DISTINCT FROM s.aniocampana
 AND f.codsap IS NOT DISTINCT FROM s.codsap AND f.codtipooferta IS NOT DISTINCT FROM s.codtipooferta
