-- Every finding that must stop a recommender run.
WITH runs AS (
    SELECT DISTINCT codpais, aniocampanaproceso, aniocampanaexpo, tipoarp, tipopersonalizacion, perfil, flagcarga
    FROM offer_params
),
items AS (SELECT DISTINCT rtrim(cuc) AS cuc FROM ({{latest_products}}) WHERE cuc IS NOT NULL),
load AS (SELECT * FROM offer_params WHERE flagcarga = 1)
SELECT r.*, 'no_offers' AS finding, CAST(NULL AS VARCHAR) AS detail
FROM runs r
WHERE NOT EXISTS (
    SELECT 1 FROM offer_params p
    WHERE p.codcuc IS NOT NULL AND p.codpais = r.codpais AND p.aniocampanaproceso = r.aniocampanaproceso
      AND p.aniocampanaexpo = r.aniocampanaexpo AND p.tipoarp = r.tipoarp
      AND p.tipopersonalizacion = r.tipopersonalizacion AND p.perfil = r.perfil AND p.flagcarga = r.flagcarga)
UNION ALL
SELECT DISTINCT codpais, aniocampanaproceso, aniocampanaexpo, tipoarp, tipopersonalizacion, perfil, flagcarga,
       'unknown_product', codcuc
FROM offer_params
WHERE codcuc IS NOT NULL AND rtrim(codcuc) NOT IN (SELECT cuc FROM items)
UNION ALL
SELECT codpais, aniocampanaproceso, aniocampanaexpo, tipoarp, tipopersonalizacion, perfil, flagcarga,
       'several_parents', codtactica
FROM load GROUP BY ALL HAVING sum(indicadorpadre) > 1
UNION ALL
SELECT codpais, aniocampanaproceso, aniocampanaexpo, tipoarp, tipopersonalizacion, perfil, flagcarga,
       'no_parent', codtactica
FROM load GROUP BY ALL HAVING max(CASE WHEN indicadorpadre = 1 THEN 1 ELSE 0 END) = 0
UNION ALL
SELECT codpais, aniocampanaproceso, aniocampanaexpo, tipoarp, tipopersonalizacion, perfil, flagcarga,
       'repeated_sale_code', codventa
FROM load WHERE indicadorpadre = 1 GROUP BY ALL HAVING count(*) > 1
