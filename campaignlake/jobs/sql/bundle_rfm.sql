-- Per seller and bundle, over campaigns with every product of the bundle bought:
-- total, frequency, recency and the smallest last-six-campaign total.
WITH bundles AS (
    SELECT DISTINCT codtactica, trim(codcuc) AS cuc FROM offer_params
    WHERE codpais = 'PE' AND aniocampanaproceso = '202317' AND aniocampanaexpo = '202318'
      AND tipopersonalizacion = 'OPT' AND tipoarp = 'E' AND perfil = 'X' AND flagcarga = 1
      AND tipotactica = 'Bundle' AND preciooferta > 0
),
sizes AS (SELECT codtactica, count(*) AS size FROM bundles GROUP BY codtactica),
per AS (SELECT codebelista, cuc, aniocampana, sum(realvtamnneto) AS net FROM ({{qualifying_sales}}) GROUP BY ALL),
complete AS (
    SELECT p.codebelista, b.codtactica, p.aniocampana, sum(p.net) AS total
    FROM per p JOIN bundles b USING (cuc) JOIN sizes z USING (codtactica)
    GROUP BY p.codebelista, b.codtactica, p.aniocampana, z.size
    HAVING count(*) = z.size
)
SELECT codebelista, codtactica, CAST(sum(total) AS DECIMAL(25,5)) AS total,
       CAST(count(*) AS INTEGER) AS frequency,
       (2023 * 18 + 16) - (CAST(substr(max(aniocampana), 1, 4) AS INTEGER) * 18
                           + CAST(substr(max(aniocampana), 5, 2) AS INTEGER) - 1) AS recency,
       CAST(coalesce(min(total) FILTER (WHERE aniocampana BETWEEN '202312' AND '202317'), 0) AS DECIMAL(25,5))
           AS min_campaign_last6
FROM complete GROUP BY codebelista, codtactica
