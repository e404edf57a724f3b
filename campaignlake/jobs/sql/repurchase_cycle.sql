-- Average campaigns between repeat purchases per seller and offered product.
WITH offers AS (
    SELECT DISTINCT codtactica, trim(codcuc) AS cuc, tipotactica FROM offer_params
    WHERE codpais = 'PE' AND aniocampanaproceso = '202317' AND aniocampanaexpo = '202318'
      AND tipopersonalizacion = 'OPT' AND tipoarp = 'E' AND perfil = 'X' AND flagcarga = 1
      AND preciooferta > 0
),
per AS (
    SELECT codebelista, cuc,
           count(DISTINCT (aniocampana, nrodocumento)) AS orders, count(*) AS lines,
           max(CAST(substr(aniocampana, 1, 4) AS INTEGER) * 18 + CAST(substr(aniocampana, 5, 2) AS INTEGER) - 1) AS last_o,
           min(CAST(substr(aniocampana, 1, 4) AS INTEGER) * 18 + CAST(substr(aniocampana, 5, 2) AS INTEGER) - 1) AS first_o
    FROM ({{qualifying_sales}}) GROUP BY codebelista, cuc
),
counted AS (
    SELECT p.codebelista, o.codtactica, p.cuc,
           CASE WHEN o.tipotactica = 'Bundle' THEN p.lines ELSE p.orders END AS purchases,
           p.last_o, p.first_o
    FROM per p JOIN offers o USING (cuc)
)
SELECT codebelista, codtactica, cuc, CAST(purchases AS INTEGER) AS purchases,
       CAST(last_o - first_o AS DOUBLE) / (purchases - 1) AS cycle
FROM counted WHERE purchases > 1
