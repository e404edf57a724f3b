-- Net sales in the last six campaigns, the six before and the same six a year earlier.
WITH offers AS (
    SELECT DISTINCT codtactica, trim(codcuc) AS cuc FROM offer_params
    WHERE codpais = 'PE' AND aniocampanaproceso = '202317' AND aniocampanaexpo = '202318'
      AND tipopersonalizacion = 'OPT' AND tipoarp = 'E' AND perfil = 'X' AND flagcarga = 1
      AND preciooferta > 0
),
per AS (
    SELECT codebelista, cuc,
           CAST(coalesce(sum(realvtamnneto) FILTER (WHERE aniocampana BETWEEN '202312' AND '202317'), 0) AS DECIMAL(25,5)) AS net_last6,
           CAST(coalesce(sum(realvtamnneto) FILTER (WHERE aniocampana BETWEEN '202306' AND '202311'), 0) AS DECIMAL(25,5)) AS net_prev6,
           CAST(coalesce(sum(realvtamnneto) FILTER (WHERE aniocampana BETWEEN '202212' AND '202217'), 0) AS DECIMAL(25,5)) AS net_yoy6
    FROM ({{qualifying_sales}}) GROUP BY codebelista, cuc
)
SELECT p.codebelista, o.codtactica, p.cuc, p.net_last6, p.net_prev6, p.net_yoy6
FROM per p JOIN offers o USING (cuc)
