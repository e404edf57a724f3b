-- Frequency, recency, total and average net sales per seller and single-offer product.
WITH offers AS (
    SELECT DISTINCT codtactica, trim(codcuc) AS cuc FROM offer_params
    WHERE codpais = 'PE' AND aniocampanaproceso = '202317' AND aniocampanaexpo = '202318'
      AND tipopersonalizacion = 'OPT' AND tipoarp = 'E' AND perfil = 'X' AND flagcarga = 1
      AND tipotactica = 'Individual' AND preciooferta > 0
),
per AS (
    SELECT codebelista, cuc, count(DISTINCT aniocampana) AS frequency, max(aniocampana) AS latest,
           CAST(sum(realvtamnneto) AS DECIMAL(25,5)) AS total
    FROM ({{qualifying_sales}}) GROUP BY codebelista, cuc
)
SELECT p.codebelista, o.codtactica, p.cuc, p.frequency,
       (2023 * 18 + 16) - (CAST(substr(p.latest, 1, 4) AS INTEGER) * 18 + CAST(substr(p.latest, 5, 2) AS INTEGER) - 1) AS recency,
       p.total, CAST(p.total AS DOUBLE) / p.frequency AS average
FROM per p JOIN offers o USING (cuc)
