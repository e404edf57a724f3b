-- The established Peruvian cohort's lines that count for features of run PE/OPT/E
-- (P = 202317, last 24 campaigns).
WITH run AS (
    SELECT * FROM offer_params
    WHERE codpais = 'PE' AND aniocampanaproceso = '202317' AND aniocampanaexpo = '202318'
      AND tipopersonalizacion = 'OPT' AND tipoarp = 'E' AND perfil = 'X' AND flagcarga = 1
),
products AS (SELECT DISTINCT trim(codcuc) AS cuc FROM run WHERE preciooferta > 0),
cohort AS (SELECT codebelista FROM ({{seller_cohorts}}) WHERE pt_country = 'pe' AND cohort = 'E'),
types AS (
    SELECT pt_country, codtipooferta FROM ({{latest_offer_types}})
    WHERE codtipoprofit = '01' AND codtipooferta NOT IN ('030', '040', '051')
),
items AS (SELECT codsap, trim(cuc) AS cuc FROM ({{latest_products}}))
SELECT l.codebelista, l.aniocampana, l.nrodocumento, trim(l.codproducto) AS codsap, i.cuc,
       l.codtipooferta, l.codventa, l.realuuvendidas, l.realvtamnneto
FROM ({{typed_lines}}) l
JOIN items i ON i.codsap = trim(l.codproducto)
WHERE l.pt_country = 'pe' AND l.aniocampana BETWEEN '202212' AND '202317'
  AND l.aniocampana = l.aniocampanaref AND l.realvtamnneto > 0
  AND l.codebelista IN (SELECT codebelista FROM cohort)
  AND EXISTS (SELECT 1 FROM types t WHERE t.pt_country = l.pt_country AND t.codtipooferta = l.codtipooferta)
  AND i.cuc IN (SELECT cuc FROM products)
