-- Ceiling on catalogue value per unit, per Peruvian seller and brand-category-type
-- group over 202312..202317, plus an all-seller row per group (seller NULL).
WITH attrs AS (
    SELECT codsap, desmarca, descategoria, destipo FROM ({{latest_products}})
    WHERE desmarca IN ('AURELIA', 'BRISENA', 'CORALYN')
      AND descategoria IN ('FRAGANCIAS', 'MAQUILLAJE', 'CUIDADO PERSONAL', 'TRATAMIENTO FACIAL', 'TRATAMIENTO CORPORAL')
),
grps AS (
    SELECT DISTINCT a.desmarca, a.descategoria, a.destipo
    FROM ({{latest_catalog}}) c JOIN attrs a ON a.codsap = c.codproducto
    WHERE c.pt_country = 'pe' AND c.aniocampana = '202318'
),
v AS (
    SELECT f.codebelista, a.desmarca, a.descategoria, a.destipo,
           CAST(f.realvtamncatalogo AS DOUBLE) / f.realuuvendidas AS v
    FROM ({{fact_sales}}) f
    JOIN attrs a ON a.codsap = trim(f.codsap)
    WHERE f.pt_country = 'pe' AND f.aniocampana BETWEEN '202312' AND '202317'
      AND f.aniocampana = f.aniocampanaref AND f.realuuvendidas > 0 AND f.realvtamncatalogo > 0
      AND (a.desmarca, a.descategoria, a.destipo) IN (SELECT (desmarca, descategoria, destipo) FROM grps)
)
SELECT codebelista, desmarca, descategoria, destipo, count(*) AS lines,
       avg(v) + 1.5 * stddev_pop(v) AS price_ceiling
FROM v WHERE codebelista IS NOT NULL GROUP BY ALL
UNION ALL
SELECT NULL, desmarca, descategoria, destipo, count(*), avg(v) + 1.5 * stddev_pop(v)
FROM v GROUP BY ALL
