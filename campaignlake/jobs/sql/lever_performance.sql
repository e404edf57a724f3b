-- Sellers who saw, used, and saw and used each lever of each campaign, and the lever's net sales.
WITH results AS ({{latest_lever_results}}),
sellers AS (
    SELECT pt_country, aniocampana, lever, codebelista,
           bool_or(coalesce(CASE lever WHEN 'OPT' THEN expuestaopt WHEN 'ODD' THEN expuestaodd WHEN 'OF' THEN expuestaof
                                       WHEN 'SR' THEN expuestasr ELSE expuestafdc END = '1', false)) AS seen,
           bool_or(coalesce(codpalanca = lever, false)) AS bought
    FROM results, (VALUES ('OPT'), ('ODD'), ('OF'), ('SR'), ('FDC')) AS levers(lever)
    GROUP BY ALL
),
counted AS (
    SELECT pt_country, aniocampana, lever,
           count(*) FILTER (WHERE codebelista IS NOT NULL AND seen) AS exposed,
           count(*) FILTER (WHERE codebelista IS NOT NULL AND bought) AS buyers,
           count(*) FILTER (WHERE codebelista IS NOT NULL AND seen AND bought) AS exposed_buyers
    FROM sellers GROUP BY ALL
),
sold AS (
    SELECT pt_country, aniocampana, codigopalanca AS lever, sum(realvtamnneto) AS net
    FROM ({{conform_sale_lines}}) GROUP BY ALL
)
SELECT c.*, c.exposed_buyers / nullif(c.exposed, 0) AS conversion,
       CAST(coalesce(s.net, 0) AS DECIMAL(25,5)) AS net_sales
FROM counted c LEFT JOIN sold s USING (pt_country, aniocampana, lever)
