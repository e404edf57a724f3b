-- Sellers who joined in 202218..202317, classed by their segment in the campaign
-- right after their last 'Nuevas' campaign.
WITH status AS (SELECT * FROM ({{latest_status}})),
recent AS (SELECT pt_country, codebelista FROM ({{latest_sellers}}) WHERE aniocampanaingreso BETWEEN '202218' AND '202317'),
last_new AS (
    SELECT s.pt_country, s.codebelista, max(s.aniocampana) AS n
    FROM status s JOIN recent r USING (pt_country, codebelista)
    WHERE s.descomportamientorolling = 'Nuevas'
    GROUP BY ALL
),
shifted AS (
    SELECT pt_country, codebelista,
           CAST(substr(n, 1, 4) AS INTEGER) * 18 + CAST(substr(n, 5, 2) AS INTEGER) AS o
    FROM last_new
    WHERE regexp_full_match(n, '[0-9]{6}') AND CAST(substr(n, 5, 2) AS INTEGER) BETWEEN 1 AND 18
),
labelled AS (
    SELECT pt_country, codebelista,
           lpad(CAST(o // 18 AS VARCHAR), 4, '0') || lpad(CAST(o % 18 + 1 AS VARCHAR), 2, '0') AS transition_campaign
    FROM shifted
)
SELECT l.pt_country, l.codebelista, l.transition_campaign,
       CASE WHEN s.descomportamientorolling IN ('Constantes 1', 'Constantes 2') THEN 'steady' ELSE 'unsteady' END
           AS transition_class
FROM labelled l
JOIN status s ON s.pt_country = l.pt_country AND s.codebelista = l.codebelista
             AND s.aniocampana = l.transition_campaign
WHERE s.descomportamientorolling IN ('Constantes 1', 'Constantes 2', 'Inconstantes')
