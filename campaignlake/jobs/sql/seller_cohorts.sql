-- New and established sellers of every country at P = 202317, with geography,
-- segment and tenure.
WITH sellers AS (SELECT pt_country, codebelista, aniocampanaingreso FROM ({{latest_sellers}})),
status AS (SELECT * FROM ({{latest_status}})),
with_status AS (SELECT DISTINCT pt_country, codebelista FROM status),
new AS (
    SELECT s.pt_country, s.codebelista FROM sellers s
    WHERE s.aniocampanaingreso BETWEEN '202314' AND '202317'
      AND EXISTS (SELECT 1 FROM with_status w WHERE w.pt_country = s.pt_country AND w.codebelista = s.codebelista)
),
types AS (SELECT pt_country, codtipooferta FROM ({{latest_offer_types}}) WHERE codtipoprofit = '01'),
buyers AS (
    SELECT l.pt_country, l.codebelista FROM ({{typed_lines}}) l
    WHERE l.aniocampana BETWEEN '202315' AND '202317' AND l.aniocampana = l.aniocampanaref
      AND EXISTS (SELECT 1 FROM types t WHERE t.pt_country = l.pt_country AND t.codtipooferta = l.codtipooferta)
    GROUP BY l.pt_country, l.codebelista
    HAVING sum(l.realvtamnneto) > 0
),
late AS (
    SELECT s.pt_country, s.codebelista FROM sellers s
    WHERE s.aniocampanaingreso BETWEEN '202312' AND '202313'
      AND EXISTS (SELECT 1 FROM with_status w WHERE w.pt_country = s.pt_country AND w.codebelista = s.codebelista)
),
established AS (
    SELECT * FROM (SELECT * FROM buyers UNION SELECT * FROM late) e
    WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.pt_country = e.pt_country AND n.codebelista = e.codebelista)
),
members AS (
    SELECT pt_country, codebelista, 'N' AS cohort FROM new
    UNION ALL
    SELECT pt_country, codebelista, 'E' FROM established
)
SELECT m.pt_country, m.codebelista, m.cohort, g.codregion, g.desregion, g.codzona, g.deszona,
       CASE WHEN regexp_full_match(trim(st.codcomportamientorolling), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(st.codcomportamientorolling) AS INTEGER) END AS codcomportamientorolling,
       (2023 * 18 + 16) - (CAST(substr(s.aniocampanaingreso, 1, 4) AS INTEGER) * 18
                           + CAST(substr(s.aniocampanaingreso, 5, 2) AS INTEGER) - 1) + 1 AS tenure
FROM members m
JOIN sellers s ON s.pt_country = m.pt_country AND s.codebelista = m.codebelista
JOIN status st ON st.pt_country = m.pt_country AND st.codebelista = m.codebelista AND st.aniocampana = '202317'
JOIN ({{latest_territories}}) g
  ON g.pt_country = m.pt_country AND g.codterritorio = st.codterritorio AND g.aniocampana = '202317'
