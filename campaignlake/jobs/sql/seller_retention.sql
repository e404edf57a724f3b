-- Sellers per joining campaign (18 a year), and how many of them order in each campaign from then to 202317.
WITH calendar AS (
    SELECT CAST(y * 100 + c AS VARCHAR) AS label, y * 18 + c AS n
    FROM range(2022, 2024) years(y), range(1, 19) campaigns(c)
    WHERE y * 100 + c <= 202317
),
members AS (
    SELECT pt_country, aniocampanaingreso, codebelista, n AS joined
    FROM ({{latest_sellers}}) JOIN calendar ON label = aniocampanaingreso
    WHERE codebelista IS NOT NULL
)
SELECT m.pt_country, m.aniocampanaingreso, CAST(later.n - m.joined AS INTEGER) AS campaigns_since,
       count(*) AS sellers,
       count(*) FILTER (WHERE s.flagpasopedido = '1') AS ordering,
       count(*) FILTER (WHERE s.flagpasopedido = '1') / count(*) AS retention
FROM members m
JOIN calendar later ON later.n >= m.joined
LEFT JOIN ({{latest_status}}) s
  ON s.pt_country = m.pt_country AND s.codebelista = m.codebelista AND s.aniocampana = later.label
GROUP BY ALL
