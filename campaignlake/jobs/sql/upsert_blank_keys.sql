-- Sales lines: rows stamped from 2023-01-01 replace (country, campaign, reference)
-- groups of older rows, NULL and '' being the same key value.
WITH stamped AS (
    SELECT *, CAST(pt_year AS INTEGER) * 10000 + CAST(pt_month AS INTEGER) * 100
              + CAST(pt_day AS INTEGER) < 20230101 AS old
    FROM sale_line_feed
)
SELECT * EXCLUDE (old) FROM stamped t
WHERE old AND NOT EXISTS (
    SELECT 1 FROM stamped n
    WHERE NOT n.old
      AND coalesce(n.pt_country, '') = coalesce(t.pt_country, '')
      AND coalesce(n.aniocampana, '') = coalesce(t.aniocampana, '')
      AND coalesce(n.aniocampanaref, '') = coalesce(t.aniocampanaref, ''))
UNION ALL
SELECT * EXCLUDE (old) FROM stamped WHERE NOT old
