-- Logins: rows stamped from 2023-07-01 replace the (country, campaign) partitions they
-- hold; other partitions keep the older rows. A NULL campaign is a partition of its own.
WITH stamped AS (
    SELECT *, CAST(pt_year AS INTEGER) * 10000 + CAST(pt_month AS INTEGER) * 100
              + CAST(pt_day AS INTEGER) < 20230701 AS old
    FROM login_feed
)
SELECT * EXCLUDE (old) FROM stamped t
WHERE old AND NOT EXISTS (
    SELECT 1 FROM stamped n
    WHERE NOT n.old AND n.pt_country IS NOT DISTINCT FROM t.pt_country
      AND n.aniocampana IS NOT DISTINCT FROM t.aniocampana)
UNION ALL
SELECT * EXCLUDE (old) FROM stamped WHERE NOT old
