-- Per batch stamp: rows, and 1 when no row carries a campaign other than the placeholder.
SELECT pt_country, pt_year, pt_month, pt_day, pt_secs,
       count(*) AS "rows",
       CASE WHEN max(CASE WHEN upper(trim(aniocampana)) <> 'XXXXXX' THEN 1 END) IS NULL
            THEN 1 ELSE 0 END AS skipped
FROM sale_line_feed
GROUP BY pt_country, pt_year, pt_month, pt_day, pt_secs
