-- Current rows of one feed of the mixed landing table: the newest batch stamp per campaign.
SELECT *
FROM mixed_feed
WHERE feed = 'order_plan_feed'
QUALIFY row_number() OVER (
    PARTITION BY pt_country, aniocampana
    ORDER BY CAST(pt_year AS BIGINT) DESC, CAST(pt_month AS BIGINT) DESC, CAST(pt_day AS BIGINT) DESC, CAST(pt_secs AS BIGINT) DESC,
             realtc NULLS FIRST
) = 1
