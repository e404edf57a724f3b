-- Current rows of one feed of the mixed landing table: the newest batch stamp per item and campaign.
SELECT *
FROM mixed_feed
WHERE feed = 'item_cost_feed'
QUALIFY row_number() OVER (
    PARTITION BY pt_country, aniocampana, codproducto
    ORDER BY CAST(pt_year AS BIGINT) DESC, CAST(pt_month AS BIGINT) DESC, CAST(pt_day AS BIGINT) DESC, CAST(pt_secs AS BIGINT) DESC,
             costoreposicionmn NULLS FIRST
) = 1
