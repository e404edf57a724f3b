-- Current rows of one feed of the mixed landing table: the newest batch stamp per seller, campaign and lever.
SELECT *
FROM mixed_feed
WHERE feed = 'lever_result_feed'
QUALIFY row_number() OVER (
    PARTITION BY pt_country, aniocampana, codebelista, codpalanca
    ORDER BY CAST(pt_year AS BIGINT) DESC, CAST(pt_month AS BIGINT) DESC, CAST(pt_day AS BIGINT) DESC, CAST(pt_secs AS BIGINT) DESC,
             expuestaopt NULLS FIRST, expuestaodd NULLS FIRST, expuestaof NULLS FIRST, expuestasr
             NULLS FIRST, expuestafdc NULLS FIRST
) = 1
