-- Current portal logins: the newest batch stamp per (country, campaign, seller, event time).
SELECT *
FROM login_feed
QUALIFY row_number() OVER (
    PARTITION BY pt_country, aniocampana, codebelista, fechahora
    ORDER BY CAST(pt_year AS BIGINT) DESC, CAST(pt_month AS BIGINT) DESC,
             CAST(pt_day AS BIGINT) DESC, CAST(pt_secs AS BIGINT) DESC,
             iporigen NULLS FIRST, correovalidado NULLS FIRST
) = 1
