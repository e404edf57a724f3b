-- Current status codes: the newest batch stamp per (country, status).
SELECT *
FROM status_code_feed
QUALIFY row_number() OVER (
    PARTITION BY pt_country, codstatus
    ORDER BY CAST(pt_year AS BIGINT) DESC, CAST(pt_month AS BIGINT) DESC,
             CAST(pt_day AS BIGINT) DESC, CAST(pt_secs AS BIGINT) DESC,
             codpais NULLS FIRST, desstatus NULLS FIRST, codstatuscorp NULLS FIRST,
             desstatuscorp NULLS FIRST, codstatus_sicc NULLS FIRST, desstatus_sicc NULLS FIRST
) = 1
