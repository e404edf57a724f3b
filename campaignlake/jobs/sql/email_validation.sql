-- Per seller: the login with the greatest validation flag (NULLs last), then the
-- smallest campaign; validated only when that flag is exactly '1'.
WITH picked AS (
    SELECT pt_country, codebelista, correovalidado, aniocampana
    FROM ({{latest_logins}})
    QUALIFY row_number() OVER (
        PARTITION BY pt_country, codebelista
        ORDER BY correovalidado DESC NULLS LAST, aniocampana ASC NULLS LAST) = 1
)
SELECT pt_country, codebelista,
       CASE WHEN correovalidado = '1' THEN 1 ELSE 0 END AS flagcorreovalidado,
       CASE WHEN correovalidado = '1' THEN aniocampana END AS aniocampanacorreovalidado
FROM picked
