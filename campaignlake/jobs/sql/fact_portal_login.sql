-- One typed row per login of a known seller; event times of other shapes are NULL.
SELECT pt_country, pt_country AS codpais, aniocampana, aniocampana AS aniocampanaweb,
       codebelista, iporigen,
       CASE WHEN regexp_full_match(fechahora, '[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(fechahora, '%Y%m%d %H:%M:%S') END AS fechahora,
       CASE WHEN regexp_full_match(trim(correovalidado), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(correovalidado) AS INTEGER) END AS correovalidado
FROM ({{latest_logins}})
WHERE trim(coalesce(codebelista, '')) <> ''
