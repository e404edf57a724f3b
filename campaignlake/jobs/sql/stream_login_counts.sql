-- Logins per seller and campaign from every login row: distinct event-time texts,
-- distinct addresses, first and last parsed login; blank sellers ignored.
SELECT pt_country, aniocampana, codebelista,
       count(DISTINCT {'t': fechahora}) AS logins,
       count(DISTINCT iporigen) AS distinct_ips,
       min(CASE WHEN regexp_full_match(fechahora, '[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(fechahora, '%Y%m%d %H:%M:%S') END) AS first_login,
       max(CASE WHEN regexp_full_match(fechahora, '[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(fechahora, '%Y%m%d %H:%M:%S') END) AS last_login
FROM login_feed
WHERE trim(coalesce(codebelista, '')) <> ''
GROUP BY pt_country, aniocampana, codebelista
