-- Per seller and campaign: greatest cancel flag, alphabetically last entry channel, web flag.
SELECT pt_country, aniocampana, codebelista,
       CASE WHEN regexp_full_match(trim(max(flagordenanulado)), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(max(flagordenanulado)) AS INTEGER) END AS flagpedidoanulado,
       max(canalingreso) AS canalingreso,
       CASE WHEN max(canalingreso) IN ('WEB', 'WMX', 'APP', 'APM', 'APW') THEN 1 ELSE 0 END AS flagpasopedidoweb
FROM ({{latest_invoices}})
GROUP BY pt_country, aniocampana, codebelista
