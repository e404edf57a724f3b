-- Each current seller's first campaign with a WEB or WMK invoice (NULL when none).
WITH firsts AS (
    SELECT pt_country, codebelista, min(aniocampana) AS first_web
    FROM ({{latest_invoices}})
    WHERE canalingreso IN ('WEB', 'WMK')
    GROUP BY pt_country, codebelista
)
SELECT s.pt_country, s.codebelista, f.first_web AS aniocampanaprimerpedidoweb
FROM ({{latest_sellers}}) s
LEFT JOIN firsts f ON f.pt_country = s.pt_country AND f.codebelista = s.codebelista
