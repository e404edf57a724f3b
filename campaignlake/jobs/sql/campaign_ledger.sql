-- The campaign ledger: distinct (feed, batch stamp, campaign) over the campaign feeds.
SELECT DISTINCT 'sale_line_feed' AS feed, pt_country, pt_year, pt_month, pt_day, pt_secs, aniocampana FROM sale_line_feed
UNION
SELECT DISTINCT 'status_feed', pt_country, pt_year, pt_month, pt_day, pt_secs, aniocampana FROM status_feed
UNION
SELECT DISTINCT 'invoice_feed', pt_country, pt_year, pt_month, pt_day, pt_secs, aniocampana FROM invoice_feed
UNION
SELECT DISTINCT 'login_feed', pt_country, pt_year, pt_month, pt_day, pt_secs, aniocampana FROM login_feed
UNION
SELECT DISTINCT 'catalog_feed', pt_country, pt_year, pt_month, pt_day, pt_secs, aniocampana FROM catalog_feed
UNION
SELECT DISTINCT 'territory_feed', pt_country, pt_year, pt_month, pt_day, pt_secs, aniocampana FROM territory_feed
