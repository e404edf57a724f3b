-- Campaigns touched per country and ingest day, over every campaign feed.
SELECT DISTINCT pt_country, pt_year, pt_month, pt_day, aniocampana FROM ({{campaign_ledger}})
