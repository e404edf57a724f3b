-- Peru's June 2023 ingest batches of sales lines, every version included.
SELECT * FROM sale_line_feed
WHERE pt_country = 'pe' AND pt_year = '2023' AND pt_month = '06'
