-- Lines, sellers, units, net and catalogue-valued sales per country and campaign.
SELECT pt_country, aniocampana,
       count(*) AS line_count,
       count(DISTINCT codebelista) AS sellers,
       sum(CAST(realuuvendidas AS BIGINT)) AS units_sold,
       CAST(sum(realvtamnneto) AS DECIMAL(25,5)) AS net_sales,
       CAST(sum(realvtamncatalogo) AS DECIMAL(25,5)) AS catalog_sales
FROM ({{fact_sales}})
GROUP BY pt_country, aniocampana
