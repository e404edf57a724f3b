-- Net sales less replacement cost per campaign and offer type; only fully known lines enter the sums.
WITH costs AS (
    SELECT pt_country, aniocampana, codproducto,
           CASE WHEN regexp_full_match(trim(costoreposicionmn), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(trim(costoreposicionmn) AS DECIMAL(15,5)) END AS unit_cost
    FROM ({{latest_item_costs}})
),
rates AS (
    SELECT pt_country, aniocampana,
           CASE WHEN regexp_full_match(trim(realtc), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(trim(realtc) AS DECIMAL(15,5)) END AS rate
    FROM ({{latest_order_plans}})
),
lines AS (
    SELECT l.*, unit_cost, realuuvendidas IS NOT NULL AND realvtamnneto IS NOT NULL AND unit_cost IS NOT NULL AS costed
    FROM ({{conform_sale_lines}}) l LEFT JOIN costs USING (pt_country, aniocampana, codproducto)
),
margins AS (
    SELECT pt_country, aniocampana, codtipooferta, count(*) AS line_count, count(*) FILTER (WHERE costed) AS costed_lines,
           CAST(coalesce(sum(realvtamnneto) FILTER (WHERE costed), 0) AS DECIMAL(25,5)) AS net_sales,
           CAST(coalesce(sum(realuuvendidas * unit_cost) FILTER (WHERE costed), 0) AS DECIMAL(25,5)) AS cost
    FROM lines GROUP BY ALL
)
SELECT m.*, net_sales - cost AS margin, CAST(net_sales - cost AS DOUBLE) / nullif(CAST(rate AS DOUBLE), 0) AS margin_usd
FROM margins m LEFT JOIN rates USING (pt_country, aniocampana)
