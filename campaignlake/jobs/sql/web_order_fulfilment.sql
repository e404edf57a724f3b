-- Items ordered on the web portal per campaign, and how many of their units were invoiced.
WITH ordered AS (
    SELECT pt_country, aniocampana, codebelista, trim(codventa) AS code,
           sum(coalesce(CASE WHEN regexp_full_match(trim(cantidad), '[+-]?[0-9]+') THEN TRY_CAST(trim(cantidad) AS INTEGER) END, 0)) AS units
    FROM ({{latest_web_order_lines}}) GROUP BY ALL
),
invoiced AS (
    SELECT pt_country, aniocampana, codebelista, trim(codventa) AS code, sum(coalesce(realuuvendidas, 0)) AS sold
    FROM ({{typed_lines}}) WHERE aniocampanaref = aniocampana GROUP BY ALL
)
SELECT pt_country, aniocampana, count(*) AS web_items, count(sold) AS invoiced_items,
       sum(units) AS ordered_units, coalesce(sum(least(units, sold)) FILTER (WHERE sold IS NOT NULL), 0) AS filled_units,
       coalesce(sum(least(units, sold)) FILTER (WHERE sold IS NOT NULL), 0) / nullif(sum(units), 0) AS fill_rate
FROM ordered LEFT JOIN invoiced USING (pt_country, aniocampana, codebelista, code)
GROUP BY ALL
