-- Per country, campaign and check: current sales lines, and those without a matching master row.
WITH lines AS (
    SELECT *, CASE WHEN coalesce(trim(aniocampanaref), '') = '' THEN aniocampana ELSE aniocampanaref END AS priced_in
    FROM ({{latest_sale_lines}})
),
checked AS (
    SELECT pt_country, aniocampana, unnest([
        {'name': 'seller', 'found': EXISTS (FROM ({{latest_sellers}}) m
            WHERE m.pt_country = l.pt_country AND m.codebelista = l.codebelista)},
        {'name': 'item', 'found': EXISTS (FROM ({{latest_products}}) m WHERE trim(m.codsap) = trim(l.codproducto))},
        {'name': 'offer_type', 'found': EXISTS (FROM ({{latest_offer_types}}) m
            WHERE m.pt_country = l.pt_country AND m.codtipooferta = l.codtipooferta)},
        {'name': 'catalog', 'found': EXISTS (FROM ({{latest_catalog}}) m
            WHERE m.pt_country = l.pt_country AND m.aniocampana = l.priced_in AND m.codtipooferta = l.codtipooferta
              AND m.codproducto = l.codproducto AND m.codventa = l.codventa)},
        {'name': 'territory', 'found': EXISTS (FROM ({{latest_territories}}) m
            WHERE m.pt_country = l.pt_country AND m.aniocampana = l.aniocampana AND m.codterritorio = l.codterritorio)},
        {'name': 'invoice', 'found': EXISTS (FROM ({{latest_invoices}}) m
            WHERE m.pt_country = l.pt_country AND m.aniocampana = l.aniocampana AND m.nrodocumento = l.nrodocumento)}
    ]) AS c
    FROM lines l
)
SELECT pt_country, aniocampana, c.name AS check_name, count(*) AS line_count,
       count(*) FILTER (WHERE NOT coalesce(c.found, false)) AS missing
FROM checked GROUP BY ALL
