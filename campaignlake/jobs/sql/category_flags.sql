-- Per seller and campaign: product classes ordered and the multi-brand flag.
WITH lines AS (
    SELECT * FROM ({{latest_sale_lines}})
    WHERE codtipodocumento = 'N' AND aniocampanaref IS NULL
      AND coalesce(
            CASE WHEN regexp_full_match(trim(realuuvendidas), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN TRY_CAST(trunc(TRY_CAST(trim(realuuvendidas) AS DECIMAL(38,10))) AS INTEGER) END
          + CASE WHEN regexp_full_match(trim(realuufaltantes), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN TRY_CAST(trunc(TRY_CAST(trim(realuufaltantes) AS DECIMAL(38,10))) AS INTEGER) END
          > 0, false)
),
items AS (SELECT trim(codsap) AS item, trim(codclase) AS cls, trim(codmarca) AS brand FROM ({{latest_products}}))
SELECT l.pt_country, l.aniocampana, l.codebelista,
       max(CASE WHEN i.cls = '11' THEN 1 ELSE 0 END) AS flagpasopedidofragancias,
       max(CASE WHEN i.cls = '12' THEN 1 ELSE 0 END) AS flagpasopedidomaquillaje,
       max(CASE WHEN i.cls = '13' THEN 1 ELSE 0 END) AS flagpasopedidocuidadopersonal,
       max(CASE WHEN i.cls = '14' THEN 1 ELSE 0 END) AS flagpasopedidotratamientofacial,
       max(CASE WHEN i.cls = '15' THEN 1 ELSE 0 END) AS flagpasopedidotratamientocorporal,
       max(CASE WHEN i.brand IN ('01', '02', '03', '06') THEN 1 ELSE 0 END) AS flagmultimarca
FROM lines l LEFT JOIN items i ON l.codproducto = i.item
GROUP BY l.pt_country, l.aniocampana, l.codebelista
