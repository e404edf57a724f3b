-- Current sales lines typed as the sales fact, with the reference campaign resolved.
SELECT * REPLACE (
    CASE WHEN coalesce(trim(aniocampanaref), '') = '' THEN aniocampana ELSE aniocampanaref END
        AS aniocampanaref)
FROM ({{conform_sale_lines}})
