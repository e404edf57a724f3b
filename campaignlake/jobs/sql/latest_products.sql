-- Current items: the newest batch stamp per item code.
SELECT *
FROM product_feed
QUALIFY row_number() OVER (
    PARTITION BY codsap
    ORDER BY CAST(pt_year AS BIGINT) DESC, CAST(pt_month AS BIGINT) DESC,
             CAST(pt_day AS BIGINT) DESC, CAST(pt_secs AS BIGINT) DESC,
             pt_country NULLS FIRST, cuc NULLS FIRST, descripcuc NULLS FIRST,
             desproducto NULLS FIRST, codmarca NULLS FIRST, desmarca NULLS FIRST,
             codclase NULLS FIRST, codcategoria NULLS FIRST, descategoria NULLS FIRST,
             codtipo NULLS FIRST, destipo NULLS FIRST, desobservaciones NULLS FIRST
) = 1
