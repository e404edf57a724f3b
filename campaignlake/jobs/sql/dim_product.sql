-- The global item dimension: current items, attributes as stored.
SELECT codsap, cuc, descripcuc, desproducto, codmarca, desmarca, codclase, codcategoria,
       descategoria, codtipo, destipo, desobservaciones
FROM ({{latest_products}})
