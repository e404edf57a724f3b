-- Offer parameters after two scope replacements: PE-OPT rewritten with its distinct
-- rows, BO-OF cleared.
SELECT * FROM offer_params
WHERE NOT coalesce(codpais = 'PE' AND tipopersonalizacion = 'OPT', false)
  AND NOT coalesce(codpais = 'BO' AND tipopersonalizacion = 'OF', false)
UNION ALL
SELECT DISTINCT * FROM offer_params WHERE codpais = 'PE' AND tipopersonalizacion = 'OPT'
