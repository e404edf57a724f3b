-- The offer-type dimension.
SELECT pt_country, pt_country AS codpais, codcanalventa, codtipooferta, destipooferta,
       abrtipooferta, codtipoprofit, destipoprofit, codsubgrupoto1, dessubgrupoto1
FROM ({{latest_offer_types}})
