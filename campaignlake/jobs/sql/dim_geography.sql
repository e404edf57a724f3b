-- Territory geography per campaign with a section code unique across zones.
SELECT pt_country, pt_country AS codpais, aniocampana, codterritorio, codregion, codzona,
       trim(codzona) || trim(codseccion) AS codseccion, desregion, deszona, desciudad, codlider
FROM ({{latest_territories}})
