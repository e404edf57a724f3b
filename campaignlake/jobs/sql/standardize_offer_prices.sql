-- Per run: rounded population z-score of each paid offer product's price.
WITH rows AS (
    SELECT DISTINCT codpais, aniocampanaproceso, aniocampanaexpo, tipoarp, tipopersonalizacion, perfil,
           flagcarga, codtactica, codcuc, preciooferta AS x
    FROM offer_params WHERE preciooferta > 0
),
stats AS (
    SELECT codpais, aniocampanaproceso, aniocampanaexpo, tipoarp, tipopersonalizacion, perfil, flagcarga,
           CAST(round(CAST(sum(x) AS DECIMAL(38,10)) / count(*), 4) AS DOUBLE) AS m,
           CAST(round(CAST(stddev_pop(CAST(x AS DOUBLE)) AS DECIMAL(38,12)), 4) AS DOUBLE) AS s
    FROM rows GROUP BY ALL
)
SELECT r.codpais, r.aniocampanaproceso, r.aniocampanaexpo, r.tipoarp, r.tipopersonalizacion, r.perfil,
       r.flagcarga, r.codtactica, r.codcuc,
       CASE WHEN s.s = 0 THEN 0.0
            ELSE CAST(round(CAST((CAST(r.x AS DOUBLE) - s.m) / s.s AS DECIMAL(38,12)), 4) AS DOUBLE) END AS z_price
FROM rows r
JOIN stats s USING (codpais, aniocampanaproceso, aniocampanaexpo, tipoarp, tipopersonalizacion, perfil, flagcarga)
