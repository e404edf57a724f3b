-- Per run: total, top, forced and free slots; runs with negative free slots get no row.
WITH slots AS (
    SELECT codpais, aniocampanaproceso, aniocampanaexpo, tipoarp, tipopersonalizacion, perfil, flagcarga,
           coalesce(max(espacios), 0) AS total_slots, coalesce(max(espaciostop), 0) AS top_slots
    FROM offer_params GROUP BY ALL
),
forced AS (
    SELECT codpais, aniocampanaproceso, aniocampanaexpo, tipoarp, tipopersonalizacion, perfil, flagcarga,
           max(vinculoespacio) AS forced_slots
    FROM slot_rules WHERE tipoforzado = 1 GROUP BY ALL
)
SELECT s.codpais, s.aniocampanaproceso, s.aniocampanaexpo, s.tipoarp, s.tipopersonalizacion, s.perfil,
       s.flagcarga, s.total_slots, s.top_slots, coalesce(f.forced_slots, 0) AS forced_slots,
       s.total_slots - coalesce(f.forced_slots, 0) - s.top_slots AS free_slots
FROM slots s
LEFT JOIN forced f USING (codpais, aniocampanaproceso, aniocampanaexpo, tipoarp, tipopersonalizacion, perfil, flagcarga)
WHERE s.total_slots - coalesce(f.forced_slots, 0) - s.top_slots >= 0
