-- Per offered product of run PE/OPT/N: shares of steady and unsteady new sellers
-- buying it within two campaigns of their transition, and the lift.
WITH offers AS (
    SELECT DISTINCT codtactica, trim(codcuc) AS cuc FROM offer_params
    WHERE codpais = 'PE' AND aniocampanaproceso = '202317' AND aniocampanaexpo = '202318'
      AND tipopersonalizacion = 'OPT' AND tipoarp = 'N' AND perfil = 'X' AND flagcarga = 1
      AND preciooferta > 0
),
types AS (
    SELECT pt_country, codtipooferta FROM ({{latest_offer_types}})
    WHERE codtipoprofit = '01' AND codtipooferta NOT IN ('030', '040', '051')
),
catalog AS (SELECT DISTINCT aniocampana, codproducto, codtipooferta FROM ({{latest_catalog}}) WHERE pt_country = 'pe'),
items AS (SELECT codsap, trim(cuc) AS cuc FROM ({{latest_products}})),
lines AS (
    SELECT DISTINCT l.codebelista, i.cuc,
           CAST(substr(l.aniocampana, 1, 4) AS INTEGER) * 18 + CAST(substr(l.aniocampana, 5, 2) AS INTEGER) - 1 AS o
    FROM ({{typed_lines}}) l
    JOIN items i ON i.codsap = trim(l.codproducto)
    WHERE l.pt_country = 'pe' AND l.aniocampana BETWEEN '202218' AND '202317'
      AND l.aniocampana = l.aniocampanaref AND l.realvtamnneto > 0
      AND EXISTS (SELECT 1 FROM types t WHERE t.pt_country = l.pt_country AND t.codtipooferta = l.codtipooferta)
      AND EXISTS (SELECT 1 FROM catalog c WHERE c.aniocampana = l.aniocampana AND c.codproducto = l.codproducto
                                            AND c.codtipooferta = l.codtipooferta)
      AND i.cuc IN (SELECT cuc FROM offers)
),
t AS (
    SELECT codebelista, transition_class,
           CAST(substr(transition_campaign, 1, 4) AS INTEGER) * 18 + CAST(substr(transition_campaign, 5, 2) AS INTEGER) - 1 AS o
    FROM ({{cohort_transition}}) WHERE pt_country = 'pe'
),
sizes AS (
    SELECT count(*) FILTER (WHERE transition_class = 'steady') AS cn,
           count(*) FILTER (WHERE transition_class = 'unsteady') AS un
    FROM t
),
buyers AS (
    SELECT cuc,
           count(DISTINCT t.codebelista) FILTER (WHERE t.transition_class = 'steady') AS c,
           count(DISTINCT t.codebelista) FILTER (WHERE t.transition_class = 'unsteady') AS u
    FROM lines l JOIN t ON t.codebelista = l.codebelista AND l.o BETWEEN t.o AND t.o + 2
    GROUP BY cuc
),
shares AS (
    SELECT o.codtactica, o.cuc,
           CASE WHEN z.cn > 0 THEN coalesce(b.c, 0) / z.cn ELSE 0.0 END AS steady_share,
           CASE WHEN z.un > 0 THEN coalesce(b.u, 0) / z.un ELSE 0.0 END AS unsteady_share
    FROM offers o LEFT JOIN buyers b USING (cuc) CROSS JOIN sizes z
)
SELECT codtactica, cuc, CAST(steady_share AS DOUBLE) AS steady_share, CAST(unsteady_share AS DOUBLE) AS unsteady_share,
       CASE WHEN unsteady_share = 0 THEN 0.0
            ELSE (steady_share / unsteady_share) * (steady_share + unsteady_share) / 2 END AS lift
FROM shares
