-- Current invoice headers: the newest batch stamp per (country, campaign, invoice).
SELECT *
FROM invoice_feed
QUALIFY row_number() OVER (
    PARTITION BY pt_country, aniocampana, nrodocumento
    ORDER BY CAST(pt_year AS BIGINT) DESC, CAST(pt_month AS BIGINT) DESC,
             CAST(pt_day AS BIGINT) DESC, CAST(pt_secs AS BIGINT) DESC,
             codebelista NULLS FIRST, codterritorio NULLS FIRST, codacceso NULLS FIRST,
             codcanalventa NULLS FIRST, codtipodocumento NULLS FIRST, canalingreso NULLS FIRST,
             flagordenanulado NULLS FIRST, flagprol NULLS FIRST, realvtamnfactura NULLS FIRST,
             saldobanco NULLS FIRST, fechaemisiondocumento NULLS FIRST
) = 1
