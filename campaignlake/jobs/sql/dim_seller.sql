-- The seller dimension at 2024-01-15: master data, age, mobile flag, first web order
-- and e-mail validation.
WITH s AS (
    SELECT *,
           CASE WHEN regexp_full_match(substr(fechanacimiento, 1, 8), '[0-9]{8}')
                THEN CAST(try_strptime(substr(fechanacimiento, 1, 8), '%Y%m%d') AS TIMESTAMP) END AS birth,
           CASE WHEN regexp_full_match(substr(fecharegistro, 1, 8), '[0-9]{8}')
                THEN CAST(try_strptime(substr(fecharegistro, 1, 8), '%Y%m%d') AS TIMESTAMP) END AS registered
    FROM ({{latest_sellers}})
)
SELECT s.pt_country, s.pt_country AS codpais, s.codebelista, s.aniocampanaingreso,
       s.aniocampanaprimerpedido, w.aniocampanaprimerpedidoweb, s.desnombre, s.desapepaterno,
       s.desapematerno, s.tipodocidentidad, s.docidentidad, s.desdireccion, s.desestadocivil,
       s.correoelectronico, s.telefonomovil, s.birth AS fechanacimiento,
       s.registered AS fecharegistro,
       CAST(trunc(date_diff('day', CAST(s.birth AS DATE), DATE '2024-01-15') / 365) AS INTEGER) AS edad,
       CASE WHEN coalesce(s.telefonomovil, '') <> '' THEN 1 ELSE 0 END AS flagcelular,
       e.flagcorreovalidado, e.aniocampanacorreovalidado
FROM s
LEFT JOIN ({{first_web_order}}) w ON w.pt_country = s.pt_country AND w.codebelista = s.codebelista
LEFT JOIN ({{email_validation}}) e ON e.pt_country = s.pt_country AND e.codebelista = s.codebelista
