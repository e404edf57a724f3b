-- The typed status dimension.
SELECT pt_country, codpais,
       CASE WHEN regexp_full_match(trim(codstatus), '[+-]?[0-9]+') THEN TRY_CAST(trim(codstatus) AS INTEGER) END AS codstatus,
       desstatus,
       CASE WHEN regexp_full_match(trim(codstatuscorp), '[+-]?[0-9]+') THEN TRY_CAST(trim(codstatuscorp) AS INTEGER) END AS codstatuscorp,
       desstatuscorp,
       CASE WHEN regexp_full_match(trim(codstatus_sicc), '[+-]?[0-9]+') THEN TRY_CAST(trim(codstatus_sicc) AS INTEGER) END AS codstatus_sicc,
       desstatus_sicc
FROM ({{latest_status_codes}})
