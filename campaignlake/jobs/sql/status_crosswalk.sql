-- One local and corporate status per source status: each column's minimum as text.
SELECT pt_country, codstatus_sicc,
       min(codstatus) AS codstatus, min(desstatus) AS desstatus,
       min(codstatuscorp) AS codstatuscorp, min(desstatuscorp) AS desstatuscorp
FROM ({{latest_status_codes}})
WHERE codstatus_sicc IS NOT NULL
GROUP BY pt_country, codstatus_sicc
