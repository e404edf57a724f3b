-- The typed invoice-header dimension.
SELECT pt_country, pt_country AS codpais, aniocampana, nrodocumento AS nrofactura, codebelista,
       codterritorio, codacceso, codcanalventa, codtipodocumento, canalingreso,
       CASE WHEN regexp_full_match(trim(flagordenanulado), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(flagordenanulado) AS INTEGER) END AS flagordenanulado,
       CASE WHEN regexp_full_match(trim(flagprol), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(flagprol) AS INTEGER) END AS flagprol,
       CASE WHEN regexp_full_match(trim(realvtamnfactura), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(realvtamnfactura) AS DECIMAL(15,5)) END AS realvtamnfactura,
       CASE WHEN regexp_full_match(trim(saldobanco), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(saldobanco) AS DECIMAL(15,5)) END AS saldobanco,
       CASE WHEN regexp_full_match(substr(fechaemisiondocumento, 1, 8), '[0-9]{8}')
            THEN CAST(try_strptime(substr(fechaemisiondocumento, 1, 8), '%Y%m%d') AS TIMESTAMP) END
            AS fechaemisionfactura
FROM ({{latest_invoices}})
