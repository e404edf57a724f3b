-- Calendar facts of each valid campaign label among current status rows (P = 202317).
WITH labels AS (
    SELECT DISTINCT aniocampana,
           CAST(substr(aniocampana, 1, 4) AS INTEGER) * 18 + CAST(substr(aniocampana, 5, 2) AS INTEGER) - 1 AS ordinal
    FROM ({{latest_status}})
    WHERE regexp_full_match(aniocampana, '[0-9]{6}')
      AND CAST(substr(aniocampana, 5, 2) AS INTEGER) BETWEEN 1 AND 18
)
SELECT aniocampana, ordinal,
       lpad(CAST((ordinal - 1) // 18 AS VARCHAR), 4, '0') || lpad(CAST((ordinal - 1) % 18 + 1 AS VARCHAR), 2, '0') AS prev_campaign,
       lpad(CAST((ordinal + 1) // 18 AS VARCHAR), 4, '0') || lpad(CAST((ordinal + 1) % 18 + 1 AS VARCHAR), 2, '0') AS next_campaign,
       lpad(CAST((ordinal - 36) // 18 AS VARCHAR), 4, '0') || lpad(CAST((ordinal - 36) % 18 + 1 AS VARCHAR), 2, '0') AS minus_36,
       (2023 * 18 + 17 - 1) - ordinal AS diff_to_p
FROM labels
