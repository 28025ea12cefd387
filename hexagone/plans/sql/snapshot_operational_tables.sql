SELECT 'patient' AS table_name, 'success' AS status, CAST(count(*) AS BIGINT) AS row_count FROM patient
UNION ALL
SELECT 'consultation' AS table_name, 'success' AS status, CAST(count(*) AS BIGINT) AS row_count FROM consultation
UNION ALL
SELECT 'prescription' AS table_name, 'success' AS status, CAST(count(*) AS BIGINT) AS row_count FROM prescription
UNION ALL
SELECT 'adher' AS table_name, 'success' AS status, CAST(count(*) AS BIGINT) AS row_count FROM adher
UNION ALL
SELECT 'professionnel_de_sante' AS table_name, 'success' AS status, CAST(count(*) AS BIGINT) AS row_count FROM professionnel_de_sante
UNION ALL
SELECT 'specialites' AS table_name, 'success' AS status, CAST(count(*) AS BIGINT) AS row_count FROM specialites
UNION ALL
SELECT 'diagnostic' AS table_name, 'success' AS status, CAST(count(*) AS BIGINT) AS row_count FROM diagnostic
