SELECT 'hospitalisation' AS source, CAST(count(*) AS BIGINT) AS rows_read, CAST(6 AS INTEGER) AS column_count FROM hospitalisation
UNION ALL
SELECT 'deces' AS source, CAST(count(*) AS BIGINT) AS rows_read, CAST(6 AS INTEGER) AS column_count FROM deces
UNION ALL
SELECT 'etablissement_sante' AS source, CAST(count(*) AS BIGINT) AS rows_read, CAST(8 AS INTEGER) AS column_count FROM etablissement_sante
UNION ALL
SELECT 'professionnel_sante' AS source, CAST(count(*) AS BIGINT) AS rows_read, CAST(10 AS INTEGER) AS column_count FROM professionnel_sante
UNION ALL
SELECT 'recueil' AS source, CAST(count(*) AS BIGINT) AS rows_read, CAST(24 AS INTEGER) AS column_count FROM recueil
