SELECT 'patient' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM patient) AS row_count,
  (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE patient)) AS column_count,
  (SELECT string_agg(column_name, ', ') FROM (SELECT column_name FROM (DESCRIBE patient) LIMIT 3)) AS first_columns,
  CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'consultation' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM consultation) AS row_count,
  (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE consultation)) AS column_count,
  (SELECT string_agg(column_name, ', ') FROM (SELECT column_name FROM (DESCRIBE consultation) LIMIT 3)) AS first_columns,
  CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'prescription' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM prescription) AS row_count,
  (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE prescription)) AS column_count,
  (SELECT string_agg(column_name, ', ') FROM (SELECT column_name FROM (DESCRIBE prescription) LIMIT 3)) AS first_columns,
  CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'adher' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM adher) AS row_count,
  (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE adher)) AS column_count,
  (SELECT string_agg(column_name, ', ') FROM (SELECT column_name FROM (DESCRIBE adher) LIMIT 3)) AS first_columns,
  CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'professionnel_de_sante' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM professionnel_de_sante) AS row_count,
  (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE professionnel_de_sante)) AS column_count,
  (SELECT string_agg(column_name, ', ') FROM (SELECT column_name FROM (DESCRIBE professionnel_de_sante) LIMIT 3)) AS first_columns,
  CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'specialites' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM specialites) AS row_count,
  (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE specialites)) AS column_count,
  (SELECT string_agg(column_name, ', ') FROM (SELECT column_name FROM (DESCRIBE specialites) LIMIT 3)) AS first_columns,
  CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'diagnostic' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM diagnostic) AS row_count,
  (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE diagnostic)) AS column_count,
  (SELECT string_agg(column_name, ', ') FROM (SELECT column_name FROM (DESCRIBE diagnostic) LIMIT 3)) AS first_columns,
  CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'hospitalisation' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM hospitalisation) AS row_count,
  (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE hospitalisation)) AS column_count,
  (SELECT string_agg(column_name, ', ') FROM (SELECT column_name FROM (DESCRIBE hospitalisation) LIMIT 3)) AS first_columns,
  CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'deces' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM deces) AS row_count,
  (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE deces)) AS column_count,
  (SELECT string_agg(column_name, ', ') FROM (SELECT column_name FROM (DESCRIBE deces) LIMIT 3)) AS first_columns,
  CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'etablissement_sante' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM etablissement_sante) AS row_count,
  (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE etablissement_sante)) AS column_count,
  (SELECT string_agg(column_name, ', ') FROM (SELECT column_name FROM (DESCRIBE etablissement_sante) LIMIT 3)) AS first_columns,
  CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'professionnel_sante' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM professionnel_sante) AS row_count,
  (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE professionnel_sante)) AS column_count,
  (SELECT string_agg(column_name, ', ') FROM (SELECT column_name FROM (DESCRIBE professionnel_sante) LIMIT 3)) AS first_columns,
  CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'recueil' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM recueil) AS row_count,
  (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE recueil)) AS column_count,
  (SELECT string_agg(column_name, ', ') FROM (SELECT column_name FROM (DESCRIBE recueil) LIMIT 3)) AS first_columns,
  CAST(NULL AS VARCHAR) AS error
