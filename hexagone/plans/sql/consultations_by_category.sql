WITH cur AS (
  SELECT * FROM consultation
  QUALIFY row_number() OVER (PARTITION BY Num_consultation ORDER BY Date_maj DESC) = 1
),
c_events AS (
  SELECT c.Num_consultation, c.Id_patient AS id_patient, c.Code_diag AS code_diag, c.Date AS d, 1 AS nombre_consultation
  FROM cur c WHERE c.Date BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'
),
dim_diagnostic AS (
  SELECT DISTINCT Code_diag AS code_diag, Diagnostic AS diagnostic, substr(Code_diag, 1, 3) AS categorie_diagnostic
  FROM diagnostic WHERE Code_diag IS NOT NULL
)
SELECT substr(code_diag, 1, 3) AS categorie_diagnostic, CAST(sum(nombre_consultation) AS BIGINT) AS total_consultations,
  CAST(count(DISTINCT id_patient) AS BIGINT) AS patients_uniques
FROM c_events WHERE d BETWEEN DATE '2019-01-01' AND DATE '2020-12-31' AND code_diag IN (SELECT code_diag FROM dim_diagnostic)
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 15
