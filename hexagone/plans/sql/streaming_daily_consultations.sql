WITH cur AS (
  SELECT * FROM consultation
  QUALIFY row_number() OVER (PARTITION BY Num_consultation ORDER BY Date_maj DESC) = 1
)
SELECT Date, substr(Code_diag, 1, 3) AS categorie_diagnostic, CAST(count(*) AS BIGINT) AS consultations FROM cur GROUP BY 1, 2
