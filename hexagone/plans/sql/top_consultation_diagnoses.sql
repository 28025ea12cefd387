WITH cur AS (
  SELECT * FROM consultation
  QUALIFY row_number() OVER (PARTITION BY Num_consultation ORDER BY Date_maj DESC) = 1
),
dim_diagnostic AS (
  SELECT DISTINCT Code_diag AS code_diag, Diagnostic AS diagnostic, substr(Code_diag, 1, 3) AS categorie_diagnostic
  FROM diagnostic WHERE Code_diag IS NOT NULL
)
SELECT diagnostic, n AS nombre_consultations, CASE WHEN (sum(n) OVER ()) > 0 THEN ((CAST(n AS BIGINT) * 20000 + (sum(n) OVER ())) // (2 * (sum(n) OVER ()))) / 100.0 END AS pourcentage FROM (
  SELECT l.diagnostic, CAST(count(*) AS BIGINT) AS n FROM cur x
  LEFT JOIN (SELECT code_diag, max(diagnostic) AS diagnostic FROM dim_diagnostic GROUP BY code_diag) l ON l.code_diag = x.Code_diag
  WHERE x.Date BETWEEN DATE '2019-01-01' AND DATE '2020-12-31' GROUP BY 1)
ORDER BY n DESC, diagnostic NULLS LAST LIMIT 10
