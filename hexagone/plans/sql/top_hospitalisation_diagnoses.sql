WITH stays AS (
  SELECT *, CASE WHEN regexp_full_match(date_entree, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_entree AS DATE) END AS d FROM (SELECT DISTINCT * FROM hospitalisation)
  WHERE CASE WHEN regexp_full_match(date_entree, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_entree AS DATE) END IS NOT NULL
),
dim_diagnostic AS (
  SELECT DISTINCT Code_diag AS code_diag, Diagnostic AS diagnostic, substr(Code_diag, 1, 3) AS categorie_diagnostic
  FROM diagnostic WHERE Code_diag IS NOT NULL
)
SELECT diagnostic, n AS nombre_hospitalisations, CASE WHEN (sum(n) OVER ()) > 0 THEN ((CAST(n AS BIGINT) * 20000 + (sum(n) OVER ())) // (2 * (sum(n) OVER ()))) / 100.0 END AS pourcentage FROM (
  SELECT l.diagnostic, CAST(count(*) AS BIGINT) AS n FROM stays x
  LEFT JOIN (SELECT code_diag, max(diagnostic) AS diagnostic FROM dim_diagnostic GROUP BY code_diag) l ON l.code_diag = x.Code_diagnostic
  WHERE x.d BETWEEN DATE '2019-01-01' AND DATE '2020-12-31' GROUP BY 1)
ORDER BY n DESC, diagnostic NULLS LAST LIMIT 10
