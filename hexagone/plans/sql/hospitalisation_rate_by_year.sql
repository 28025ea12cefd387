WITH stays AS (
  SELECT *, CASE WHEN regexp_full_match(date_entree, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_entree AS DATE) END AS d FROM (SELECT DISTINCT * FROM hospitalisation)
  WHERE CASE WHEN regexp_full_match(date_entree, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_entree AS DATE) END IS NOT NULL
)
SELECT CAST(year(d) AS INTEGER) AS annee, CAST(count(*) AS BIGINT) AS total_hospitalisations,
  CAST(count(DISTINCT Id_patient) AS BIGINT) AS patients_uniques, CASE WHEN (count(DISTINCT Id_patient)) > 0 THEN ((CAST(count(*) AS BIGINT) * 20000 + (count(DISTINCT Id_patient))) // (2 * (count(DISTINCT Id_patient)))) / 100.0 END AS taux_hospitalisation
FROM stays WHERE d BETWEEN DATE '2019-01-01' AND DATE '2020-12-31' GROUP BY 1 ORDER BY 1
