SELECT d AS date_entree, CAST(count(*) AS BIGINT) AS admissions FROM (
  SELECT DISTINCT Id_hospitalisation, CASE WHEN regexp_full_match(date_entree, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_entree AS DATE) END AS d FROM hospitalisation WHERE CASE WHEN regexp_full_match(date_entree, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_entree AS DATE) END IS NOT NULL)
GROUP BY 1
