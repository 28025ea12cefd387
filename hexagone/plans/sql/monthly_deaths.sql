WITH deaths AS (
  SELECT * FROM (
    SELECT *, CASE WHEN regexp_full_match(date_deces, '[0-9]{4}') THEN make_date(CAST(date_deces AS INTEGER), 1, 1)
                   ELSE CASE WHEN regexp_full_match(date_deces, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_deces AS DATE) END END AS d
    FROM (SELECT DISTINCT * FROM deces))
  WHERE d IS NOT NULL
)
SELECT CAST(year(d) AS INTEGER) AS annee, CAST(month(d) AS INTEGER) AS mois, CAST(count(*) AS BIGINT) AS nombre_deces FROM deaths WHERE d BETWEEN DATE '2019-01-01' AND DATE '2020-12-31' GROUP BY 1, 2 ORDER BY 1, 2
