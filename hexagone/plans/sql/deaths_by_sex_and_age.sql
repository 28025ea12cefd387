WITH deaths AS (
  SELECT * FROM (
    SELECT *, CASE WHEN regexp_full_match(date_deces, '[0-9]{4}') THEN make_date(CAST(date_deces AS INTEGER), 1, 1)
                   ELSE CASE WHEN regexp_full_match(date_deces, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_deces AS DATE) END END AS d
    FROM (SELECT DISTINCT * FROM deces))
  WHERE d IS NOT NULL
)
SELECT sexe, CASE WHEN (year(d) - year(CASE WHEN regexp_full_match(date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_naissance AS DATE) END) - CASE WHEN month(d) < month(CASE WHEN regexp_full_match(date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_naissance AS DATE) END) OR (month(d) = month(CASE WHEN regexp_full_match(date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_naissance AS DATE) END) AND day(d) < day(CASE WHEN regexp_full_match(date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_naissance AS DATE) END)) THEN 1 ELSE 0 END) < 18 THEN '0-17' WHEN (year(d) - year(CASE WHEN regexp_full_match(date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_naissance AS DATE) END) - CASE WHEN month(d) < month(CASE WHEN regexp_full_match(date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_naissance AS DATE) END) OR (month(d) = month(CASE WHEN regexp_full_match(date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_naissance AS DATE) END) AND day(d) < day(CASE WHEN regexp_full_match(date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_naissance AS DATE) END)) THEN 1 ELSE 0 END) <= 35 THEN '18-35' WHEN (year(d) - year(CASE WHEN regexp_full_match(date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_naissance AS DATE) END) - CASE WHEN month(d) < month(CASE WHEN regexp_full_match(date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_naissance AS DATE) END) OR (month(d) = month(CASE WHEN regexp_full_match(date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_naissance AS DATE) END) AND day(d) < day(CASE WHEN regexp_full_match(date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_naissance AS DATE) END)) THEN 1 ELSE 0 END) <= 50 THEN '36-50' WHEN (year(d) - year(CASE WHEN regexp_full_match(date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_naissance AS DATE) END) - CASE WHEN month(d) < month(CASE WHEN regexp_full_match(date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_naissance AS DATE) END) OR (month(d) = month(CASE WHEN regexp_full_match(date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_naissance AS DATE) END) AND day(d) < day(CASE WHEN regexp_full_match(date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_naissance AS DATE) END)) THEN 1 ELSE 0 END) <= 65 THEN '51-65' ELSE '65+' END AS tranche_age, CAST(count(*) AS BIGINT) AS nombre_deces
FROM deaths WHERE d BETWEEN DATE '2019-01-01' AND DATE '2020-12-31' GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2
