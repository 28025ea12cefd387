WITH stays AS (
  SELECT etablissement_id,
         CASE WHEN regexp_full_match(date_entree, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_entree AS DATE) END AS d,
         CASE WHEN regexp_full_match(trim(Jour_Hospitalisation), '-?[0-9]+(\.[0-9]+)?')
              THEN try_cast(try_cast(trim(Jour_Hospitalisation) AS DECIMAL(38,0)) AS INTEGER) END AS n
  FROM (SELECT DISTINCT * FROM hospitalisation)
),
days AS (SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2020-12-31', INTERVAL 1 DAY)) AS DATE) AS jour)
SELECT etablissement_id, jour, count(*) AS lits_occupes
FROM days JOIN stays ON d <= jour AND date_diff('day', d, jour) < n
GROUP BY 1, 2
