SELECT *, CASE WHEN CASE WHEN regexp_full_match(date_entree, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_entree AS DATE) END IS NULL THEN 'date' ELSE 'length' END AS reason
FROM hospitalisation
WHERE CASE WHEN regexp_full_match(date_entree, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_entree AS DATE) END IS NULL
   OR (Jour_Hospitalisation IS NOT NULL AND NOT regexp_full_match(trim(Jour_Hospitalisation), '-?[0-9]+(\.[0-9]+)?'))
