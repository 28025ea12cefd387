WITH described AS (
  SELECT Id_mut AS id_mut, count(*) AS lignes FROM (SELECT DISTINCT * FROM mutuelle) WHERE Id_mut IS NOT NULL GROUP BY 1
),
consulted AS (
  SELECT Id_mut FROM consultation QUALIFY row_number() OVER (PARTITION BY Num_consultation ORDER BY Date_maj DESC) = 1
),
stayed AS (
  SELECT a.Id_mut FROM (SELECT DISTINCT * FROM hospitalisation) h JOIN (SELECT DISTINCT Id_patient FROM patient) USING (Id_patient)
  JOIN (SELECT DISTINCT Id_patient, Id_mut FROM adher) a USING (Id_patient)
  WHERE regexp_full_match(date_entree, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date_entree AS DATE) IS NOT NULL
),
named AS (
  SELECT Id_mut AS id_mut, count(*) AS evenements FROM (SELECT * FROM consulted UNION ALL SELECT * FROM stayed)
  WHERE Id_mut IS NOT NULL GROUP BY 1
)
SELECT id_mut, coalesce(lignes, 0) AS lignes, coalesce(evenements, 0) AS evenements,
       CASE WHEN lignes IS NULL THEN 'missing' WHEN lignes > 1 THEN 'conflict' ELSE 'ok' END AS statut
FROM described FULL JOIN named USING (id_mut)
