WITH cur AS (
  SELECT * FROM consultation
  QUALIFY row_number() OVER (PARTITION BY Num_consultation ORDER BY Date_maj DESC) = 1
)
SELECT c.Id_mut AS id_mutuelle, CAST(count(*) AS BIGINT) AS consultations,
  CAST(count(DISTINCT c.Id_patient) AS BIGINT) AS patients_uniques, CAST(sum(coalesce(rx.n, 0)) AS BIGINT) AS prescriptions,
  CAST(avg((hour(CAST(c.Heure_fin AS TIME)) * 60 + minute(CAST(c.Heure_fin AS TIME)))
     - (hour(CAST(c.Heure_debut AS TIME)) * 60 + minute(CAST(c.Heure_debut AS TIME)))) AS DOUBLE) AS duree_moyenne
FROM cur c LEFT JOIN (SELECT Num_consultation, count(*) AS n FROM prescription GROUP BY 1) rx USING (Num_consultation)
WHERE c.Date BETWEEN DATE '2019-01-01' AND DATE '2020-12-31'
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
