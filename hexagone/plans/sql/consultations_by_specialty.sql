WITH cur AS (
  SELECT * FROM consultation
  QUALIFY row_number() OVER (PARTITION BY Num_consultation ORDER BY Date_maj DESC) = 1
)
SELECT s.Specialite AS profession, CAST(count(*) AS BIGINT) AS total_consultations, CAST(count(DISTINCT c.Id_patient) AS BIGINT) AS patients_uniques
FROM cur c JOIN professionnel_de_sante o ON o.Identifiant = c.Id_prof_sante JOIN specialites s ON s.Code_specialite = o.Code_specialite
WHERE s.Specialite IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
