WITH cur AS (
  SELECT * FROM consultation
  QUALIFY row_number() OVER (PARTITION BY Num_consultation ORDER BY Date_maj DESC) = 1
)
SELECT s.Specialite AS specialite, CAST(count(*) AS BIGINT) AS consultations, CAST(avg(x.m) AS DOUBLE) AS duree_moyenne,
  CAST(min(x.m) AS INTEGER) AS duree_min, CAST(max(x.m) AS INTEGER) AS duree_max, CAST(stddev_samp(x.m) AS DOUBLE) AS duree_ecart_type
FROM (SELECT Id_prof_sante, (hour(CAST(Heure_fin AS TIME)) * 60 + minute(CAST(Heure_fin AS TIME)))
        - (hour(CAST(Heure_debut AS TIME)) * 60 + minute(CAST(Heure_debut AS TIME))) AS m FROM cur) x
JOIN professionnel_de_sante o ON o.Identifiant = x.Id_prof_sante JOIN specialites s ON s.Code_specialite = o.Code_specialite
WHERE s.Specialite IS NOT NULL AND x.m IS NOT NULL GROUP BY 1
