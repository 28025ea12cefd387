WITH cur AS (
  SELECT * FROM consultation
  QUALIFY row_number() OVER (PARTITION BY Num_consultation ORDER BY Date_maj DESC) = 1
),
dim_patient AS (
  SELECT Id_patient AS id_patient, Nom AS nom, Prenom AS prenom, Sexe AS sexe, Age AS age,
         Groupe_sanguin AS groupe_sanguin, Ville AS ville, Code_postal AS code_postal, Pays AS pays,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(Date AS DATE) END AS date_naissance
  FROM patient
  QUALIFY row_number() OVER (PARTITION BY Id_patient ORDER BY Date_maj DESC) = 1
)
SELECT c.Num_consultation AS id_evenement, 'CONSULTATION' AS type_evenement,
  CASE WHEN c.Date BETWEEN DATE '2015-01-01' AND DATE '2024-12-31' THEN CAST(date_diff('day', DATE '2015-01-01', c.Date) + 1 AS INTEGER) END AS id_temps,
  c.Id_patient AS id_patient, c.Code_diag AS code_diag, c.Id_prof_sante AS id_professionnel,
  CAST(NULL AS VARCHAR) AS id_etablissement, c.Id_mut AS id_mutuelle, p.code_postal AS code_lieu,
  1 AS nombre_consultation, 0 AS nombre_hospitalisation, 0 AS nombre_deces, 0 AS duree_hospitalisation_jours,
  CAST(NULL AS DECIMAL(5,2)) AS score_satisfaction,
  CAST(coalesce(rx.n, 0) AS INTEGER) AS nombre_prescriptions,
  CAST((hour(CAST(c.Heure_fin AS TIME)) * 60 + minute(CAST(c.Heure_fin AS TIME)))
     - (hour(CAST(c.Heure_debut AS TIME)) * 60 + minute(CAST(c.Heure_debut AS TIME))) AS INTEGER) AS duree_consultation_minutes
FROM cur c
LEFT JOIN (SELECT Num_consultation, count(*) AS n FROM prescription GROUP BY Num_consultation) rx USING (Num_consultation)
LEFT JOIN dim_patient p ON p.id_patient = c.Id_patient
