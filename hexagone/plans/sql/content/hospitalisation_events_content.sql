WITH stays AS (
  SELECT *, CASE WHEN regexp_full_match(date_entree, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_entree AS DATE) END AS d FROM (SELECT DISTINCT * FROM hospitalisation)
  WHERE CASE WHEN regexp_full_match(date_entree, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_entree AS DATE) END IS NOT NULL
),
dim_patient AS (
  SELECT Id_patient AS id_patient, Nom AS nom, Prenom AS prenom, Sexe AS sexe, Age AS age,
         Groupe_sanguin AS groupe_sanguin, Ville AS ville, Code_postal AS code_postal, Pays AS pays,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(Date AS DATE) END AS date_naissance
  FROM patient
  QUALIFY row_number() OVER (PARTITION BY Id_patient ORDER BY Date_maj DESC) = 1
)
SELECT 'HOSPITALISATION' AS type_evenement, CASE WHEN s.d BETWEEN DATE '2015-01-01' AND DATE '2024-12-31' THEN CAST(date_diff('day', DATE '2015-01-01', s.d) + 1 AS INTEGER) END AS id_temps, p.id_patient AS id_patient, s.Code_diagnostic AS code_diag,
  CAST(NULL AS VARCHAR) AS id_professionnel, CAST(NULL AS VARCHAR) AS id_etablissement, a.Id_mut AS id_mutuelle,
  p.code_postal AS code_lieu, 0 AS nombre_consultation, 1 AS nombre_hospitalisation, 0 AS nombre_deces,
  CASE WHEN regexp_full_match(trim(s.Jour_Hospitalisation), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(try_cast(trim(s.Jour_Hospitalisation) AS DECIMAL(38,0)) AS INTEGER) END AS duree_hospitalisation_jours, CAST(NULL AS DECIMAL(5,2)) AS score_satisfaction, 0 AS nombre_prescriptions,
  0 AS duree_consultation_minutes
FROM stays s
LEFT JOIN dim_patient p ON s.Id_patient = p.id_patient
LEFT JOIN (SELECT DISTINCT Id_patient, Id_mut FROM adher) a ON a.Id_patient = p.id_patient
