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
),
h_events AS (
  SELECT p.id_patient, s.Code_diagnostic AS code_diag, s.d, p.code_postal AS code_lieu, a.Id_mut AS id_mutuelle,
         CASE WHEN regexp_full_match(trim(s.Jour_Hospitalisation), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(try_cast(trim(s.Jour_Hospitalisation) AS DECIMAL(38,0)) AS INTEGER) END AS duree, 1 AS nombre_hospitalisation
  FROM stays s
  LEFT JOIN dim_patient p ON s.Id_patient = p.id_patient
  LEFT JOIN (SELECT DISTINCT Id_patient, Id_mut FROM adher) a ON a.Id_patient = p.id_patient
  WHERE s.d BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'
)
SELECT d AS Date, CAST(sum(nombre_hospitalisation) AS BIGINT) AS hospitalisations FROM h_events WHERE d BETWEEN DATE '2019-01-01' AND DATE '2020-12-31' GROUP BY d ORDER BY d
