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
SELECT CASE WHEN p.age < 18 THEN '0-17' WHEN p.age <= 35 THEN '18-35' WHEN p.age <= 50 THEN '36-50' WHEN p.age <= 65 THEN '51-65' ELSE '65+' END AS tranche_age, CAST(count(*) AS BIGINT) AS nombre_hospitalisations
FROM stays s LEFT JOIN dim_patient p ON p.id_patient = s.Id_patient WHERE s.d BETWEEN DATE '2019-01-01' AND DATE '2020-12-31' GROUP BY 1 ORDER BY 1
