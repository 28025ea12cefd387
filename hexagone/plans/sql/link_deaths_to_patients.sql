WITH dim_patient AS (
  SELECT Id_patient AS id_patient, Nom AS nom, Prenom AS prenom, Sexe AS sexe, Age AS age,
         Groupe_sanguin AS groupe_sanguin, Ville AS ville, Code_postal AS code_postal, Pays AS pays,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(Date AS DATE) END AS date_naissance
  FROM patient
  QUALIFY row_number() OVER (PARTITION BY Id_patient ORDER BY Date_maj DESC) = 1
)
SELECT d.nom, d.prenom, d.date_naissance, d.date_deces, d.code_lieu_deces, d.sexe, p.id_patient
FROM (SELECT DISTINCT * FROM deces) d JOIN dim_patient p
  ON upper(trim(d.nom)) = upper(trim(p.nom)) AND upper(trim(d.prenom)) = upper(trim(p.prenom))
 AND CASE WHEN regexp_full_match(d.date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(d.date_naissance AS DATE) END = p.date_naissance
