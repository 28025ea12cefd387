SELECT Id_patient AS id_patient, CAST(count(*) AS BIGINT) AS lignes,
  CAST(count(DISTINCT (Id_patient, Nom, Prenom, Sexe, Age, Groupe_sanguin, Ville, Code_postal, Pays, Date, Date_maj)) AS BIGINT) AS versions,
  CAST(count(DISTINCT Ville) AS BIGINT) AS villes, max(Date_maj) AS derniere_maj
FROM patient GROUP BY 1 HAVING count(*) > 1
