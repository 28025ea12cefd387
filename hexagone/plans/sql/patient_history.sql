SELECT Id_patient, Nom, Prenom, Sexe, Age, Groupe_sanguin, Ville, Code_postal, Pays, Date, Date_maj AS valide_du, valide_au,
       valide_au IS NULL AS courant
FROM (SELECT DISTINCT * FROM patient) LEFT JOIN (
  SELECT a.Id_patient, a.Date_maj, min(b.Date_maj) AS valide_au
  FROM patient a JOIN patient b ON a.Id_patient = b.Id_patient AND b.Date_maj > a.Date_maj GROUP BY 1, 2
) USING (Id_patient, Date_maj)
