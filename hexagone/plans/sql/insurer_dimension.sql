SELECT DISTINCT Id_mut AS id_mut, Nom AS nom, Adresse AS adresse FROM mutuelle WHERE Id_mut IS NOT NULL
