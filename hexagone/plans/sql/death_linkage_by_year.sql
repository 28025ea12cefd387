WITH deaths AS (
  SELECT * FROM (
    SELECT *, CASE WHEN regexp_full_match(date_deces, '[0-9]{4}') THEN make_date(CAST(date_deces AS INTEGER), 1, 1)
                   ELSE CASE WHEN regexp_full_match(date_deces, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_deces AS DATE) END END AS d
    FROM (SELECT DISTINCT * FROM deces))
  WHERE d IS NOT NULL
),
dim_patient AS (
  SELECT Id_patient AS id_patient, Nom AS nom, Prenom AS prenom, Sexe AS sexe, Age AS age,
         Groupe_sanguin AS groupe_sanguin, Ville AS ville, Code_postal AS code_postal, Pays AS pays,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(Date AS DATE) END AS date_naissance
  FROM patient
  QUALIFY row_number() OVER (PARTITION BY Id_patient ORDER BY Date_maj DESC) = 1
)
SELECT annee, deces, deces_lies, CASE WHEN (deces) > 0 THEN ((CAST(deces_lies AS BIGINT) * 20000 + (deces)) // (2 * (deces))) / 100.0 END AS taux_liaison FROM (
  SELECT CAST(year(d) AS INTEGER) AS annee, CAST(count(*) AS BIGINT) AS deces,
    CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_patient p WHERE upper(trim(x.nom)) = upper(trim(p.nom))
        AND upper(trim(x.prenom)) = upper(trim(p.prenom)) AND CASE WHEN regexp_full_match(x.date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(x.date_naissance AS DATE) END = p.date_naissance)) AS BIGINT) AS deces_lies
  FROM deaths x GROUP BY 1) ORDER BY 1
