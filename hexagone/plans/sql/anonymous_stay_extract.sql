WITH people AS (
  SELECT Id_patient, Sexe AS sexe, CASE WHEN Age < 18 THEN '0-17' WHEN Age <= 35 THEN '18-35' WHEN Age <= 50 THEN '36-50'
         WHEN Age <= 65 THEN '51-65' ELSE '65+' END AS tranche_age
  FROM patient QUALIFY row_number() OVER (PARTITION BY Id_patient ORDER BY Date_maj DESC) = 1
),
stays AS (
  SELECT Id_patient, year(d) AS annee, sexe, tranche_age, substr(Code_diagnostic, 1, 3) AS categorie_diagnostic, duree_jours
  FROM (
    SELECT *, CASE WHEN regexp_full_match(date_entree, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_entree AS DATE) END AS d,
           CASE WHEN regexp_full_match(trim(Jour_Hospitalisation), '-?[0-9]+(\.[0-9]+)?')
                THEN try_cast(try_cast(trim(Jour_Hospitalisation) AS DECIMAL(38,0)) AS INTEGER) END AS duree_jours
    FROM (SELECT DISTINCT * FROM hospitalisation)) JOIN people USING (Id_patient)
  WHERE d IS NOT NULL
)
SELECT CAST(annee AS INTEGER) AS annee, sexe, tranche_age, categorie_diagnostic, duree_jours FROM stays s
WHERE (SELECT count(DISTINCT Id_patient) FROM stays o
       WHERE o.annee = s.annee AND o.tranche_age = s.tranche_age AND o.sexe IS NOT DISTINCT FROM s.sexe) >= 5
