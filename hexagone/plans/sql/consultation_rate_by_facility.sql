WITH cur AS (
  SELECT * FROM consultation
  QUALIFY row_number() OVER (PARTITION BY Num_consultation ORDER BY Date_maj DESC) = 1
),
dim_facility AS (
  SELECT DISTINCT identifiant_organisation, raison_sociale_site AS raison_sociale, adresse, commune, code_postal, pays,
         finess_etablissement_juridique AS finess
  FROM etablissement_sante WHERE identifiant_organisation IS NOT NULL
)
SELECT f.raison_sociale AS nom_etablissement, CAST(count(*) AS BIGINT) AS nombre_consultations,
  CAST(count(DISTINCT c.Id_patient) AS BIGINT) AS patients_uniques, CASE WHEN (count(DISTINCT c.Id_patient)) > 0 THEN ((CAST(count(*) AS BIGINT) * 20000 + (count(DISTINCT c.Id_patient))) // (2 * (count(DISTINCT c.Id_patient)))) / 100.0 END AS taux_consultation
FROM cur c JOIN dim_facility f ON f.identifiant_organisation = c.Id_etablissement WHERE c.Date BETWEEN DATE '2019-01-01' AND DATE '2020-12-31' GROUP BY 1 ORDER BY 2 DESC, 1
