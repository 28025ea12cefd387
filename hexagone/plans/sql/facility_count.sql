WITH dim_facility AS (
  SELECT DISTINCT identifiant_organisation, raison_sociale_site AS raison_sociale, adresse, commune, code_postal, pays,
         finess_etablissement_juridique AS finess
  FROM etablissement_sante WHERE identifiant_organisation IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS total FROM dim_facility
