WITH stays AS (
  SELECT *, CASE WHEN regexp_full_match(date_entree, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_entree AS DATE) END AS d FROM (SELECT DISTINCT * FROM hospitalisation)
  WHERE CASE WHEN regexp_full_match(date_entree, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_entree AS DATE) END IS NOT NULL
),
deaths AS (
  SELECT * FROM (
    SELECT *, CASE WHEN regexp_full_match(date_deces, '[0-9]{4}') THEN make_date(CAST(date_deces AS INTEGER), 1, 1)
                   ELSE CASE WHEN regexp_full_match(date_deces, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_deces AS DATE) END END AS d
    FROM (SELECT DISTINCT * FROM deces))
  WHERE d IS NOT NULL
)
SELECT 'Hospitalisations' AS metrique, CAST(count(*) AS BIGINT) AS valeur FROM stays WHERE d BETWEEN DATE '2019-01-01' AND DATE '2020-12-31'
UNION ALL SELECT 'Décès', CAST(count(*) AS BIGINT) FROM deaths WHERE d BETWEEN DATE '2019-01-01' AND DATE '2020-12-31'
UNION ALL SELECT 'Établissements', CAST(count(DISTINCT identifiant_organisation) AS BIGINT) FROM etablissement_sante
UNION ALL SELECT 'Professionnels', CAST(count(*) AS BIGINT) FROM professionnel_sante
