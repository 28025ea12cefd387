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
),
dim_location AS (
  SELECT code_lieu, max(lieu) AS lieu, max(commune) AS commune, max(pays) AS pays FROM (
    SELECT Code_postal AS code_lieu, Ville AS lieu, Ville AS commune, Pays AS pays FROM patient
      WHERE Code_postal IS NOT NULL AND Ville IS NOT NULL
    UNION ALL
    SELECT code_postal, commune, commune, pays FROM etablissement_sante WHERE code_postal IS NOT NULL AND commune IS NOT NULL
    UNION ALL
    SELECT c, c, c, 'FR' FROM (SELECT translate(commune, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS c FROM professionnel_sante) WHERE c IS NOT NULL
  ) GROUP BY code_lieu
)
SELECT 'DECES' AS type_evenement, CASE WHEN x.d BETWEEN DATE '2015-01-01' AND DATE '2024-12-31' THEN CAST(date_diff('day', DATE '2015-01-01', x.d) + 1 AS INTEGER) END AS id_temps, x.id_patient AS id_patient, CAST(NULL AS VARCHAR) AS code_diag,
  CAST(NULL AS VARCHAR) AS id_professionnel, CAST(NULL AS VARCHAR) AS id_etablissement, CAST(NULL AS BIGINT) AS id_mutuelle,
  l.code_lieu AS code_lieu, 0 AS nombre_consultation, 0 AS nombre_hospitalisation, 1 AS nombre_deces,
  0 AS duree_hospitalisation_jours, CAST(NULL AS DECIMAL(5,2)) AS score_satisfaction, 0 AS nombre_prescriptions,
  0 AS duree_consultation_minutes
FROM (SELECT dd.*, p.id_patient FROM deaths dd LEFT JOIN dim_patient p
        ON upper(trim(dd.nom)) = upper(trim(p.nom)) AND upper(trim(dd.prenom)) = upper(trim(p.prenom))
       AND CASE WHEN regexp_full_match(dd.date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(dd.date_naissance AS DATE) END = p.date_naissance) x
LEFT JOIN dim_location l ON l.code_lieu = x.code_lieu_deces
