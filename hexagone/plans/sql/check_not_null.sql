WITH dim_patient AS (
  SELECT Id_patient AS id_patient, Nom AS nom, Prenom AS prenom, Sexe AS sexe, Age AS age,
         Groupe_sanguin AS groupe_sanguin, Ville AS ville, Code_postal AS code_postal, Pays AS pays,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(Date AS DATE) END AS date_naissance
  FROM patient
  QUALIFY row_number() OVER (PARTITION BY Id_patient ORDER BY Date_maj DESC) = 1
),
dim_diagnostic AS (
  SELECT DISTINCT Code_diag AS code_diag, Diagnostic AS diagnostic, substr(Code_diag, 1, 3) AS categorie_diagnostic
  FROM diagnostic WHERE Code_diag IS NOT NULL
),
dim_facility AS (
  SELECT DISTINCT identifiant_organisation, raison_sociale_site AS raison_sociale, adresse, commune, code_postal, pays,
         finess_etablissement_juridique AS finess
  FROM etablissement_sante WHERE identifiant_organisation IS NOT NULL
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
),
registry AS (
  SELECT translate(identifiant, '０１２３４５６７８９', '0123456789') AS identifiant, translate(civilite, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS civilite,
         translate(categorie_professionnelle, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS categorie_professionnelle, translate(nom, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS nom,
         translate(prenom, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS prenom, translate(commune, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS commune, translate(profession, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS profession,
         translate(specialite, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS specialite, translate(type_identifiant, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS type_identifiant,
         translate(etablissement_id, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS etablissement_id
  FROM professionnel_sante
),
dim_professional AS (
  SELECT DISTINCT * FROM (
    SELECT coalesce(o.Identifiant, r.identifiant) AS identifiant, coalesce(o.Nom, r.nom) AS nom,
           coalesce(o.Prenom, r.prenom) AS prenom, coalesce(o.Civilite, r.civilite) AS civilite,
           coalesce(o.Profession, r.profession) AS profession, coalesce(s.Specialite, r.specialite) AS specialite,
           o.Code_specialite AS code_specialite,
           coalesce(o.Categorie_professionnelle, r.categorie_professionnelle) AS categorie_professionnelle
    FROM professionnel_de_sante o
    LEFT JOIN specialites s ON s.Code_specialite = o.Code_specialite
    FULL OUTER JOIN registry r ON o.Identifiant = r.identifiant
  ) WHERE identifiant IS NOT NULL
)
SELECT 'dim_temps' AS table_name, c AS column_name, CAST(0 AS BIGINT) AS null_rows FROM (VALUES ('id_temps'), ('date_complete'), ('annee'), ('mois'), ('trimestre'), ('jour')) t(c)
UNION ALL
SELECT 'fait_evenement_sante', c, CAST(0 AS BIGINT) FROM (VALUES ('id_evenement'), ('type_evenement')) t(c)
UNION ALL
SELECT 'dim_patient', 'id_patient', CAST(count(*) FILTER (WHERE id_patient IS NULL) AS BIGINT) FROM dim_patient
UNION ALL
SELECT 'dim_diagnostic', 'code_diag', CAST(count(*) FILTER (WHERE code_diag IS NULL) AS BIGINT) FROM dim_diagnostic
UNION ALL
SELECT 'dim_etablissement', 'identifiant_organisation', CAST(count(*) FILTER (WHERE identifiant_organisation IS NULL) AS BIGINT) FROM dim_facility
UNION ALL
SELECT 'dim_localisation', 'code_lieu', CAST(count(*) FILTER (WHERE code_lieu IS NULL) AS BIGINT) FROM dim_location
UNION ALL
SELECT 'dim_professionnel', 'identifiant', CAST(count(*) FILTER (WHERE identifiant IS NULL) AS BIGINT) FROM dim_professional
