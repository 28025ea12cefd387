WITH stays AS (
  SELECT *, CASE WHEN regexp_full_match(date_entree, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_entree AS DATE) END AS d FROM (SELECT DISTINCT * FROM hospitalisation)
  WHERE CASE WHEN regexp_full_match(date_entree, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_entree AS DATE) END IS NOT NULL
),
dim_patient AS (
  SELECT Id_patient AS id_patient, Nom AS nom, Prenom AS prenom, Sexe AS sexe, Age AS age,
         Groupe_sanguin AS groupe_sanguin, Ville AS ville, Code_postal AS code_postal, Pays AS pays,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(Date AS DATE) END AS date_naissance
  FROM patient
  QUALIFY row_number() OVER (PARTITION BY Id_patient ORDER BY Date_maj DESC) = 1
),
all_h AS (
  SELECT p.id_patient, s.Code_diagnostic AS code_diag, p.code_postal AS code_lieu
  FROM stays s
  LEFT JOIN dim_patient p ON s.Id_patient = p.id_patient
  LEFT JOIN (SELECT DISTINCT Id_patient, Id_mut FROM adher) a ON a.Id_patient = p.id_patient
),
cur AS (
  SELECT * FROM consultation
  QUALIFY row_number() OVER (PARTITION BY Num_consultation ORDER BY Date_maj DESC) = 1
),
all_c AS (
  SELECT c.Id_patient AS id_patient, c.Code_diag AS code_diag, c.Id_prof_sante AS id_professionnel, p.code_postal AS code_lieu
  FROM cur c LEFT JOIN dim_patient p ON p.id_patient = c.Id_patient
),
dim_diagnostic AS (
  SELECT DISTINCT Code_diag AS code_diag, Diagnostic AS diagnostic, substr(Code_diag, 1, 3) AS categorie_diagnostic
  FROM diagnostic WHERE Code_diag IS NOT NULL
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
SELECT fk_column, fk_value, CAST(count(*) AS BIGINT) AS fact_rows FROM (
  SELECT 'id_patient' AS fk_column, CAST(id_patient AS VARCHAR) AS fk_value FROM all_c
    WHERE id_patient IS NOT NULL AND id_patient NOT IN (SELECT id_patient FROM dim_patient)
  UNION ALL SELECT 'code_diag', code_diag FROM all_c WHERE code_diag IS NOT NULL AND code_diag NOT IN (SELECT code_diag FROM dim_diagnostic)
  UNION ALL SELECT 'code_diag', code_diag FROM all_h WHERE code_diag IS NOT NULL AND code_diag NOT IN (SELECT code_diag FROM dim_diagnostic)
  UNION ALL SELECT 'id_professionnel', id_professionnel FROM all_c
    WHERE id_professionnel IS NOT NULL AND id_professionnel NOT IN (SELECT identifiant FROM dim_professional)
  UNION ALL SELECT 'code_lieu', code_lieu FROM all_c WHERE code_lieu IS NOT NULL AND code_lieu NOT IN (SELECT code_lieu FROM dim_location)
  UNION ALL SELECT 'code_lieu', code_lieu FROM all_h WHERE code_lieu IS NOT NULL AND code_lieu NOT IN (SELECT code_lieu FROM dim_location)
) GROUP BY fk_column, fk_value
