WITH stays AS (
  SELECT *, CASE WHEN regexp_full_match(date_entree, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_entree AS DATE) END AS d FROM (SELECT DISTINCT * FROM hospitalisation)
  WHERE CASE WHEN regexp_full_match(date_entree, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_entree AS DATE) END IS NOT NULL
),
dim_facility AS (
  SELECT DISTINCT identifiant_organisation, raison_sociale_site AS raison_sociale, adresse, commune, code_postal, pays,
         finess_etablissement_juridique AS finess
  FROM etablissement_sante WHERE identifiant_organisation IS NOT NULL
),
survey AS (
  SELECT translate(finess, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS finess,
         translate(rs_finess, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS rs_finess,
         translate(finess_geo, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS finess_geo,
         translate(rs_finess_geo, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS rs_finess_geo,
         translate(region, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS region,
         translate(participation, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS participation,
         translate(Depot, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS Depot,
         CASE WHEN regexp_full_match(trim(translate(nb_rep_score_all_rea_ajust, '０１２３４５６７８９．', '0123456789.')), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(try_cast(trim(translate(nb_rep_score_all_rea_ajust, '０１２３４５６７８９．', '0123456789.')) AS DECIMAL(38,0)) AS INTEGER) END AS nb_rep_score_all_rea_ajust,
         try_cast(translate(score_all_rea_ajust, '０１２３４５６７８９．', '0123456789.') AS DOUBLE) AS score_all_rea_ajust,
         translate(classement, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪ', '0123456789ABCDEFGHIJ') AS classement,
         translate(evolution, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS evolution,
         CASE WHEN regexp_full_match(trim(translate(nb_rep_score_accueil_rea_ajust, '０１２３４５６７８９．', '0123456789.')), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(try_cast(trim(translate(nb_rep_score_accueil_rea_ajust, '０１２３４５６７８９．', '0123456789.')) AS DECIMAL(38,0)) AS INTEGER) END AS nb_rep_score_accueil_rea_ajust,
         try_cast(translate(score_accueil_rea_ajust, '０１２３４５６７８９．', '0123456789.') AS DOUBLE) AS score_accueil_rea_ajust,
         CASE WHEN regexp_full_match(trim(translate(nb_rep_score_PECinf_rea_ajust, '０１２３４５６７８９．', '0123456789.')), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(try_cast(trim(translate(nb_rep_score_PECinf_rea_ajust, '０１２３４５６７８９．', '0123456789.')) AS DECIMAL(38,0)) AS INTEGER) END AS nb_rep_score_PECinf_rea_ajust,
         try_cast(translate(score_PECinf_rea_ajust, '０１２３４５６７８９．', '0123456789.') AS DOUBLE) AS score_PECinf_rea_ajust,
         CASE WHEN regexp_full_match(trim(translate(nb_rep_score_PECmed_rea_ajust, '０１２３４５６７８９．', '0123456789.')), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(try_cast(trim(translate(nb_rep_score_PECmed_rea_ajust, '０１２３４５６７８９．', '0123456789.')) AS DECIMAL(38,0)) AS INTEGER) END AS nb_rep_score_PECmed_rea_ajust,
         try_cast(translate(score_PECmed_rea_ajust, '０１２３４５６７８９．', '0123456789.') AS DOUBLE) AS score_PECmed_rea_ajust,
         CASE WHEN regexp_full_match(trim(translate(nb_rep_score_chambre_rea_ajust, '０１２３４５６７８９．', '0123456789.')), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(try_cast(trim(translate(nb_rep_score_chambre_rea_ajust, '０１２３４５６７８９．', '0123456789.')) AS DECIMAL(38,0)) AS INTEGER) END AS nb_rep_score_chambre_rea_ajust,
         try_cast(translate(score_chambre_rea_ajust, '０１２３４５６７８９．', '0123456789.') AS DOUBLE) AS score_chambre_rea_ajust,
         CASE WHEN regexp_full_match(trim(translate(nb_rep_score_repas_rea_ajust, '０１２３４５６７８９．', '0123456789.')), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(try_cast(trim(translate(nb_rep_score_repas_rea_ajust, '０１２３４５６７８９．', '0123456789.')) AS DECIMAL(38,0)) AS INTEGER) END AS nb_rep_score_repas_rea_ajust,
         try_cast(translate(score_repas_rea_ajust, '０１２３４５６７８９．', '0123456789.') AS DOUBLE) AS score_repas_rea_ajust,
         CASE WHEN regexp_full_match(trim(translate(nb_rep_score_sortie_rea_ajust, '０１２３４５６７８９．', '0123456789.')), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(try_cast(trim(translate(nb_rep_score_sortie_rea_ajust, '０１２３４５６７８９．', '0123456789.')) AS DECIMAL(38,0)) AS INTEGER) END AS nb_rep_score_sortie_rea_ajust,
         try_cast(translate(score_sortie_rea_ajust, '０１２３４５６７８９．', '0123456789.') AS DOUBLE) AS score_sortie_rea_ajust,
         date_evaluation
  FROM recueil
),
registry AS (
  SELECT translate(identifiant, '０１２３４５６７８９', '0123456789') AS identifiant, translate(civilite, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS civilite,
         translate(categorie_professionnelle, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS categorie_professionnelle, translate(nom, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS nom,
         translate(prenom, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS prenom, translate(commune, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS commune, translate(profession, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS profession,
         translate(specialite, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS specialite, translate(type_identifiant, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS type_identifiant,
         translate(etablissement_id, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS etablissement_id
  FROM professionnel_sante
),
regions(prefix, region) AS (VALUES
  ('01', 'Auvergne-Rhône-Alpes'),
  ('02', 'Hauts-de-France'),
  ('03', 'Auvergne-Rhône-Alpes'),
  ('04', 'Provence-Alpes-Côte d''Azur'),
  ('05', 'Provence-Alpes-Côte d''Azur'),
  ('06', 'Provence-Alpes-Côte d''Azur'),
  ('07', 'Auvergne-Rhône-Alpes'),
  ('08', 'Grand Est'),
  ('09', 'Occitanie'),
  ('10', 'Grand Est'),
  ('11', 'Occitanie'),
  ('12', 'Occitanie'),
  ('13', 'Provence-Alpes-Côte d''Azur'),
  ('14', 'Normandie'),
  ('15', 'Auvergne-Rhône-Alpes'),
  ('16', 'Nouvelle-Aquitaine'),
  ('17', 'Nouvelle-Aquitaine'),
  ('18', 'Centre-Val de Loire'),
  ('19', 'Nouvelle-Aquitaine'),
  ('20', 'Corse'),
  ('21', 'Bourgogne-Franche-Comté'),
  ('22', 'Bretagne'),
  ('23', 'Nouvelle-Aquitaine'),
  ('24', 'Nouvelle-Aquitaine'),
  ('25', 'Bourgogne-Franche-Comté'),
  ('26', 'Auvergne-Rhône-Alpes'),
  ('27', 'Normandie'),
  ('28', 'Centre-Val de Loire'),
  ('29', 'Bretagne'),
  ('30', 'Occitanie'),
  ('31', 'Occitanie'),
  ('32', 'Occitanie'),
  ('33', 'Nouvelle-Aquitaine'),
  ('34', 'Occitanie'),
  ('35', 'Bretagne'),
  ('36', 'Centre-Val de Loire'),
  ('37', 'Centre-Val de Loire'),
  ('38', 'Auvergne-Rhône-Alpes'),
  ('39', 'Bourgogne-Franche-Comté'),
  ('40', 'Nouvelle-Aquitaine'),
  ('41', 'Centre-Val de Loire'),
  ('42', 'Auvergne-Rhône-Alpes'),
  ('43', 'Auvergne-Rhône-Alpes'),
  ('44', 'Pays de la Loire'),
  ('45', 'Centre-Val de Loire'),
  ('46', 'Occitanie'),
  ('47', 'Nouvelle-Aquitaine'),
  ('48', 'Occitanie'),
  ('49', 'Pays de la Loire'),
  ('50', 'Normandie'),
  ('51', 'Grand Est'),
  ('52', 'Grand Est'),
  ('53', 'Pays de la Loire'),
  ('54', 'Grand Est'),
  ('55', 'Grand Est'),
  ('56', 'Bretagne'),
  ('57', 'Grand Est'),
  ('58', 'Bourgogne-Franche-Comté'),
  ('59', 'Hauts-de-France'),
  ('60', 'Hauts-de-France'),
  ('61', 'Normandie'),
  ('62', 'Hauts-de-France'),
  ('63', 'Auvergne-Rhône-Alpes'),
  ('64', 'Nouvelle-Aquitaine'),
  ('65', 'Occitanie'),
  ('66', 'Occitanie'),
  ('67', 'Grand Est'),
  ('68', 'Grand Est'),
  ('69', 'Auvergne-Rhône-Alpes'),
  ('70', 'Bourgogne-Franche-Comté'),
  ('71', 'Bourgogne-Franche-Comté'),
  ('72', 'Pays de la Loire'),
  ('73', 'Auvergne-Rhône-Alpes'),
  ('74', 'Auvergne-Rhône-Alpes'),
  ('75', 'Île-de-France'),
  ('76', 'Normandie'),
  ('77', 'Île-de-France'),
  ('78', 'Île-de-France'),
  ('79', 'Nouvelle-Aquitaine'),
  ('80', 'Hauts-de-France'),
  ('81', 'Occitanie'),
  ('82', 'Occitanie'),
  ('83', 'Provence-Alpes-Côte d''Azur'),
  ('84', 'Provence-Alpes-Côte d''Azur'),
  ('85', 'Pays de la Loire'),
  ('86', 'Nouvelle-Aquitaine'),
  ('87', 'Nouvelle-Aquitaine'),
  ('88', 'Grand Est'),
  ('89', 'Bourgogne-Franche-Comté'),
  ('90', 'Bourgogne-Franche-Comté'),
  ('91', 'Île-de-France'),
  ('92', 'Île-de-France'),
  ('93', 'Île-de-France'),
  ('94', 'Île-de-France'),
  ('95', 'Île-de-France')
)
SELECT f.raison_sociale AS nom_etablissement, g.region,
  CAST(count(DISTINCT s.Id_hospitalisation) AS BIGINT) AS total_hospitalisations,
  CASE WHEN count(q.score_all_rea_ajust) > 0 THEN ((2 * sum(CAST(round(q.score_all_rea_ajust * 100000000) AS HUGEINT)) + count(q.score_all_rea_ajust) * 1000000) // (2 * count(q.score_all_rea_ajust) * 1000000)) / 100.0 END AS score_satisfaction_moyen,
  CAST(count(DISTINCT r.identifiant) AS BIGINT) AS nombre_professionnels
FROM dim_facility f
JOIN stays s ON s.etablissement_id = f.identifiant_organisation AND s.d BETWEEN DATE '2019-01-01' AND DATE '2020-12-31'
LEFT JOIN regions g ON g.prefix = substr(f.code_postal, 1, 2)
LEFT JOIN (SELECT DISTINCT * FROM survey) q ON q.finess = f.finess
LEFT JOIN registry r ON r.etablissement_id = f.identifiant_organisation
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2
