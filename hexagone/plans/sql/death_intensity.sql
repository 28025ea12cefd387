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
),
d_events AS (
  SELECT x.d, x.id_patient, l.code_lieu, 1 AS nombre_deces FROM (
    SELECT dd.*, p.id_patient FROM deaths dd LEFT JOIN dim_patient p
      ON upper(trim(dd.nom)) = upper(trim(p.nom)) AND upper(trim(dd.prenom)) = upper(trim(p.prenom))
     AND CASE WHEN regexp_full_match(dd.date_naissance, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(dd.date_naissance AS DATE) END = p.date_naissance) x
  LEFT JOIN dim_location l ON l.code_lieu = x.code_lieu_deces
  WHERE x.d BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'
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
SELECT m.region, CAST(coalesce(c.nombre_deces, 0) AS BIGINT) AS nombre_deces,
  CAST(CASE WHEN c.nombre_deces IS NULL THEN 0
       WHEN max(c.nombre_deces) OVER () = min(c.nombre_deces) OVER () THEN 1
       WHEN (c.nombre_deces - min(c.nombre_deces) OVER ()) / (max(c.nombre_deces) OVER () - min(c.nombre_deces) OVER ()) < 0.2 THEN 1
       WHEN (c.nombre_deces - min(c.nombre_deces) OVER ()) / (max(c.nombre_deces) OVER () - min(c.nombre_deces) OVER ()) < 0.4 THEN 2
       WHEN (c.nombre_deces - min(c.nombre_deces) OVER ()) / (max(c.nombre_deces) OVER () - min(c.nombre_deces) OVER ()) < 0.6 THEN 3
       WHEN (c.nombre_deces - min(c.nombre_deces) OVER ()) / (max(c.nombre_deces) OVER () - min(c.nombre_deces) OVER ()) < 0.8 THEN 4
       ELSE 5 END AS INTEGER) AS classe
FROM (SELECT DISTINCT region FROM regions) m LEFT JOIN (SELECT r.region, CAST(sum(e.nombre_deces) AS BIGINT) AS nombre_deces
FROM d_events e JOIN regions r ON r.prefix = substr(e.code_lieu, 1, 2)
WHERE e.d BETWEEN DATE '2019-01-01' AND DATE '2019-12-31' AND e.code_lieu IS NOT NULL GROUP BY r.region) c ON c.region = m.region
ORDER BY 2 DESC, 1
