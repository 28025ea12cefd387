WITH dim_location AS (
  SELECT code_lieu, max(lieu) AS lieu, max(commune) AS commune, max(pays) AS pays FROM (
    SELECT Code_postal AS code_lieu, Ville AS lieu, Ville AS commune, Pays AS pays FROM patient
      WHERE Code_postal IS NOT NULL AND Ville IS NOT NULL
    UNION ALL
    SELECT code_postal, commune, commune, pays FROM etablissement_sante WHERE code_postal IS NOT NULL AND commune IS NOT NULL
    UNION ALL
    SELECT c, c, c, 'FR' FROM (SELECT translate(commune, '０１２３４５６７８９ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ－', '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-') AS c FROM professionnel_sante) WHERE c IS NOT NULL
  ) GROUP BY code_lieu
)
SELECT * FROM dim_location
