WITH survey AS (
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
)
SELECT * FROM survey
