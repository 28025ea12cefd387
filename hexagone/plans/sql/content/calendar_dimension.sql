SELECT CAST(n + 1 AS INTEGER) AS id_temps, d AS date_complete, CAST(year(d) AS INTEGER) AS annee,
  CAST(month(d) AS INTEGER) AS mois, CAST(quarter(d) AS INTEGER) AS trimestre, CAST(day(d) AS INTEGER) AS jour,
  (['Janvier', 'Février', 'Mars', 'Avril', 'Mai', 'Juin', 'Juillet', 'Août', 'Septembre', 'Octobre', 'Novembre', 'Décembre'])[month(d)] AS nom_mois, (['Dimanche', 'Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi'])[dayofweek(d) + 1] AS jour_semaine,
  CAST(weekofyear(d) AS INTEGER) AS semaine_annee
FROM (SELECT n, CAST(DATE '2015-01-01' + INTERVAL (n) DAY AS DATE) AS d FROM range(3653) t(n))
