WITH cur AS (
  SELECT * FROM consultation
  QUALIFY row_number() OVER (PARTITION BY Num_consultation ORDER BY Date_maj DESC) = 1
)
SELECT annee, mois, consultations, tardives, CASE WHEN (consultations) > 0 THEN ((CAST(tardives AS BIGINT) * 20000 + (consultations)) // (2 * (consultations))) / 100.0 END AS part_tardive FROM (
  SELECT CAST(year(Date) AS INTEGER) AS annee, CAST(month(Date) AS INTEGER) AS mois, CAST(count(*) AS BIGINT) AS consultations,
    CAST(count(*) FILTER (WHERE Date_maj > CAST(Date AS TIMESTAMP) + INTERVAL 30 DAY) AS BIGINT) AS tardives
  FROM cur WHERE Date IS NOT NULL GROUP BY 1, 2) ORDER BY 1, 2
