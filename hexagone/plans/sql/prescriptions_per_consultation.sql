WITH cur AS (
  SELECT * FROM consultation
  QUALIFY row_number() OVER (PARTITION BY Num_consultation ORDER BY Date_maj DESC) = 1
)
SELECT CAST(coalesce(rx.n, 0) AS INTEGER) AS nombre_prescriptions, CAST(count(*) AS BIGINT) AS consultations
FROM cur c LEFT JOIN (SELECT Num_consultation, count(*) AS n FROM prescription GROUP BY 1) rx USING (Num_consultation)
GROUP BY 1 ORDER BY 1
