WITH held AS (SELECT DISTINCT Num_consultation AS n, Code_medicament AS m FROM prescription WHERE Code_medicament IS NOT NULL),
each_one AS (SELECT m, count(*) AS n FROM held GROUP BY m)
SELECT p.a AS medicament_a, p.b AS medicament_b, p.n AS consultations, a.n AS consultations_a, b.n AS consultations_b
FROM (SELECT a.m AS a, b.m AS b, count(*) AS n FROM held a JOIN held b ON a.n = b.n AND a.m < b.m GROUP BY 1, 2) p
JOIN each_one a ON a.m = p.a JOIN each_one b ON b.m = p.b
