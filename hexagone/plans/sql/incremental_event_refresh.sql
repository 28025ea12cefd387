WITH sent AS (
  SELECT Num_consultation, arg_max(struct_pack(d := Date), Date_maj).d AS d,
         bool_or(Date_maj < TIMESTAMP '2024-01-01') AS earlier, bool_or(Date_maj >= TIMESTAMP '2024-01-01') AS later
  FROM consultation GROUP BY 1
)
SELECT CAST(year(d) AS INTEGER) AS annee, count(*) FILTER (later AND NOT earlier) AS nouvelles,
       count(*) FILTER (later AND earlier) AS corrigees, count(*) FILTER (NOT later) AS inchangees
FROM sent GROUP BY 1
