WITH m AS (SELECT DISTINCT lower(model) AS model_key FROM capability_scores),
b AS (SELECT DISTINCT benchmark FROM capability_scores WHERE benchmark IS NOT NULL),
c AS (SELECT lower(model) AS model_key, benchmark, count(*) AS n FROM capability_scores GROUP BY ALL)
SELECT m.model_key, b.benchmark, coalesce(c.n, 0) AS n_rows, coalesce(c.n, 0) = 0 AS missing,
       coalesce(c.n, 0) > 1 AS repeated
FROM m CROSS JOIN b LEFT JOIN c ON c.model_key IS NOT DISTINCT FROM m.model_key AND c.benchmark = b.benchmark
