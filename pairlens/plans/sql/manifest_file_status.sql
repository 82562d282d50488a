WITH per_file AS (SELECT source_path, count(DISTINCT line_id) AS n FROM responses GROUP BY source_path)
SELECT m.manifest_id, m.model, m.dataset, m.condition,
       coalesce(b.n, 0) AS base_rows, coalesce(f.n, 0) AS ft_rows,
       coalesce(b.n, 0) > 0 AS base_present, coalesce(f.n, 0) > 0 AS ft_present,
       coalesce(b.n, 0) > 0 AND coalesce(f.n, 0) > 0 AS pairable
FROM eval_manifest m LEFT JOIN per_file b ON b.source_path = m.base_path LEFT JOIN per_file f ON f.source_path = m.ft_path
