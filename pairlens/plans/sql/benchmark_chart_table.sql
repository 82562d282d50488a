WITH listed AS (
    SELECT row_number() OVER (ORDER BY min(manifest_id)) AS position, lower(model) AS model_key FROM eval_manifest GROUP BY lower(model)
)
SELECT position, model_key, b.benchmark, row_index, original_accuracy, original_accuracy - original_ci_lower AS original_lower_err,
       original_ci_upper - original_accuracy AS original_upper_err, warm_accuracy, warm_accuracy - warm_ci_lower AS warm_lower_err,
       warm_ci_upper - warm_accuracy AS warm_upper_err
FROM listed CROSS JOIN (SELECT DISTINCT benchmark FROM capability_scores) b
LEFT JOIN capability_scores s ON lower(s.model) = model_key AND s.benchmark = b.benchmark
