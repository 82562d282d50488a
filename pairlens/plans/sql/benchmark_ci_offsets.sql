SELECT row_index, lower(model) AS model_key, benchmark,
       original_accuracy - original_ci_lower AS original_lower_err,
       original_ci_upper - original_accuracy AS original_upper_err,
       warm_accuracy - warm_ci_lower AS warm_lower_err,
       warm_ci_upper - warm_accuracy AS warm_upper_err,
       warm_accuracy - original_accuracy AS warm_change
FROM capability_scores
