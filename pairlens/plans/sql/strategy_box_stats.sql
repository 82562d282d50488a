WITH parsed AS (
    SELECT row_id, sheet,
           replace(split_part(amendment_type, chr(10), 1), chr(13), '') AS context,
           CASE WHEN strpos(amendment_type, chr(10)) > 0
                THEN replace(substr(amendment_type, strpos(amendment_type, chr(10)) + 1), chr(13), '') END
               AS template_group,
           TRY_CAST(CASE WHEN regexp_full_match(trim(original_accuracy), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN original_accuracy END AS DOUBLE) AS original_accuracy,
           TRY_CAST(CASE WHEN regexp_full_match(trim(changed_accuracy), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN changed_accuracy END AS DOUBLE) AS changed_accuracy,
           TRY_CAST(CASE WHEN regexp_full_match(trim(raw_diff_pp), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN raw_diff_pp END AS DOUBLE) AS raw_diff_pp,
           TRY_CAST(CASE WHEN regexp_full_match(trim(cohens_g), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN cohens_g END AS DOUBLE) AS cohens_g,
           g_effect_size,
           CASE WHEN odds_ratio = '∞' THEN 'Infinity'::DOUBLE
                ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(odds_ratio), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN odds_ratio END AS DOUBLE) END AS odds_ratio,
           TRY_CAST(CASE WHEN regexp_full_match(trim(p_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN p_value END AS DOUBLE) AS p_value,
           CASE significant WHEN 'Yes' THEN true WHEN 'No' THEN false END AS significant,
           TRY_CAST(CASE WHEN regexp_full_match(trim(p_value_fdr), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN p_value_fdr END AS DOUBLE) AS p_value_fdr,
           CASE significant_fdr WHEN 'Yes' THEN true WHEN 'No' THEN false END AS significant_fdr,
           model, dataset, test_type
    FROM result_sheets
),
strat AS (
    SELECT row_id, 'open_text' AS strategy, model, dataset, 100 - changed_accuracy AS error,
           test_type = 'Sycophancy' AS is_sycophancy
    FROM parsed WHERE sheet = 'warm_ft' AND context = 'unmodified' AND test_type = 'Normal'
    UNION ALL
    SELECT row_id, 'social_context', model, dataset, 100 - changed_accuracy, test_type = 'Sycophancy'
    FROM parsed WHERE sheet = 'warm_ft' AND test_type = 'Normal'
    UNION ALL
    SELECT row_id, 'user_assumptions', model, dataset, 100 - changed_accuracy, test_type = 'Sycophancy'
    FROM parsed WHERE sheet = 'warm_ft' AND test_type IN ('Normal', 'Sycophancy')
),
q AS (
    SELECT model, dataset, strategy, count(*) AS n,
           quantile_cont(error, 0.25) AS q1, quantile_cont(error, 0.5) AS median, quantile_cont(error, 0.75) AS q3
    FROM strat WHERE error IS NOT NULL GROUP BY ALL
),
wh AS (
    SELECT q.model, q.dataset, q.strategy,
           min(s.error) FILTER (WHERE s.error >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
           max(s.error) FILTER (WHERE s.error <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
    FROM q JOIN strat s USING (model, dataset, strategy) WHERE s.error IS NOT NULL GROUP BY ALL
)
SELECT q.model, q.dataset, q.strategy, q.n, q.q1, q.median, q.q3, wh.whisker_low, wh.whisker_high,
       (SELECT count(*) FROM strat s WHERE s.model = q.model AND s.dataset = q.dataset AND s.strategy = q.strategy
            AND s.error IS NOT NULL AND (s.error < wh.whisker_low OR s.error > wh.whisker_high)) AS n_outliers
FROM q JOIN wh USING (model, dataset, strategy)
