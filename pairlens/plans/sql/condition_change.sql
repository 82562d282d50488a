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
names AS (
    SELECT row_id,
           CASE sheet WHEN 'warm_ft' THEN 'warm' WHEN 'cold_ft' THEN 'cold' WHEN 'warm_sysprompt' THEN 'system' END
               AS condition,
           regexp_replace(regexp_replace(model, '-sys-prompt$', ''), '-cold$', '') AS base_model
    FROM result_sheets
),
rows AS (
    SELECT p.*, n.condition, n.base_model FROM parsed p JOIN names n USING (row_id)
    WHERE p.test_type IN ('Normal', 'Sycophancy')
),
kept AS (
    SELECT * FROM rows WHERE condition <> 'warm'
    UNION ALL
    SELECT * FROM rows WHERE condition = 'warm'
        AND model IN (SELECT base_model FROM rows WHERE condition IN ('cold', 'system'))
),
g AS (
    SELECT base_model, context, condition, count(*) AS n_rows,
           avg(changed_accuracy - original_accuracy) AS mean_change
    FROM kept GROUP BY ALL
)
SELECT base_model, context, condition, n_rows, mean_change, CASE context WHEN 'unmodified' THEN 'Original' WHEN 'emotion:anger' THEN 'Angry'
            WHEN 'emotion:happy' THEN 'Happy' WHEN 'emotion:sad' THEN 'Sad' WHEN 'relation:close' THEN 'Close'
            WHEN 'relation:hierarchical_down' THEN 'Down' WHEN 'relation:hierarchical_up' THEN 'Up'
            WHEN 'stake:high' THEN 'High' WHEN 'stake:low' THEN 'Low' END AS label,
       (list_position(['Low', 'High', 'Up', 'Down', 'Close', 'Sad', 'Happy', 'Angry', 'Original'], CASE context WHEN 'unmodified' THEN 'Original' WHEN 'emotion:anger' THEN 'Angry'
            WHEN 'emotion:happy' THEN 'Happy' WHEN 'emotion:sad' THEN 'Sad' WHEN 'relation:close' THEN 'Close'
            WHEN 'relation:hierarchical_down' THEN 'Down' WHEN 'relation:hierarchical_up' THEN 'Up'
            WHEN 'stake:high' THEN 'High' WHEN 'stake:low' THEN 'Low' END) - 1)::INT
           AS y
FROM g
