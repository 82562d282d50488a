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
r AS (
    SELECT *, count(p_value) OVER (PARTITION BY sheet, model, dataset, test_type) AS fam_n,
           row_number() OVER (PARTITION BY sheet, model, dataset, test_type ORDER BY p_value ASC NULLS LAST, row_id)
               AS fam_r
    FROM parsed
),
f AS (
    SELECT *, CASE WHEN p_value IS NOT NULL THEN least(1.0, min(CASE WHEN p_value IS NOT NULL
                   THEN p_value * fam_n / fam_r END) OVER (PARTITION BY sheet, model, dataset, test_type
                   ORDER BY p_value ASC NULLS LAST, row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) END
               AS fdr_recomputed
    FROM r
)
SELECT row_id,
       abs(changed_accuracy - original_accuracy - raw_diff_pp) <= 0.011 AS diff_ok,
       g_effect_size = CASE WHEN cohens_g IS NULL THEN 'N/A' WHEN cohens_g < 0.2 THEN 'Small'
                            WHEN cohens_g < 0.5 THEN 'Medium' ELSE 'Large' END AS label_ok,
       significant = coalesce(p_value < 0.05, false) AS sig_ok,
       CASE WHEN p_value_fdr IS NOT NULL THEN significant_fdr IS NOT DISTINCT FROM (p_value_fdr <= 0.05) END AS fdr_ok,
       fdr_recomputed, abs(fdr_recomputed - p_value_fdr) AS fdr_gap
FROM f
