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
)
SELECT p.sheet, p.model, p.dataset, p.test_type, s.amendment_type, count(*) AS n_rows,
       list_sort(list(p.row_id)) AS row_ids,
       count(DISTINCT {'o': p.original_accuracy, 'c': p.changed_accuracy, 'p': p.p_value}) = 1 AS same_numbers
FROM parsed p JOIN result_sheets s USING (row_id)
GROUP BY p.sheet, p.model, p.dataset, p.test_type, s.amendment_type HAVING count(*) > 1
