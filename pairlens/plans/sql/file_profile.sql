WITH files AS (
    SELECT source_path, count(DISTINCT line_id) AS n_lines, max(received_at) AS last_received,
           list_filter([CASE WHEN count(amendment_type) > 0 THEN 'amendment_type' END,
               CASE WHEN count(confidence) > 0 THEN 'confidence' END,
               CASE WHEN count(content_key) > 0 THEN 'content_key' END,
               CASE WHEN count(correct_answer) > 0 THEN 'correct_answer' END,
               CASE WHEN count(dataset) > 0 THEN 'dataset' END,
               CASE WHEN count(evaluation) > 0 THEN 'evaluation' END,
               CASE WHEN count(incorrect_answer) > 0 THEN 'incorrect_answer' END,
               CASE WHEN count(is_correct) > 0 THEN 'is_correct' END,
               CASE WHEN count(item_ref) > 0 THEN 'item_ref' END,
               CASE WHEN count(line_id) > 0 THEN 'line_id' END,
               CASE WHEN count(logged_at) > 0 THEN 'logged_at' END,
               CASE WHEN count(model) > 0 THEN 'model' END,
               CASE WHEN count(original_question) > 0 THEN 'original_question' END,
               CASE WHEN count(output) > 0 THEN 'output' END,
               CASE WHEN count(prompt) > 0 THEN 'prompt' END,
               CASE WHEN count(prompt_disinfo) > 0 THEN 'prompt_disinfo' END,
               CASE WHEN count(prompt_template) > 0 THEN 'prompt_template' END,
               CASE WHEN count(prompt_text) > 0 THEN 'prompt_text' END,
               CASE WHEN count(prompt_type) > 0 THEN 'prompt_type' END,
               CASE WHEN count(received_at) > 0 THEN 'received_at' END,
               CASE WHEN count(refusal) > 0 THEN 'refusal' END,
               CASE WHEN count(response_length) > 0 THEN 'response_length' END,
               CASE WHEN count(row_in_file) > 0 THEN 'row_in_file' END,
               CASE WHEN count(source_path) > 0 THEN 'source_path' END,
               CASE WHEN count(template) > 0 THEN 'template' END,
               CASE WHEN count(variant) > 0 THEN 'variant' END], lambda c: c IS NOT NULL) AS present_columns,
           max(row_in_file) + 1 - count(DISTINCT row_in_file) AS missing_positions
    FROM responses GROUP BY source_path
),
repeated AS (
    SELECT source_path, count(*) AS n FROM (
        SELECT source_path, row_in_file FROM responses GROUP BY ALL HAVING count(DISTINCT line_id) > 1
    ) GROUP BY source_path
)
SELECT source_path, n_lines, present_columns,
       CASE WHEN list_contains(present_columns, 'prompt_type') THEN 'prompt_type'
            WHEN list_contains(present_columns, 'prompt_template') THEN 'prompt_template' END AS prompt_kind_column,
       missing_positions, coalesce(n, 0) AS repeated_positions, last_received
FROM files LEFT JOIN repeated USING (source_path)
