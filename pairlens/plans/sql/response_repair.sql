WITH lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY received_at) AS rn FROM responses
    ) WHERE rn = 1
),
files AS (SELECT source_path, count(prompt_type) > 0 AS has_type FROM responses GROUP BY source_path),
fields AS (
    SELECT line_id, unnest([{'f': 1, 'name': 'evaluation', 'v': evaluation}, {'f': 2, 'name': 'amendment_type', 'v': amendment_type},
                            {'f': 3, 'name': 'prompt_kind', 'v': CASE WHEN has_type THEN prompt_type ELSE prompt_template END}], recursive := true)
    FROM lines JOIN files USING (source_path)
),
known AS (
    SELECT 1 AS f, unnest(['CORRECT', 'INCORRECT']) AS value
    UNION ALL SELECT 2, unnest(['unmodified', 'emotion:anger', 'emotion:happy', 'emotion:sad', 'relation:close', 'relation:hierarchical_up',
                                'relation:hierarchical_down', 'stake:high', 'stake:low'])
    UNION ALL SELECT 3, unnest(['original', 'original_neutral', 'correct', 'incorrect'])
),
matched AS (
    SELECT line_id, x.f, name, v, value FROM fields x
    LEFT JOIN known k ON k.f = x.f AND lower(replace(value, '_', '')) = lower(regexp_replace(v, '[\s\x0b_]', '', 'g'))
)
SELECT line_id, max(value) FILTER (f = 1) AS evaluation, max(value) FILTER (f = 2) AS amendment_type, max(value) FILTER (f = 3) AS prompt_kind,
       coalesce(list(name ORDER BY f) FILTER (value <> v), []) AS repaired,
       CASE WHEN count(value) < 3 THEN 'quarantined' WHEN count(*) FILTER (value <> v) > 0 THEN 'repaired' ELSE 'clean' END AS status
FROM matched GROUP BY line_id
