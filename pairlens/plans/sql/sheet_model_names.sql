SELECT row_id, sheet, model,
       CASE sheet WHEN 'warm_ft' THEN 'warm' WHEN 'cold_ft' THEN 'cold' WHEN 'warm_sysprompt' THEN 'system' END
           AS condition,
       regexp_replace(regexp_replace(model, '-sys-prompt$', ''), '-cold$', '') AS base_model
FROM result_sheets
