WITH unit_lists AS (
    SELECT cik, tag, unnest(json_keys(units)) AS unit,
           generate_subscripts(json_keys(units), 1) - 1 AS unit_pos,
           json_extract(unnest(json_extract(units, '$.*')), '$[*]') AS facts
    FROM company_concepts
), figures AS (
    SELECT cik, tag, unit, unit_pos, generate_subscripts(facts, 1) - 1 AS pos, unnest(facts) AS fact
    FROM unit_lists
)
SELECT cik, tag, unit, CAST(unit_pos AS INTEGER) AS unit_pos, CAST(pos AS INTEGER) AS pos,
       fact ->> 'start' AS period_start, fact ->> 'end' AS period_end,
       CAST(fact ->> 'val' AS DOUBLE) AS val, CAST(fact ->> 'fy' AS INTEGER) AS fy,
       fact ->> 'form' AS form, fact ->> 'filed' AS filed
FROM figures
