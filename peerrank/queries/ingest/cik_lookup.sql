WITH maps AS (
    SELECT map_id, json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.*') AS members
    FROM cik_maps
), entries AS (
    SELECT map_id, generate_subscripts(members, 1) AS pos,
           unnest(members) ->> 'ticker' AS ticker, unnest(members) ->> 'cik_str' AS digits
    FROM maps
)
SELECT ticker, printf('%010d', CAST(digits AS BIGINT)) AS cik
FROM entries
WHERE ticker IS NOT NULL AND digits IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY map_id DESC, pos DESC) = 1
