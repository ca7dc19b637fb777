WITH openers AS (
    SELECT * FROM winning_changes
    QUALIFY upper_limit IS DISTINCT FROM lag(upper_limit) OVER (PARTITION BY gudang_id, kind ORDER BY valid_from)
)
SELECT gudang_id, kind, valid_from, lead(valid_from) OVER (PARTITION BY gudang_id, kind ORDER BY valid_from) AS valid_to,
       upper_limit
FROM openers
