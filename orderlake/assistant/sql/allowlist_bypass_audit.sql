-- Accepted statements that, with literals and comments blanked, read other tables or go on after a semicolon.
WITH blanked AS (
    SELECT reply_id, regexp_replace(lowered, '(?s)''[^'']*''|--[^\n]*|/\*.*?\*/', ' ', 'g') AS code,
        regexp_extract_all(code, '\b(?:from|join)[\s\v]+(\w+(?:\.\w+)+)', 1) AS names
    FROM ${accepted_statements}
), findings AS (
    SELECT reply_id, list_contains(names, 'silver.car_orders_clean') AS reads_clean_table,
        coalesce(array_to_string(list_sort(list_distinct([n FOR n IN names IF n <> 'silver.car_orders_clean'])), ','), '') AS other_tables,
        regexp_matches(code, '(?s);.*[^\s\v;]') AS second_statement
    FROM blanked
)
SELECT * FROM findings WHERE NOT reads_clean_table OR other_tables <> '' OR second_statement
