-- The two words after a field's cue, in messages where its pattern fails.
WITH tried AS (
    SELECT note_id, text, unnest([
        {field: 'city', cue: 'customer from', works: regexp_matches(text, 'customer from ([A-Za-z\s]+),')},
        {field: 'vehicle_color', cue: 'order for', works: regexp_matches(text, 'order for a ([A-Za-z]+)')},
        {field: 'transport_mode', cue: 'dispatch via', works: regexp_matches(text, 'dispatch via ([A-Za-z\s]+)\.')},
        {field: 'delay_days', cue: 'delay of', works: regexp_matches(text, 'delay of (\d+) days')}
    ], recursive := true)
    FROM ${note_texts}
), failed AS (
    SELECT note_id, field, if(contains(text, cue), substr(text, strpos(text, cue) + length(cue)), '') AS rest
    FROM tried
    WHERE NOT works
), quoted AS (
    SELECT note_id, field, array_to_string(string_split(trim(rest, ' '), ' ')[1:2], ' ') AS words FROM failed
)
SELECT field,
    regexp_replace(translate(words, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9]+', '#', 'g') AS wording,
    count(*) AS notes, min(note_id) AS example_note_id
FROM quoted
GROUP BY ALL
