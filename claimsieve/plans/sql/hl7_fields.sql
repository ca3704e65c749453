-- with: segments
WITH by_field AS (
    SELECT message_id, segment_no, segment_id, unnest(pieces) AS piece,
           generate_subscripts(pieces, 1)::INT AS field_no
    FROM (SELECT *, if(segment_id = 'MSH', ['|'] || fields, fields) AS pieces FROM segments)
), by_repetition AS (
    SELECT * REPLACE (unnest(string_split(piece, '~')) AS piece),
           generate_subscripts(string_split(piece, '~'), 1)::INT AS repetition_no
    FROM by_field
    WHERE segment_id <> 'MSH' OR field_no > 2
), by_component AS (
    SELECT * REPLACE (unnest(string_split(piece, '^')) AS piece),
           generate_subscripts(string_split(piece, '^'), 1)::INT AS component_no
    FROM by_repetition
), by_subcomponent AS (
    SELECT * REPLACE (unnest(string_split(piece, '&')) AS piece),
           generate_subscripts(string_split(piece, '&'), 1)::INT AS subcomponent_no
    FROM by_component
)
SELECT * EXCLUDE (piece),
       array_to_string(list_transform(
           regexp_extract_all(piece, '\\[FSTRE]\\|\\|[^\\]+'),
           lambda token: CASE token WHEN '\F\' THEN '|' WHEN '\S\' THEN '^' WHEN '\T\' THEN '&'
                                    WHEN '\R\' THEN '~' WHEN '\E\' THEN '\' ELSE token END
       ), '') AS content
FROM by_subcomponent
WHERE piece <> ''
UNION ALL
SELECT * EXCLUDE (piece), 1, 1, 1, piece
FROM by_field
WHERE segment_id = 'MSH' AND field_no <= 2 AND piece <> ''
