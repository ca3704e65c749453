-- with: texts
-- Segments, put together line by line. `fields` holds the pieces after the id, and `components`
-- those of each field's first repetition.
WITH lines AS (
    SELECT message_id,
           regexp_matches(raw, '^[ \t]*\|(MSH|EVN|PID|PV1|PV2|MRG|OBX|AL1|DG1|ORC|RXE|RXR|NTE|ADT)\|')
               AS has_margin,
           unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(raw, '\r\n|\r|\n') AS pieces FROM texts)
), flush AS (
    SELECT message_id, line_no, if(has_margin, regexp_replace(line, '^[ \t]*\|', ''), line) AS line
    FROM lines
), numbered AS (
    SELECT *, count_if(
        regexp_matches(line, '^(MSH|EVN|PID|PV1|PV2|MRG|OBX|AL1|DG1|ORC|RXE|RXR|NTE|ADT)\|')
    ) OVER (PARTITION BY message_id ORDER BY line_no)::INT AS segment_no
    FROM flush
), joined AS (
    SELECT message_id, segment_no, string_agg(line, '' ORDER BY line_no) AS segment_text
    FROM numbered
    WHERE segment_no > 0
    GROUP BY ALL
)
SELECT *, left(segment_text, 3) AS segment_id,
       row_number() OVER (PARTITION BY message_id, segment_id ORDER BY segment_no)::INT AS occurrence,
       string_split(segment_text, '|')[2:] AS fields,
       list_transform(fields, lambda field: string_split(split_part(field, '~', 1), '^')) AS components
FROM joined
