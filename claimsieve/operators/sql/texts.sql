-- Every message with its text. Bytes that are not UTF-8 are cut into sequences, in hexadecimal,
-- and each that is shorter than its first byte demands becomes U+FFFD.
SELECT message_id, ts, msg_value,
       coalesce(try(decode(msg_value)), decode(unhex(array_to_string(list_transform(
           regexp_extract_all(hex(msg_value),
               '(?:[0-7].)+'
               || '|(?:C[2-9A-F]|D.)[89AB].'
               || '|(?:E0[AB]|ED[89]|E[1-9ABCEF][89AB]).(?:[89AB].)?'
               || '|(?:F0[9AB]|F48|F[123][89AB]).(?:[89AB].){0,2}'
               || '|..'),
           lambda sequence:
               if(sequence SIMILAR TO '[0-7].*|[CD].{3}|E.{5}|F.{7}', sequence, 'EFBFBD')
       ), '')))) AS raw
FROM hl7_messages
WHERE msg_value IS NOT NULL
