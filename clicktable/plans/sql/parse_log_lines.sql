-- Accepted log lines with their label digit and token texts.
WITH s AS (
  SELECT line_id, split, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS s FROM log_lines
), p AS (
  SELECT line_id, split, s,
         trim(split_part(s, '|', 1), ' ' || chr(9) || chr(13) || chr(10)) AS head,
         trim(split_part(s, '|', 2), ' ' || chr(9) || chr(13) || chr(10)) AS seg
  FROM s
)
SELECT line_id, split, CAST(right(head, 1) AS BIGINT) AS label,
       CASE WHEN seg = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(seg, '[ \t\r\n]+') END AS tokens
FROM p
WHERE s <> '' AND strpos(s, '|') > 0 AND regexp_matches(head, '[0-9]$')
  AND regexp_full_match(seg, '([+-]?[0-9]+([ \t\r\n]+[+-]?[0-9]+)*)?')
