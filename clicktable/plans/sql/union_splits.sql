-- Accepted lines of both splits, stacked with their split.
WITH p AS (
  SELECT line_id, split, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS s FROM log_lines
), q AS (
  SELECT line_id, split, s,
         trim(split_part(s, '|', 1), ' ' || chr(9) || chr(13) || chr(10)) AS head,
         trim(split_part(s, '|', 2), ' ' || chr(9) || chr(13) || chr(10)) AS seg
  FROM p
)
SELECT line_id, split, CAST(right(head, 1) AS BIGINT) AS label FROM q
WHERE s <> '' AND strpos(s, '|') > 0 AND regexp_matches(head, '[0-9]$')
  AND regexp_full_match(seg, '([+-]?[0-9]+([ \t\r\n]+[+-]?[0-9]+)*)?')
