-- Accepted lines per split, zero for an empty split.
WITH p AS (
  SELECT split, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS s FROM log_lines
), q AS (
  SELECT split, s,
         trim(split_part(s, '|', 1), ' ' || chr(9) || chr(13) || chr(10)) AS head,
         trim(split_part(s, '|', 2), ' ' || chr(9) || chr(13) || chr(10)) AS seg
  FROM p
), ok AS (
  SELECT split FROM q
  WHERE s <> '' AND strpos(s, '|') > 0 AND regexp_matches(head, '[0-9]$')
    AND regexp_full_match(seg, '([+-]?[0-9]+([ \t\r\n]+[+-]?[0-9]+)*)?')
)
SELECT n.split, CAST(count(ok.split) AS BIGINT) AS n
FROM (VALUES ('train'), ('valid')) AS n(split) LEFT JOIN ok ON ok.split = n.split
GROUP BY n.split
