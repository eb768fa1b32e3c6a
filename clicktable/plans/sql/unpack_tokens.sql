-- Every token of every accepted line split into slot (bits above 54) and value (low 54 bits).
WITH q AS (
  SELECT line_id, s,
         trim(split_part(s, '|', 1), ' ' || chr(9) || chr(13) || chr(10)) AS head,
         trim(split_part(s, '|', 2), ' ' || chr(9) || chr(13) || chr(10)) AS seg
  FROM (SELECT line_id, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS s FROM log_lines)
), ok AS (
  SELECT line_id, CASE WHEN seg = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(seg, '[ \t\r\n]+') END AS tokens
  FROM q
  WHERE s <> '' AND strpos(s, '|') > 0 AND regexp_matches(head, '[0-9]$')
    AND regexp_full_match(seg, '([+-]?[0-9]+([ \t\r\n]+[+-]?[0-9]+)*)?')
), t AS (
  SELECT line_id, CAST(unnest(range(len(tokens))) AS INTEGER) AS pos, unnest(tokens) AS token FROM ok
), n AS (
  SELECT *, TRY_CAST(token AS HUGEINT) AS v FROM t
)
SELECT line_id, pos, token,
       CASE WHEN v >= 0 AND v < 18446744073709551616 THEN CAST(v // 18014398509481984 AS INTEGER) END AS slot,
       CASE WHEN v >= 0 AND v < 18446744073709551616 THEN CAST(v % 18014398509481984 AS BIGINT) END AS value
FROM n
