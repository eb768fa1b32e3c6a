-- Tokens of declared slots, named by feature, values as decimal text.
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
  SELECT line_id, CAST(unnest(range(len(tokens))) AS INTEGER) AS pos, TRY_CAST(unnest(tokens) AS HUGEINT) AS v FROM ok
)
SELECT t.line_id, t.pos, f.feature, f.kind, CAST(CAST(v % 18014398509481984 AS BIGINT) AS VARCHAR) AS value
FROM t JOIN feature_slots f ON f.slot = CAST(v // 18014398509481984 AS INTEGER)
WHERE v >= 0 AND v < 18446744073709551616
