-- number,word lines parsed into a long and a trimmed word.
WITH p AS (
  SELECT line_id, string_split(trim(line, ' ' || chr(9) || chr(13) || chr(10)), ',') AS parts FROM pair_lines
), q AS (
  SELECT line_id, trim(parts[1], ' ' || chr(9) || chr(13) || chr(10)) AS num,
         trim(parts[2], ' ' || chr(9) || chr(13) || chr(10)) AS word, len(parts) AS n
  FROM p
)
SELECT line_id, TRY_CAST(num AS BIGINT) AS c1, word AS c2 FROM q
WHERE n = 2 AND regexp_full_match(num, '[+-]?[0-9]+') AND TRY_CAST(num AS BIGINT) IS NOT NULL
