-- Rejected log lines with the first failing check.
WITH p AS (
  SELECT line_id, file_name, line_no, line,
         trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS s,
         trim(split_part(trim(line, ' ' || chr(9) || chr(13) || chr(10)), '|', 1), ' ' || chr(9) || chr(13) || chr(10)) AS head,
         trim(split_part(trim(line, ' ' || chr(9) || chr(13) || chr(10)), '|', 2), ' ' || chr(9) || chr(13) || chr(10)) AS seg
  FROM log_lines
), r AS (
  SELECT *, CASE
    WHEN s = '' THEN 'empty'
    WHEN strpos(s, '|') = 0 THEN 'no_pipe'
    WHEN NOT regexp_matches(head, '[0-9]$') THEN 'bad_label'
    WHEN NOT regexp_full_match(seg, '([+-]?[0-9]+([ \t\r\n]+[+-]?[0-9]+)*)?') THEN 'bad_token'
  END AS reason FROM p
)
SELECT line_id, file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL
