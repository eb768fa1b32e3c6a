-- Orders rendered as packed click-log lines: customer, priority digit, then part and supplier lists.
WITH items AS (
  SELECT l_orderkey,
         list(CASE WHEN l_partkey >= 0 AND l_partkey < 18014398509481984
                   THEN CAST(51 * 18014398509481984::HUGEINT + l_partkey AS VARCHAR) END
              ORDER BY l_linenumber, l_partkey, l_suppkey) AS parts,
         list(CASE WHEN l_suppkey >= 0 AND l_suppkey < 18014398509481984
                   THEN CAST(52 * 18014398509481984::HUGEINT + l_suppkey AS VARCHAR) END
              ORDER BY l_linenumber, l_partkey, l_suppkey) AS supps
  FROM lineitem GROUP BY l_orderkey
), o AS (
  SELECT o_orderkey, CASE WHEN o_orderstatus = 'F' THEN 1 ELSE 0 END AS label,
         CASE WHEN o_orderdate < TIMESTAMP '2001-01-01' THEN 'train' ELSE 'valid' END AS split,
         CASE WHEN o_custkey >= 0 AND o_custkey < 18014398509481984
              THEN CAST(18014398509481984::HUGEINT + o_custkey AS VARCHAR) END AS cust,
         CASE WHEN regexp_extract(coalesce(o_orderpriority, ''), '[0-9]') <> ''
              THEN CAST(2 * 18014398509481984::HUGEINT + CAST(regexp_extract(o_orderpriority, '[0-9]') AS BIGINT) AS VARCHAR) END AS prio,
         parts, supps
  FROM orders LEFT JOIN items ON l_orderkey = o_orderkey
)
SELECT o_orderkey AS row_id, split, CAST(label AS BIGINT) AS label,
       CAST(label AS VARCHAR) || ' | ' ||
       array_to_string(list_filter(list_concat([cust, prio], coalesce(parts, []), coalesce(supps, [])), lambda x: x IS NOT NULL), ' ') AS line
FROM o
