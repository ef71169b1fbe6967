"""The jobs of :mod:`pricebook.plans.on_tables` restated in DuckDB SQL.

Each constant is one complete query over views named after the tables
(``feed_lines``, ``item_names``, ``item_prices``). They are written
independently of the Spark plans, row by row from the definitions, and the
tests compare every Spark result with its statement here.
"""

from __future__ import annotations

# An integer token of 64 or 32 bits: sign, ASCII digits, value in range.
_INT64 = "(coalesce(regexp_full_match({t}, '[+-]?[0-9]+'), false) AND TRY_CAST({t} AS BIGINT) IS NOT NULL)"
_INT32 = "(coalesce(regexp_full_match({t}, '[+-]?[0-9]+'), false) AND TRY_CAST({t} AS INTEGER) IS NOT NULL)"


def _valid(bits_template: str) -> str:
    t0 = bits_template.format(t="t[1]")
    t1 = bits_template.format(t="t[2]")
    return f"CASE WHEN kind = 'price' THEN ({t0} AND {t1}) ELSE {t1} END"


# Visible, de-duplicated feed lines with kind and validity; a prefix of CTEs.
FEED_CTES = f"""
WITH visible AS (
  SELECT source_path, line_offset, any_value(line) AS line, min(landed_at) AS landed_at
  FROM feed_lines
  WHERE left(string_split(source_path, '/')[-1], 1) NOT IN ('_', '.')
  GROUP BY source_path, line_offset),
tokens AS (
  SELECT *, CASE WHEN contains(source_path, 'price') THEN 'price' ELSE 'name' END AS kind,
         string_split(line, ' ') AS t
  FROM visible),
validated AS (
  SELECT *, {_valid(_INT64)} AS valid_64, {_valid(_INT32)} AS valid_32 FROM tokens),
names AS (
  SELECT source_path, line_offset, CAST(t[2] AS BIGINT) AS item_id, t[1] AS name
  FROM validated WHERE kind = 'name' AND valid_64),
prices AS (
  SELECT source_path, line_offset, CAST(t[1] AS BIGINT) AS item_id,
         CAST(t[2] AS BIGINT) AS price, t[2] AS price_text
  FROM validated WHERE kind = 'price' AND valid_64),
names32 AS (
  SELECT item_id, name FROM (
    SELECT CAST(t[2] AS BIGINT) AS item_id, t[1] AS name
    FROM validated WHERE kind = 'name' AND valid_32)),
prices32 AS (
  SELECT CAST(t[1] AS BIGINT) AS item_id, CAST(t[2] AS BIGINT) AS price, t[2] AS price_text
  FROM validated WHERE kind = 'price' AND valid_32),
one_name AS (SELECT item_id, max(name) AS name FROM names GROUP BY item_id)
"""

# Typed tables with their nulls dropped; a prefix of CTEs.
TABLE_CTES = """
WITH p AS (SELECT item_id, price, price_text FROM item_prices WHERE price IS NOT NULL),
n AS (SELECT item_id, name FROM item_names WHERE name IS NOT NULL),
chosen AS (SELECT item_id, max(name) AS name FROM n GROUP BY item_id),
uniq AS (SELECT DISTINCT item_id, price FROM p),
tagged AS (
  SELECT item_id, 'name' AS kind, CAST(-1 AS BIGINT) AS sort_key, 'name' || name AS payload FROM n
  UNION ALL
  SELECT item_id, 'price', price, coalesce(price_text, CAST(price AS VARCHAR)) FROM p),
labelled AS (
  SELECT item_id, sort_key, payload,
         first_value(payload) OVER w AS label, row_number() OVER w AS rn
  FROM tagged
  WINDOW w AS (PARTITION BY item_id ORDER BY sort_key, payload DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

SCAN_LINES_SQL = FEED_CTES + "SELECT line FROM visible"

SCAN_WITH_SOURCE_SQL = FEED_CTES + "SELECT source_path, line_offset, line FROM visible"

ROUTE_BY_PATH_SQL = FEED_CTES + "SELECT source_path, line_offset, line, kind FROM validated"

VALIDATE_LINES_SQL = (
    FEED_CTES + "SELECT source_path, line_offset, line, kind, valid_64, valid_32 FROM validated"
)

PARSE_NAMES_SQL = FEED_CTES + "SELECT source_path, line_offset, item_id, name FROM names"

PARSE_PRICES_SQL = (
    FEED_CTES + "SELECT source_path, line_offset, item_id, price, price_text FROM prices"
)

FEED_QUARANTINE_SQL = FEED_CTES + """
SELECT source_path, line_offset, kind, line, landed_at FROM validated WHERE NOT valid_64"""

FEED_FILE_SUMMARY_SQL = f"""
WITH per_line AS (
  SELECT source_path, line_offset, count(*) AS copies,
         bool_or({_valid(_INT64)}) AS valid,
         min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM (SELECT *, CASE WHEN contains(source_path, 'price') THEN 'price' ELSE 'name' END AS kind,
               string_split(line, ' ') AS t FROM feed_lines)
  GROUP BY source_path, line_offset)
SELECT source_path,
       left(string_split(source_path, '/')[-1], 1) IN ('_', '.') AS hidden,
       CASE WHEN contains(source_path, 'price') THEN 'price' ELSE 'name' END AS kind,
       count(*) AS lines, sum(copies)::BIGINT AS copies,
       count(*) FILTER (WHERE valid) AS valid_lines,
       min(first_landed_at) AS first_landed_at, max(last_landed_at) AS last_landed_at
FROM per_line GROUP BY source_path"""

ROUTING_AUDIT_SQL = f"""
WITH per_line AS (
  SELECT source_path, line_offset,
         bool_or({_INT64.format(t="t[2]")}) AS as_name,
         bool_or({_INT64.format(t="t[1]")} AND {_INT64.format(t="t[2]")}) AS as_price
  FROM (SELECT *, string_split(line, ' ') AS t FROM feed_lines
        WHERE left(string_split(source_path, '/')[-1], 1) NOT IN ('_', '.'))
  GROUP BY source_path, line_offset)
SELECT source_path,
       CASE WHEN contains(source_path, 'price') THEN 'price' ELSE 'name' END AS kind,
       count(*) AS lines,
       count(*) FILTER (WHERE as_name) AS as_name,
       count(*) FILTER (WHERE as_price) AS as_price
FROM per_line GROUP BY source_path"""

FEED_OFFSET_CHECK_SQL = """
WITH d AS (SELECT DISTINCT source_path, line_offset, line FROM feed_lines),
o AS (
  SELECT source_path, line_offset,
         lag(line_offset + strlen(line) + 1)
           OVER (PARTITION BY source_path ORDER BY line_offset, line) AS prev_end
  FROM d)
SELECT source_path, line_offset, coalesce(prev_end, 0) AS expected
FROM o WHERE line_offset <> coalesce(prev_end, 0)"""

FEED_ITEM_PRICE_LISTS_SQL = FEED_CTES + """
SELECT p.item_id, o.name, list_sort(list(DISTINCT p.price)) AS prices
FROM prices p LEFT JOIN one_name o USING (item_id)
GROUP BY p.item_id, o.name"""

ORPHAN_PRICES_SQL = FEED_CTES + """
SELECT item_id, count(*) AS price_lines, min(price) AS low, max(price) AS high
FROM prices WHERE item_id NOT IN (SELECT item_id FROM names)
GROUP BY item_id"""

UNPRICED_ITEMS_SQL = FEED_CTES + """
SELECT item_id, name FROM one_name WHERE item_id NOT IN (SELECT item_id FROM prices)"""

NAME_CONFLICTS_SQL = FEED_CTES + """
SELECT item_id, list_sort(list(DISTINCT name)) AS names, max(name) AS chosen
FROM names GROUP BY item_id HAVING count(DISTINCT name) >= 2"""

SHARED_NAMES_SQL = FEED_CTES + """
SELECT name, list_sort(list(DISTINCT item_id)) AS item_ids
FROM names GROUP BY name HAVING count(DISTINCT item_id) >= 2"""

DISTINCT_PRICE_REPORT_JOB_SQL = FEED_CTES + """
SELECT d.item_id, o.name, d.price
FROM (SELECT DISTINCT item_id, price FROM prices) d LEFT JOIN one_name o USING (item_id)
ORDER BY d.item_id, d.price"""

FULL_PRICE_REPORT_JOB_SQL = FEED_CTES + """
SELECT CAST(((p.item_id % 2) + 2) % 2 AS INTEGER) AS shard, p.item_id, o.name, p.price
FROM prices p JOIN one_name o USING (item_id)"""

FULL_PRICE_REPORT_EXACT_JOB_SQL = FEED_CTES + """,
tagged AS (
  SELECT item_id, CAST(-1 AS BIGINT) AS sort_key, 'name' || name AS payload FROM names32
  UNION ALL SELECT item_id, price, price_text FROM prices32),
labelled AS (
  SELECT item_id, payload, first_value(payload) OVER w AS label, row_number() OVER w AS rn
  FROM tagged
  WINDOW w AS (PARTITION BY item_id ORDER BY sort_key, payload DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT CAST(((item_id % 2) + 2) % 2 AS INTEGER) AS shard, item_id, label, payload
FROM labelled WHERE rn > 1"""

TAGGED_UNION_SQL = TABLE_CTES + "SELECT item_id, kind, sort_key, payload FROM tagged"

SPLIT_TAGGED_SQL = TABLE_CTES + """
SELECT item_id, name, CAST(NULL AS BIGINT) AS price FROM n
UNION ALL SELECT item_id, NULL, price FROM p"""

JOIN_KEEP_ORPHANS_SQL = TABLE_CTES + """
SELECT p.item_id, n.name, p.price FROM p LEFT JOIN n USING (item_id)"""

JOIN_ONE_TO_MANY_SQL = TABLE_CTES + """
SELECT p.item_id, n.name, p.price FROM p JOIN n USING (item_id)"""

COGROUP_ITEMS_SQL = TABLE_CTES + """
SELECT item_id, coalesce(a.names, []::VARCHAR[]) AS names, coalesce(b.prices, []::BIGINT[]) AS prices
FROM (SELECT item_id, list(name ORDER BY name) AS names FROM n GROUP BY item_id) a
FULL JOIN (SELECT item_id, list(price ORDER BY price) AS prices FROM p GROUP BY item_id) b
USING (item_id)"""

DISTINCT_PRICES_SQL = TABLE_CTES + "SELECT item_id, price FROM uniq"

RESOLVE_NAME_SQL = "SELECT item_id, max(name) AS name FROM item_names GROUP BY item_id"

SORTED_PRICE_SET_SQL = TABLE_CTES + """
SELECT item_id, list(price ORDER BY price) AS prices FROM uniq GROUP BY item_id"""

EXPLODE_PRICES_SQL = TABLE_CTES + """
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY price) - 1 AS pos, price
FROM uniq"""

LABEL_BY_FIRST_ROW_SQL = TABLE_CTES + """
SELECT item_id, sort_key, label, payload FROM labelled WHERE rn > 1"""

GLOBAL_SORT_SQL = TABLE_CTES + """
SELECT row_number() OVER (ORDER BY item_id, price) - 1 AS pos, item_id, price FROM p"""

SECONDARY_SORT_SQL = TABLE_CTES + """
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY price) - 1 AS pos_in_item, price
FROM p"""

SHARD_BY_MODULO_SQL = TABLE_CTES + """
SELECT CAST(((item_id % 2) + 2) % 2 AS INTEGER) AS shard, item_id, price FROM p"""

ITEM_PRICE_LISTS_SQL = TABLE_CTES + """
SELECT u.item_id, c.name, list(u.price ORDER BY u.price) AS prices
FROM uniq u LEFT JOIN chosen c USING (item_id) GROUP BY u.item_id, c.name"""

DISTINCT_PRICE_REPORT_SQL = TABLE_CTES + """
SELECT u.item_id, c.name, u.price FROM uniq u LEFT JOIN chosen c USING (item_id)
ORDER BY u.item_id, u.price"""

FULL_PRICE_REPORT_SQL = TABLE_CTES + """
SELECT CAST(((p.item_id % 2) + 2) % 2 AS INTEGER) AS shard, p.item_id, c.name, p.price
FROM p JOIN chosen c USING (item_id)"""

FULL_PRICE_REPORT_EXACT_SQL = TABLE_CTES + """
SELECT CAST(((item_id % 2) + 2) % 2 AS INTEGER) AS shard, item_id, label, payload
FROM labelled WHERE rn > 1"""

WRITE_KV_TEXT_SQL = TABLE_CTES + """
SELECT concat_ws(chr(9), n.name, CAST(p.price AS VARCHAR)) AS line
FROM p LEFT JOIN n USING (item_id)"""

WRITE_SHARDED_KV_TEXT_SQL = TABLE_CTES + """
SELECT shard, row_number() OVER (PARTITION BY shard ORDER BY item_id, price) - 1 AS pos,
       concat_ws(chr(9), name, CAST(price AS VARCHAR)) AS line
FROM (SELECT CAST(((p.item_id % 2) + 2) % 2 AS INTEGER) AS shard, p.item_id, c.name, p.price
      FROM p JOIN chosen c USING (item_id))"""

ITEM_PRICE_HISTORY_SQL = FEED_CTES + """,
seen AS (
  SELECT CAST(t[1] AS BIGINT) AS item_id, CAST(t[2] AS BIGINT) AS price,
         min(landed_at) AS first_landed_at
  FROM validated WHERE kind = 'price' AND valid_64
  GROUP BY 1, 2)
SELECT item_id, price, first_landed_at,
       count(*) OVER (PARTITION BY item_id ORDER BY first_landed_at
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prices_known
FROM seen"""

LATE_FILES_SQL = """
WITH files AS (
  SELECT source_path, regexp_extract(source_path, 'batch=([^/]*)', 1) AS batch,
         min(landed_at) AS landed_at, count(DISTINCT line_offset) AS lines
  FROM feed_lines
  WHERE left(string_split(source_path, '/')[-1], 1) NOT IN ('_', '.')
  GROUP BY source_path),
batches AS (
  SELECT batch, min(landed_at) AS batch_first_landed_at FROM files WHERE batch <> '' GROUP BY batch)
SELECT f.source_path, f.batch,
       CASE WHEN contains(f.source_path, 'price') THEN 'price' ELSE 'name' END AS kind,
       f.landed_at, b.batch_first_landed_at, f.landed_at - b.batch_first_landed_at AS late_by, f.lines
FROM files f JOIN batches b ON f.batch = b.batch
WHERE f.landed_at - b.batch_first_landed_at > INTERVAL 24 HOUR"""


FEED_COPY_AUDIT_SQL = """
WITH per_line AS (
  SELECT source_path, line_offset, count(*) AS copies, count(DISTINCT line) AS texts
  FROM feed_lines GROUP BY ALL),
per_file AS (SELECT source_path, max(copies) AS deliveries FROM per_line GROUP BY source_path)
SELECT source_path, deliveries, count(*) AS lines,
       count(*) FILTER (copies < deliveries OR texts > 1) AS differing_lines,
       count(*) FILTER (copies < deliveries OR texts > 1) = 0 AS identical
FROM per_line JOIN per_file USING (source_path) WHERE deliveries >= 2
GROUP BY source_path, deliveries
"""

ITEM_PRICE_SUMMARY_SQL = TABLE_CTES + """,
frequent AS (
  SELECT item_id, price AS usual FROM p GROUP BY item_id, price
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, price) = 1)
SELECT item_id, any_value(name) AS name, count(*) AS quotes, count(DISTINCT price) AS distinct_prices,
       min(price) AS low, median(price) AS median, max(price) AS high, any_value(usual) AS usual
FROM p JOIN frequent USING (item_id) LEFT JOIN chosen USING (item_id) GROUP BY item_id
"""

CATALOG_LOAD_JOB_SQL = FEED_CTES + """
SELECT DISTINCT 'name' AS kind, item_id, name, CAST(NULL AS BIGINT) AS price FROM names n
WHERE NOT EXISTS (FROM item_names t WHERE t.item_id = n.item_id AND t.name = n.name)
UNION ALL
SELECT DISTINCT 'price', item_id, NULL, price FROM prices p
WHERE NOT EXISTS (FROM item_prices t WHERE t.item_id = p.item_id AND t.price = p.price)
"""
