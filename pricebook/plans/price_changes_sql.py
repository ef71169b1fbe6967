"""The results about prices over time and their screening restated in DuckDB SQL.

Each constant is one complete query over the view ``feed_lines``, written from
the definitions with whole-item windows and self-joins, for tests to compare.
"""

from __future__ import annotations

from pricebook.plans.duckdb_sql import FEED_CTES

# Price and name after every landing of an item, and before it.
_STATES = FEED_CTES + """,
placed AS (
  SELECT CAST(CASE WHEN kind = 'name' THEN t[2] ELSE t[1] END AS BIGINT) AS item_id, landed_at AS moment, kind, t,
         row_number() OVER (PARTITION BY kind, CAST(CASE WHEN kind = 'name' THEN t[2] ELSE t[1] END AS BIGINT), landed_at
                            ORDER BY source_path DESC, line_offset DESC) AS nth
  FROM validated WHERE valid_64),
landed AS (
  SELECT item_id, moment, max(CASE WHEN kind = 'price' THEN CAST(t[2] AS BIGINT) END) AS price,
         max(CASE WHEN kind = 'name' THEN t[1] END) AS name
  FROM placed WHERE nth = 1 GROUP BY item_id, moment),
known AS (
  SELECT item_id, moment, last_value(price IGNORE NULLS) OVER w AS price, last_value(name IGNORE NULLS) OVER w AS name
  FROM landed WINDOW w AS (PARTITION BY item_id ORDER BY moment)),
states AS (
  SELECT *, lag(price) OVER w AS old_price, lag(name) OVER w AS old_name
  FROM known WINDOW w AS (PARTITION BY item_id ORDER BY moment)),
moves AS (
  SELECT item_id, moment, old_price, price, price > old_price AS rising FROM states WHERE price <> old_price)
"""

PRICE_IN_FORCE_SQL = _STATES + """
SELECT item_id, name, price, moment AS valid_from, lead(moment) OVER (PARTITION BY item_id ORDER BY moment) AS valid_until
FROM states
WHERE price IS NOT NULL AND (old_price IS NULL OR price <> old_price OR name IS DISTINCT FROM old_name)
"""

PRICE_RUNS_SQL = _STATES + """,
turns AS (
  SELECT *, CASE WHEN rising IS DISTINCT FROM lag(rising) OVER (PARTITION BY item_id ORDER BY moment) THEN 1 ELSE 0 END AS turn
  FROM moves),
numbered AS (SELECT *, sum(turn) OVER (PARTITION BY item_id ORDER BY moment) AS run FROM turns),
runs AS (
  SELECT item_id, rising, run, count(*) AS changes, arg_min(old_price, moment) AS from_price, arg_max(price, moment) AS to_price,
         min(moment) AS started_at, max(moment) AS ended_at
  FROM numbered GROUP BY item_id, rising, run)
SELECT item_id, CASE WHEN rising THEN 'rising' ELSE 'falling' END AS direction, changes, from_price, to_price, started_at, ended_at
FROM runs
QUALIFY row_number() OVER (PARTITION BY item_id, rising ORDER BY changes DESC, run) = 1
"""

REPRICED_TOGETHER_SQL = _STATES + """,
counts AS (SELECT item_id, count(*) AS n FROM moves GROUP BY item_id),
met AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS together
  FROM moves a JOIN moves b ON a.moment = b.moment AND a.item_id < b.item_id GROUP BY ALL)
SELECT item_a, item_b, together, a.n + b.n - together AS either
FROM met JOIN counts a ON a.item_id = item_a JOIN counts b ON b.item_id = item_b
WHERE together >= 3 AND together >= 0.5 * (a.n + b.n - together)
"""

DELIVERY_GAPS_SQL = FEED_CTES + """,
files AS (SELECT source_path, min(landed_at) AS moment, count(*) AS lines FROM visible GROUP BY source_path),
gaps AS (
  SELECT *, CASE WHEN moment - lag(moment) OVER (ORDER BY moment, source_path) < INTERVAL 1 HOUR THEN 0 ELSE 1 END AS begins FROM files),
numbered AS (SELECT *, sum(begins) OVER (ORDER BY moment, source_path ROWS UNBOUNDED PRECEDING) AS burst FROM gaps)
SELECT min(moment) AS started_at, max(moment) AS ended_at, count(*) AS files, sum(lines) AS lines,
       lead(min(moment)) OVER (ORDER BY burst) AS next_at
FROM numbered GROUP BY burst
"""

PRICE_SCREENING_JOB_SQL = FEED_CTES + """,
u AS (SELECT item_id, price, CAST(price AS HUGEINT) AS p, count(*) AS n FROM prices GROUP BY ALL),
judged AS (
  SELECT a.item_id, a.price, sum(b.n) AS quotes,
         sum(CASE WHEN a.p > 0 AND b.p > 0 AND a.p <= 10 * b.p AND b.p <= 10 * a.p THEN b.n ELSE 0 END) AS agreeing
  FROM u a JOIN u b ON a.item_id = b.item_id GROUP BY a.item_id, a.price)
SELECT item_id, name, price, quotes, agreeing, 2 * agreeing <= quotes AS suspect
FROM judged LEFT JOIN one_name USING (item_id)
"""
