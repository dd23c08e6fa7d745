"""Shared pieces of the reference SQL (DuckDB dialect) that state what the jobs compute.

Each job module keeps its own full SQL beside its code; these fragments are
the common starting points those statements are built from.
"""

# Clean, unique trades: null ts or exchange dropped, a non-positive price is
# null, one row per trade_id taken from its earliest-received copy.
TRADES_CTE = """
valid AS (
  SELECT trade_id, ts, exchange, side,
         CASE WHEN isfinite(qty) THEN qty END AS qty,
         CASE WHEN isfinite(trade_price) AND trade_price > 0 THEN trade_price END AS trade_price,
         received_at
  FROM ticks WHERE ts IS NOT NULL AND exchange IS NOT NULL
),
trades AS (
  SELECT trade_id, ts, exchange, side, qty, trade_price, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id
      ORDER BY received_at, side NULLS FIRST, qty NULLS FIRST, trade_price NULLS FIRST) AS rn
    FROM valid) WHERE rn = 1
)"""

# Sparse bars with activity, flow and prices, then the dense spine and the
# dense bars with zero-filled activity and carried prices.
BARS_CTE = TRADES_CTE + """,
sparse AS (
  SELECT exchange, time_bucket(INTERVAL 15 MINUTE, ts) AS "timestamp",
    coalesce(sum(qty), 0) AS volume, count(*) AS num_trades,
    coalesce(avg(qty), 0) AS avg_trade_size, coalesce(median(qty), 0) AS median_trade_size,
    coalesce(sum(qty * trade_price), 0) AS trade_notional,
    coalesce(sum(CASE WHEN side = 'B' THEN qty END), 0) AS buy_volume,
    coalesce(sum(CASE WHEN side = 'S' THEN qty END), 0) AS sell_volume,
    coalesce(sum(CASE WHEN side = 'B' THEN qty * trade_price END), 0) AS buy_notional,
    coalesce(sum(CASE WHEN side = 'S' THEN qty * trade_price END), 0) AS sell_notional,
    arg_min(trade_price, (ts, trade_id)) FILTER (WHERE trade_price IS NOT NULL) AS open_price,
    max(trade_price) AS high_price, min(trade_price) AS low_price,
    arg_max(trade_price, (ts, trade_id)) FILTER (WHERE trade_price IS NOT NULL) AS close_price
  FROM trades GROUP BY ALL
),
bounds AS (SELECT exchange, min("timestamp") AS lo, max("timestamp") AS hi FROM sparse GROUP BY exchange),
spine AS (SELECT exchange, unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS "timestamp" FROM bounds),
dense0 AS (
  SELECT s.exchange, s."timestamp",
    coalesce(b.volume, 0) AS volume, coalesce(b.num_trades, 0) AS num_trades,
    coalesce(b.avg_trade_size, 0) AS avg_trade_size, coalesce(b.median_trade_size, 0) AS median_trade_size,
    coalesce(b.trade_notional, 0) AS trade_notional,
    coalesce(b.buy_volume, 0) AS buy_volume, coalesce(b.sell_volume, 0) AS sell_volume,
    coalesce(b.buy_notional, 0) AS buy_notional, coalesce(b.sell_notional, 0) AS sell_notional,
    b.open_price AS o, b.high_price AS h, b.low_price AS l,
    last_value(b.close_price IGNORE NULLS) OVER (PARTITION BY s.exchange ORDER BY s."timestamp"
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_price
  FROM spine s LEFT JOIN sparse b USING (exchange, "timestamp")
),
dense AS (
  SELECT * EXCLUDE (o, h, l), coalesce(o, close_price) AS open_price, coalesce(h, close_price) AS high_price,
    coalesce(l, close_price) AS low_price FROM dense0
)"""

# Day totals over the dense bars.
DAILY_CTE = BARS_CTE + """,
daily AS (SELECT exchange, CAST("timestamp" AS DATE) AS day, sum(volume) AS day_volume FROM dense GROUP BY ALL)"""
