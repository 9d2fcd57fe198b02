"""Independent SQL statements of the warehouse queries, for DuckDB.

Each constant states, in plain SQL over the raw source tables (registered as
views under their table names), what one query returns.  Tests run both and
compare.  They are written from the definitions, not from the Spark plans:
windows and correlated lookups where the Spark jobs use aggregates and joins.
"""

# -------------------------------------------------------------- shared parts

_LATEST_ORDERS = """
latest_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT o.*, row_number() OVER (PARTITION BY _id
      ORDER BY update_ts DESC NULLS LAST, final_status DESC NULLS LAST, date DESC NULLS LAST,
               "user".id DESC NULLS LAST, restaurant.id DESC NULLS LAST, cost DESC NULLS LAST,
               payment DESC NULLS LAST) AS rn
    FROM order_docs o) WHERE rn = 1)"""

_RESTAURANT_VERSIONS = """
rest_changes AS (
  SELECT _id AS restaurant_id, update_ts, max(name) AS restaurant_name
  FROM restaurant_docs GROUP BY 1, 2),
rest_marked AS (
  SELECT *, lag(restaurant_name) OVER w AS prev, row_number() OVER w AS rn
  FROM rest_changes WINDOW w AS (PARTITION BY restaurant_id ORDER BY update_ts)),
rest_versions AS (
  SELECT restaurant_id, restaurant_name, update_ts AS active_from,
    coalesce(lead(update_ts) OVER (PARTITION BY restaurant_id ORDER BY update_ts),
             TIMESTAMP '2099-12-31 00:00:00') AS active_to
  FROM rest_marked WHERE rn = 1 OR prev IS DISTINCT FROM restaurant_name),
rest_versions_f AS (
  SELECT *, min(active_from) OVER (PARTITION BY restaurant_id) AS first_from FROM rest_versions)"""

_STAGED_DELIVERIES = """
staged_deliveries AS (
  SELECT * EXCLUDE (rn, fetched_at) FROM (
    SELECT d.*, row_number() OVER (PARTITION BY delivery_id
      ORDER BY fetched_at ASC, delivery_ts DESC NULLS LAST, order_id DESC NULLS LAST) AS rn
    FROM delivery_feed d) WHERE rn = 1)"""

_DIM_ORDERS = _LATEST_ORDERS + "," + _RESTAURANT_VERSIONS + "," + _STAGED_DELIVERIES + """,
final_orders AS (
  SELECT _id AS order_key, final_status AS order_status, "user".id AS user_id,
         restaurant.id AS restaurant_id, date AS ts
  FROM latest_orders
  WHERE final_status IN ('CLOSED', 'CANCELLED')
    AND "user".id IN (SELECT _id FROM user_docs)
    AND restaurant.id IN (SELECT _id FROM restaurant_docs)),
chosen_delivery AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.*, row_number() OVER (PARTITION BY order_id
      ORDER BY delivery_ts DESC NULLS LAST, delivery_id DESC NULLS LAST) AS rn
    FROM staged_deliveries s) WHERE rn = 1),
orders_delivery AS (
  SELECT f.*, c.order_id IS NOT NULL AS has_delivery, c.courier_id AS raw_courier_id,
    c.rate AS raw_rate, c.sum AS raw_sum, c.tip_sum AS raw_tip_sum,
    coalesce(c.courier_id IN (SELECT _id FROM courier_feed), false) AS courier_known
  FROM final_orders f LEFT JOIN chosen_delivery c ON c.order_id = f.order_key),
dim_orders AS (
  SELECT o.order_key, o.order_status, o.user_id, o.restaurant_id,
    v.active_from AS restaurant_active_from, o.ts,
    CASE WHEN courier_known THEN raw_courier_id END AS courier_id,
    CASE WHEN courier_known THEN raw_rate END AS rate,
    CASE WHEN courier_known THEN raw_sum END AS sum,
    CASE WHEN courier_known THEN raw_tip_sum END AS tip_sum
  FROM orders_delivery o LEFT JOIN rest_versions_f v
    ON v.restaurant_id = o.restaurant_id
   AND ((v.active_from <= o.ts AND o.ts < v.active_to)
        OR (v.active_from = v.first_from AND o.ts < v.first_from)
        OR (o.ts IS NULL AND v.active_to = TIMESTAMP '2099-12-31')))"""

_COURIER_NAMES = """
courier_names AS (SELECT _id AS courier_id, max(name) AS courier_name FROM courier_feed GROUP BY 1)"""

_PAYOUTS = """
courier_orders AS (
  SELECT order_key, courier_id, CAST(year(ts) AS INTEGER) AS settlement_year,
    CAST(month(ts) AS INTEGER) AS settlement_month, rate, sum, tip_sum
  FROM dim_orders WHERE courier_id IS NOT NULL),
month_stats AS (
  SELECT courier_id, settlement_year, settlement_month, avg(rate) AS rate_avg,
    sum(rate) AS rsum, count(rate) AS rcnt
  FROM courier_orders GROUP BY 1, 2, 3),
priced AS (
  SELECT o.*, s.rate_avg,
    CASE WHEN s.rcnt = 0 THEN NULL
         WHEN s.rsum < 4 * s.rcnt THEN 0.05 WHEN 2 * s.rsum < 9 * s.rcnt THEN 0.07
         WHEN 10 * s.rsum < 49 * s.rcnt THEN 0.08 ELSE 0.10 END AS share,
    CASE WHEN s.rcnt = 0 THEN NULL
         WHEN s.rsum < 4 * s.rcnt THEN 100 WHEN 2 * s.rsum < 9 * s.rcnt THEN 150
         WHEN 10 * s.rsum < 49 * s.rcnt THEN 175 ELSE 200 END AS floor_amount
  FROM courier_orders o JOIN month_stats s
    ON s.courier_id IS NOT DISTINCT FROM o.courier_id
   AND s.settlement_year IS NOT DISTINCT FROM o.settlement_year
   AND s.settlement_month IS NOT DISTINCT FROM o.settlement_month),
payouts AS (
  SELECT *, CASE WHEN sum IS NOT NULL AND share IS NOT NULL
                 THEN greatest(sum * share, floor_amount) END AS payout
  FROM priced)"""

_LEGACY_PAYOUTS = _PAYOUTS.replace("""payouts AS (
  SELECT *, CASE WHEN sum IS NOT NULL AND share IS NOT NULL
                 THEN greatest(sum * share, floor_amount) END AS payout
  FROM priced)""", """payouts AS (
  SELECT *, CASE WHEN sum IS NULL OR share IS NULL THEN NULL
                 WHEN share = 0.08 AND sum * 0.08 < 150 THEN 175
                 WHEN share = 0.08 AND sum * 0.08 >= 175 THEN sum * 0.08
                 WHEN share = 0.08 THEN NULL
                 ELSE greatest(sum * share, floor_amount) END AS payout
  FROM priced)""")

_LEDGER_SELECT = """
SELECT courier_id, n.courier_name, settlement_year, settlement_month,
  count(*) AS orders_count,
  CAST(sum(sum) AS DECIMAL(28,4)) AS orders_total_sum,
  CAST(avg(rate) AS DOUBLE) AS rate_avg,
  CAST(sum(sum) * 0.25 AS DECIMAL(28,4)) AS order_processing_fee,
  CAST(sum(payout) AS DECIMAL(28,4)) AS courier_order_sum,
  CAST(sum(tip_sum) AS DECIMAL(28,4)) AS courier_tips_sum,
  CAST(sum(payout) + sum(tip_sum) * 0.95 AS DECIMAL(28,4)) AS courier_reward_sum
FROM payouts LEFT JOIN courier_names n USING (courier_id)
GROUP BY courier_id, n.courier_name, settlement_year, settlement_month"""

COURIER_LEDGER = "WITH " + _DIM_ORDERS + "," + _COURIER_NAMES + "," + _PAYOUTS + _LEDGER_SELECT

COURIER_LEDGER_LEGACY_GAP = ("WITH " + _DIM_ORDERS + "," + _COURIER_NAMES + "," + _LEGACY_PAYOUTS
                             + _LEDGER_SELECT)

COURIER_ORDER_PAYOUTS = "WITH " + _DIM_ORDERS + "," + _PAYOUTS + """
SELECT order_key, courier_id, settlement_year, settlement_month, sum, rate_avg,
  CAST(share AS DECIMAL(4,2)) AS tier_share, CAST(payout AS DECIMAL(28,4)) AS payout
FROM payouts"""

COURIER_TIER_DISTRIBUTION = "WITH " + _DIM_ORDERS + "," + _COURIER_NAMES + "," + _PAYOUTS + """,
ledger AS (""" + _LEDGER_SELECT + """)
SELECT settlement_year, settlement_month,
  CAST(CASE WHEN rate_avg IS NULL THEN NULL WHEN rate_avg < 4 THEN 0.05 WHEN rate_avg < 4.5 THEN 0.07
       WHEN rate_avg < 4.9 THEN 0.08 ELSE 0.10 END AS DECIMAL(4,2)) AS tier_share,
  count(*) AS couriers, CAST(sum(courier_reward_sum) AS DECIMAL(28,4)) AS reward
FROM ledger GROUP BY 1, 2, 3"""

DIM_ORDERS = "WITH " + _DIM_ORDERS + " SELECT * FROM dim_orders"

ORDERS_MISSING_DELIVERY = "WITH " + _DIM_ORDERS + """
SELECT order_key, order_status,
  CASE WHEN has_delivery THEN 'unknown_courier' ELSE 'no_delivery' END AS reason,
  CASE WHEN has_delivery THEN raw_courier_id END AS raw_courier_id
FROM orders_delivery WHERE NOT courier_known"""

COURIER_MONTHLY_PERFORMANCE = "WITH " + _STAGED_DELIVERIES + """
SELECT courier_id, CAST(year(delivery_ts) AS INTEGER) AS year,
  CAST(month(delivery_ts) AS INTEGER) AS month, count(*) AS deliveries,
  avg(epoch_us(delivery_ts) - epoch_us(order_ts)) / 60000000.0 AS avg_minutes,
  count(rate) AS rated, CAST(avg(rate) AS DOUBLE) AS avg_rate,
  CAST(sum(tip_sum) AS DECIMAL(28,4)) AS tips
FROM staged_deliveries GROUP BY 1, 2, 3"""

STAGE_DELIVERIES = "WITH " + _STAGED_DELIVERIES + """
SELECT order_id, order_ts, delivery_id, courier_id, address, delivery_ts, rate, sum, tip_sum
FROM staged_deliveries"""

STAGE_COURIERS = "SELECT _id AS courier_id, max(name) AS name FROM courier_feed GROUP BY 1"

STAGE_BONUS_RANKS = "SELECT id, name, bonus_percent, min_payment_threshold FROM bonus_ranks"

STAGE_BONUS_USERS = "SELECT id, order_user_id FROM bonus_users"

STAGE_OUTBOX = "SELECT id, event_ts, event_type, event_value FROM outbox"

DIM_USERS = """
WITH latest AS (
  SELECT * FROM (SELECT u.*, row_number() OVER (PARTITION BY _id
    ORDER BY update_ts DESC NULLS LAST, name DESC NULLS LAST, login DESC NULLS LAST) AS rn
    FROM user_docs u) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY _id) AS BIGINT) AS id, _id AS user_id,
  name AS user_name, login AS user_login
FROM latest"""

DIM_COURIERS = """
SELECT CAST(row_number() OVER (ORDER BY _id) AS BIGINT) AS id, _id AS courier_id, max(name) AS name
FROM courier_feed GROUP BY _id"""

DIM_RESTAURANTS = "WITH " + _RESTAURANT_VERSIONS + """
SELECT CAST(row_number() OVER (ORDER BY restaurant_id, active_from) AS BIGINT) AS id,
  restaurant_id, restaurant_name, active_from, active_to
FROM rest_versions"""

DETECT_RESTAURANT_CHANGES = "WITH " + _RESTAURANT_VERSIONS + """
SELECT restaurant_id, update_ts, restaurant_name,
  CASE WHEN rn = 1 THEN 'new' WHEN prev IS DISTINCT FROM restaurant_name THEN 'changed'
       ELSE 'unchanged' END AS change
FROM rest_marked"""

DIM_TIMESTAMPS = "WITH " + _LATEST_ORDERS + """,
times AS (SELECT DISTINCT date AS ts FROM latest_orders
          WHERE final_status IN ('CLOSED', 'CANCELLED') AND date IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY ts) AS BIGINT) AS id, ts,
  CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
  CAST(day(ts) AS INTEGER) AS day, strftime(ts, '%H:%M:%S') AS time, CAST(ts AS DATE) AS date
FROM times"""

_MENU_SNAPSHOTS = """
snaps AS (
  SELECT restaurant_id, update_ts, menu FROM (
    SELECT _id AS restaurant_id, update_ts, menu, row_number() OVER (PARTITION BY _id, update_ts
      ORDER BY name DESC NULLS LAST, len(menu) DESC NULLS LAST) AS rn
    FROM restaurant_docs) WHERE rn = 1 AND menu IS NOT NULL),
snap_seq AS (
  SELECT *, row_number() OVER w AS idx, lead(update_ts) OVER w AS next_ts
  FROM snaps WINDOW w AS (PARTITION BY restaurant_id ORDER BY update_ts)),
listed_items AS (
  SELECT restaurant_id, idx, next_ts, update_ts AS start_ts,
    unnest(menu) AS item, generate_subscripts(menu, 1) AS pos
  FROM snap_seq),
listed_all AS (
  SELECT restaurant_id, idx, next_ts, start_ts, pos,
    item._id AS product_id, item.name AS product_name, item.price AS product_price
  FROM listed_items),
listed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT l.*, row_number() OVER (PARTITION BY restaurant_id, idx, product_id ORDER BY pos) AS rn
    FROM listed_all l) WHERE rn = 1),
marked AS (
  SELECT *, lag(idx) OVER w AS prev_idx,
    lag(product_name) OVER w AS prev_name, lag(product_price) OVER w AS prev_price,
    lead(idx) OVER w AS next_idx
  FROM listed WINDOW w AS (PARTITION BY restaurant_id, product_id ORDER BY idx)),
runs AS (
  SELECT *, sum(CASE WHEN prev_idx IS NULL OR prev_idx <> idx - 1
                      OR prev_name IS DISTINCT FROM product_name
                      OR prev_price IS DISTINCT FROM product_price THEN 1 ELSE 0 END)
              OVER (PARTITION BY restaurant_id, product_id ORDER BY idx
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM marked),
versions AS (
  SELECT restaurant_id, product_id, any_value(product_name) AS product_name,
    any_value(product_price) AS product_price, min(start_ts) AS active_from,
    coalesce(arg_max([next_ts], idx)[1], TIMESTAMP '2099-12-31 00:00:00') AS active_to,
    arg_max(next_idx IS NULL OR next_idx <> idx + 1, idx) AS gap_after,
    arg_max([next_ts], idx)[1] AS end_ts
  FROM runs GROUP BY restaurant_id, product_id, run)"""

DIM_PRODUCTS = "WITH " + _MENU_SNAPSHOTS + """
SELECT CAST(row_number() OVER (ORDER BY restaurant_id, product_id, active_from) AS BIGINT) AS id,
  restaurant_id, product_id, product_name, product_price, active_from, active_to
FROM versions"""

DELISTED_PRODUCTS = "WITH " + _MENU_SNAPSHOTS + """
SELECT restaurant_id, product_id, end_ts AS closed_at, product_name AS last_name,
  product_price AS last_price
FROM versions WHERE gap_after AND end_ts IS NOT NULL"""

EXPLODE_MENU_ITEMS = """
WITH docs AS (SELECT DISTINCT * FROM restaurant_docs),
items AS (SELECT _id, update_ts, name, unnest(menu) AS item,
                 generate_subscripts(menu, 1) AS pos FROM docs)
SELECT _id AS restaurant_id, update_ts, name AS restaurant_name,
  CAST(pos AS INTEGER) AS position, item._id AS product_id, item.name AS product_name,
  item.price AS product_price
FROM items"""

# ------------------------------------------------------------ bonus events

_PARSED_EVENTS = """
bt AS (
  SELECT id AS event_id, event_ts, event_value,
    CASE WHEN json_valid(event_value) THEN json(event_value) END AS j
  FROM outbox WHERE event_type = 'bonus_transaction'),
bt_typed AS (
  SELECT *,
    coalesce(json_type(j) = 'OBJECT', false) AS is_obj,
    CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(j, '$.user_id') AS BIGINT) END AS user_id,
    CASE WHEN json_type(j, '$.order_id') = 'VARCHAR' THEN json_extract_string(j, '$.order_id') END AS order_id,
    CASE WHEN json_type(j, '$.product_payments') = 'ARRAY' THEN json_extract(j, '$.product_payments') END AS payments,
    CASE WHEN json_type(j, '$.order_date') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(j, '$.order_date'), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
         THEN TRY_CAST(json_extract_string(j, '$.order_date') AS TIMESTAMP) END AS order_date
  FROM bt),
parsed AS (
  SELECT *, CASE WHEN NOT is_obj THEN 'bad_json'
                 WHEN user_id IS NULL OR order_id IS NULL OR payments IS NULL THEN 'missing_field'
                 ELSE 'ok' END AS status,
    CAST(json_array_length(payments) AS INTEGER) AS n_lines
  FROM bt_typed)"""

_NUM = "json_type(line, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"

_LINES = """
raw_lines AS (
  SELECT event_id, event_ts, event_value, user_id, order_id,
    unnest(CAST(payments AS JSON[])) AS line,
    generate_subscripts(CAST(payments AS JSON[]), 1) AS pos
  FROM parsed WHERE status = 'ok'),
lines AS (
  SELECT u.event_id, u.event_ts, u.event_value, u.user_id, u.order_id,
    CAST(u.pos AS INTEGER) AS line_no,
    CASE WHEN json_type(u.line, '$.product_id') = 'VARCHAR' THEN json_extract_string(u.line, '$.product_id') END AS product_id,
    CASE WHEN json_type(u.line, '$.product_name') = 'VARCHAR' THEN json_extract_string(u.line, '$.product_name') END AS product_name,
    CASE WHEN json_type(u.line, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(u.line, '$.quantity') AS INTEGER) END AS quantity,
    CASE WHEN json_type(u.line, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(u.line, '$.price') AS DECIMAL(14,2)) END AS price,
    CASE WHEN json_type(u.line, '$.product_cost') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(u.line, '$.product_cost') AS DECIMAL(14,2)) END AS product_cost,
    CASE WHEN json_type(u.line, '$.bonus_payment') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(u.line, '$.bonus_payment') AS DECIMAL(14,2)) END AS bonus_payment,
    CASE WHEN json_type(u.line, '$.bonus_grant') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(u.line, '$.bonus_grant') AS DECIMAL(14,2)) END AS bonus_grant
  FROM raw_lines u)"""

PARSE_BONUS_EVENTS = "WITH " + _PARSED_EVENTS + """
SELECT event_id, event_ts, status, user_id, order_id, order_date, n_lines FROM parsed"""

EXPLODE_PAYMENT_LINES = "WITH " + _PARSED_EVENTS + "," + _LINES + """
SELECT event_id, line_no, product_id, product_name, quantity, price, product_cost, bonus_payment,
  bonus_grant FROM lines"""

_MATCHED = """
resolved AS (
  SELECT p.*, b.order_user_id,
    coalesce(b.order_user_id IN (SELECT _id FROM user_docs), false) AS user_resolved
  FROM parsed p LEFT JOIN bonus_users b ON b.id = p.user_id
  WHERE p.status = 'ok'),
event_orders AS (
  SELECT r.*, d.order_key IS NOT NULL AS matched, d.restaurant_id AS order_restaurant_id,
    d.ts AS order_ts
  FROM resolved r LEFT JOIN dim_orders d
    ON d.order_key = r.order_id AND d.user_id = r.order_user_id
  WHERE r.user_resolved),
open_products AS (SELECT restaurant_id, product_id, active_from FROM versions
                  WHERE active_to = TIMESTAMP '2099-12-31 00:00:00'),
matched_lines AS (
  SELECT l.*, e.order_restaurant_id, e.order_ts, op.active_from AS product_active_from
  FROM lines l JOIN event_orders e ON e.event_id = l.event_id AND e.matched
  LEFT JOIN open_products op ON op.restaurant_id = e.order_restaurant_id
                           AND op.product_id = l.product_id),
fact AS (
  SELECT event_id, line_no, order_id AS order_key, product_id, product_active_from,
    quantity AS count, price, product_cost AS total_sum, bonus_payment, bonus_grant
  FROM matched_lines WHERE product_active_from IS NOT NULL),
sales_lines AS (
  SELECT f.event_id, f.line_no, f.order_key, d.order_status, d.restaurant_id,
    d.restaurant_active_from, v.restaurant_name, d.ts, CAST(d.ts AS DATE) AS settlement_date,
    f.total_sum, f.bonus_payment, f.bonus_grant
  FROM fact f JOIN dim_orders d ON d.order_key = f.order_key
  LEFT JOIN rest_versions v ON v.restaurant_id = d.restaurant_id
                           AND v.active_from = d.restaurant_active_from)"""

_FACT_CTES = ("WITH " + _DIM_ORDERS + "," + _MENU_SNAPSHOTS + "," + _PARSED_EVENTS + "," + _LINES
              + "," + _MATCHED)

FACT_PRODUCT_SALES = _FACT_CTES + " SELECT * FROM fact"

SALES_LINES_ENRICHED = _FACT_CTES + " SELECT * FROM sales_lines"

PENDING_BONUS_EVENTS = _FACT_CTES + """
SELECT e.event_id, e.event_ts, e.order_id AS order_key, e.user_id,
  CASE WHEN lo._id IS NULL THEN 'order_unknown'
       WHEN coalesce(lo.final_status NOT IN ('CLOSED', 'CANCELLED'), true) THEN 'order_not_final'
       WHEN d.order_key IS NULL THEN 'order_unresolved'
       ELSE 'user_mismatch' END AS reason
FROM event_orders e
LEFT JOIN latest_orders lo ON lo._id = e.order_id
LEFT JOIN dim_orders d ON d.order_key = e.order_id
WHERE NOT e.matched"""

BONUS_EVENT_REJECTS = _FACT_CTES + """
SELECT event_id, CAST(NULL AS INTEGER) AS line_no, status AS reason, event_value
FROM parsed WHERE status <> 'ok'
UNION ALL
SELECT event_id, CAST(NULL AS INTEGER), 'unknown_user', event_value
FROM resolved WHERE NOT user_resolved
UNION ALL
SELECT event_id, line_no, 'unknown_product', event_value
FROM matched_lines WHERE product_active_from IS NULL"""

PRODUCT_VERSION_AS_OF = _FACT_CTES + """
SELECT m.event_id, m.line_no, m.order_id AS order_key, m.product_id, m.order_ts,
  v.active_from AS version_from
FROM matched_lines m LEFT JOIN versions v
  ON v.restaurant_id = m.order_restaurant_id AND v.product_id = m.product_id
 AND v.active_from <= m.order_ts AND m.order_ts < v.active_to"""

_SETTLEMENT_SELECT = """
SELECT restaurant_id, restaurant_active_from, max(restaurant_name) AS restaurant_name,
  settlement_date, count(DISTINCT order_key) AS orders_count,
  CAST(sum(total_sum) AS DECIMAL(28,4)) AS orders_total_sum,
  CAST(sum(bonus_payment) AS DECIMAL(28,4)) AS orders_bonus_payment_sum,
  CAST(sum(bonus_grant) AS DECIMAL(28,4)) AS orders_bonus_granted_sum,
  CAST(sum(total_sum) * 0.25 AS DECIMAL(28,4)) AS order_processing_fee,
  CAST(sum(total_sum) - sum(total_sum) * 0.25 - sum(bonus_payment) AS DECIMAL(28,4))
    AS restaurant_reward_sum
FROM sales_lines
WHERE order_status = 'CLOSED' AND ts < TIMESTAMP '2024-07-01 00:00:00'
GROUP BY restaurant_id, restaurant_active_from, settlement_date"""

SETTLEMENT_REPORT = _FACT_CTES + _SETTLEMENT_SELECT

SALES_CONTROL_TOTALS = _FACT_CTES + """,
outcomes AS (
  SELECT p.event_id, p.event_ts,
    CASE WHEN p.status <> 'ok' OR NOT r.user_resolved THEN 'rejected'
         WHEN NOT e.matched THEN 'pending'
         WHEN d.order_status = 'CLOSED' AND d.ts < TIMESTAMP '2024-07-01 00:00:00' THEN 'settled'
         ELSE 'unsettled' END AS outcome,
    coalesce((SELECT sum(product_cost) FROM lines l WHERE l.event_id = p.event_id), 0) AS payload,
    coalesce((SELECT sum(total_sum) FROM fact f WHERE f.event_id = p.event_id), 0) AS loaded
  FROM parsed p
  LEFT JOIN resolved r ON r.event_id = p.event_id
  LEFT JOIN event_orders e ON e.event_id = p.event_id
  LEFT JOIN dim_orders d ON d.order_key = e.order_id)
SELECT year(event_ts) AS year, month(event_ts) AS month, outcome, count(*) AS events,
  CAST(sum(payload) AS DECIMAL(28,4)) AS payload_sum, CAST(sum(loaded) AS DECIMAL(28,4)) AS fact_sum,
  CAST(sum(payload) - sum(loaded) AS DECIMAL(28,4)) AS missing_sum
FROM outcomes GROUP BY ALL"""

RESTAURANT_MONTHLY_REVENUE = _FACT_CTES + ", settlement AS (" + _SETTLEMENT_SELECT + """)
SELECT restaurant_id, CAST(year(settlement_date) AS INTEGER) AS settlement_year,
  CAST(month(settlement_date) AS INTEGER) AS settlement_month,
  arg_max(restaurant_name, (restaurant_active_from, restaurant_name)) AS restaurant_name,
  CAST(sum(orders_count) AS BIGINT) AS orders_count,
  CAST(sum(orders_total_sum) AS DECIMAL(28,4)) AS orders_total_sum,
  CAST(sum(order_processing_fee) AS DECIMAL(28,4)) AS order_processing_fee,
  CAST(sum(restaurant_reward_sum) AS DECIMAL(28,4)) AS restaurant_reward_sum
FROM settlement GROUP BY 1, 2, 3"""

PRODUCT_SALES_RANKING = _FACT_CTES + """,
per_product AS (
  SELECT s.restaurant_id, CAST(year(s.ts) AS INTEGER) AS year, CAST(month(s.ts) AS INTEGER) AS month,
    f.product_id, CAST(sum(s.total_sum) AS DECIMAL(28,4)) AS revenue,
    CAST(sum(f.count) AS BIGINT) AS quantity
  FROM sales_lines s JOIN fact f USING (event_id, line_no)
  WHERE s.order_status = 'CLOSED' GROUP BY 1, 2, 3, 4),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY restaurant_id, year, month
    ORDER BY revenue DESC NULLS LAST, product_id ASC) AS INTEGER) AS rank FROM per_product)
SELECT restaurant_id, year, month, rank, product_id, revenue, quantity FROM ranked WHERE rank <= 10"""

BONUS_LIABILITY_BY_MONTH = _FACT_CTES + """
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
  count(DISTINCT order_key) AS orders,
  CAST(sum(bonus_grant) AS DECIMAL(28,4)) AS bonus_granted,
  CAST(sum(bonus_payment) AS DECIMAL(28,4)) AS bonus_paid,
  CAST(sum(bonus_grant) - sum(bonus_payment) AS DECIMAL(28,4)) AS net
FROM sales_lines WHERE order_status = 'CLOSED' GROUP BY 1, 2"""

ORDER_PAYMENT_RECONCILIATION = _FACT_CTES + """,
ev AS (SELECT order_id AS order_key, count(*) AS n_events FROM event_orders WHERE matched GROUP BY 1),
lt AS (SELECT l.order_id AS order_key, CAST(sum(l.product_cost) AS DECIMAL(28,4)) AS lines_total
       FROM lines l JOIN event_orders e ON e.event_id = l.event_id AND e.matched GROUP BY 1)
SELECT d.order_key, lo.cost AS doc_cost, coalesce(ev.n_events, 0) AS n_events, lt.lines_total,
  CASE WHEN coalesce(ev.n_events, 0) = 0 THEN 'no_event'
       WHEN ev.n_events > 1 THEN 'repeated_event'
       WHEN lt.lines_total IS NULL OR lo.cost IS NULL OR lt.lines_total <> lo.cost THEN 'cost_mismatch'
       ELSE 'ok' END AS status
FROM dim_orders d JOIN latest_orders lo ON lo._id = d.order_key
LEFT JOIN ev ON ev.order_key = d.order_key LEFT JOIN lt ON lt.order_key = d.order_key
WHERE d.order_status = 'CLOSED'"""

RESOLVE_BONUS_USERS = """
SELECT b.id AS bonus_user_id, b.order_user_id,
  b.order_user_id IN (SELECT _id FROM user_docs) AS user_found,
  count(*) OVER (PARTITION BY b.order_user_id) AS accounts_per_user
FROM bonus_users b"""

# ------------------------------------------------------------ cursors and windows

HIGH_WATER_MARK = """
SELECT 'outbox' AS source, max(id) AS last_id, CAST(NULL AS TIMESTAMP) AS last_ts FROM outbox
UNION ALL SELECT 'user_docs', NULL, max(update_ts) FROM user_docs
UNION ALL SELECT 'restaurant_docs', NULL, max(update_ts) FROM restaurant_docs
UNION ALL SELECT 'order_docs', NULL, max(update_ts) FROM order_docs
UNION ALL SELECT 'delivery_feed', NULL, max(order_ts) FROM delivery_feed"""

ADVANCE_CURSORS = """
SELECT 'outbox_last_id' AS workflow_key,
  CAST(coalesce(max(id), -1) AS BIGINT) AS last_id, CAST(NULL AS TIMESTAMP) AS last_ts
FROM outbox WHERE event_ts < TIMESTAMP '2024-01-01 00:00:00'
UNION ALL SELECT 'users_last_date', NULL, coalesce(max(update_ts), TIMESTAMP '1900-01-01')
FROM user_docs WHERE update_ts < TIMESTAMP '2024-01-01 00:00:00'
UNION ALL SELECT 'restaurants_last_date', NULL, coalesce(max(update_ts), TIMESTAMP '1900-01-01')
FROM restaurant_docs WHERE update_ts < TIMESTAMP '2024-01-01 00:00:00'
UNION ALL SELECT 'orders_last_date', NULL, coalesce(max(update_ts), TIMESTAMP '1900-01-01')
FROM order_docs WHERE update_ts < TIMESTAMP '2024-01-01 00:00:00'
UNION ALL SELECT 'deliveries_last_date', NULL, coalesce(max(order_ts), TIMESTAMP '2022-01-01')
FROM delivery_feed WHERE fetched_at < TIMESTAMP '2024-01-01 00:00:00'"""

REPORT_FRONTIER = """
SELECT least(greatest(
  (SELECT max(update_ts) FROM user_docs), (SELECT max(update_ts) FROM restaurant_docs),
  (SELECT max(update_ts) FROM order_docs),
  (SELECT max(event_ts) FROM outbox WHERE event_type = 'bonus_transaction')),
  TIMESTAMP '2024-07-01 00:00:00') AS frontier"""

CHANGED_SINCE = "SELECT * FROM order_docs WHERE update_ts > TIMESTAMP '2024-06-01 00:00:00'"

BOUNDED_CHANGE_BATCH = """
WITH after AS (SELECT _id, update_ts, final_status FROM order_docs
               WHERE update_ts > TIMESTAMP '2024-03-01 00:00:00'),
kth AS (SELECT max(update_ts) AS m FROM (SELECT update_ts FROM after ORDER BY update_ts LIMIT 10000))
SELECT a.* FROM after a, kth WHERE a.update_ts <= kth.m"""

DROP_BOUNDARY_OVERLAP = """
WITH pull AS (SELECT * FROM delivery_feed WHERE fetched_at >= TIMESTAMP '2024-01-01 00:00:00'),
first_copy AS (
  SELECT * EXCLUDE (rn) FROM (SELECT p.*, row_number() OVER (PARTITION BY delivery_id
    ORDER BY fetched_at, delivery_ts DESC NULLS LAST, order_id DESC NULLS LAST) AS rn FROM pull p)
  WHERE rn = 1)
SELECT order_id, order_ts, delivery_id, courier_id, address, delivery_ts, rate, sum, tip_sum
FROM first_copy
WHERE delivery_id NOT IN (SELECT delivery_id FROM delivery_feed
                          WHERE fetched_at < TIMESTAMP '2024-01-01 00:00:00')"""

CLOSED_DAYS_WINDOW = "WITH " + _LATEST_ORDERS + """
SELECT _id, date, final_status FROM latest_orders
WHERE date >= TIMESTAMP '2024-06-01 00:00:00' AND date < TIMESTAMP '2024-06-15 00:00:00'"""

TRAILING_MONTHS_WINDOW = "WITH " + _LATEST_ORDERS + """
SELECT _id, date, CAST(year(date) AS INTEGER) AS settlement_year,
  CAST(month(date) AS INTEGER) AS settlement_month
FROM latest_orders WHERE date >= TIMESTAMP '2023-12-01 00:00:00'"""

# ------------------------------------------------------------ reports

DAILY_ORDER_STATUS_COUNTS = "WITH " + _LATEST_ORDERS + """
SELECT CAST(date AS DATE) AS day,
  count(*) FILTER (WHERE final_status = 'CLOSED') AS closed,
  count(*) FILTER (WHERE final_status = 'CANCELLED') AS cancelled,
  count(*) FILTER (WHERE final_status IS NULL OR final_status NOT IN ('CLOSED', 'CANCELLED')) AS other,
  CAST(sum(payment) FILTER (WHERE final_status = 'CLOSED') AS DECIMAL(28,4)) AS closed_payment
FROM latest_orders GROUP BY 1"""

ORDER_STATUS_TIMELINE = "WITH " + _LATEST_ORDERS + """
SELECT _id AS order_key, final_status,
  (epoch_us(list_min([s.dttm FOR s IN statuses IF s.status = 'COOKING'])) - epoch_us(date)) / 60000000.0 AS to_cooking,
  (epoch_us(list_min([s.dttm FOR s IN statuses IF s.status = 'DELIVERING'])) - epoch_us(date)) / 60000000.0 AS to_delivering,
  (epoch_us(list_min([s.dttm FOR s IN statuses IF s.status IN ('CLOSED', 'CANCELLED')])) - epoch_us(date)) / 60000000.0 AS to_final
FROM latest_orders"""

DUPLICATE_EVENT_AUDIT = """
SELECT min(id) AS first_id, event_type, count(*) AS n_copies, list_sort(list(id)) AS ids,
  min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM outbox GROUP BY event_type, event_value HAVING count(*) >= 2"""

LATE_ARRIVAL_REPORT = "WITH " + _PARSED_EVENTS + """,
rows_ AS (
  SELECT 'order_docs' AS source, CAST(date AS DATE) AS business, CAST(update_ts AS DATE) AS arrival
  FROM (SELECT DISTINCT * FROM order_docs WHERE final_status IN ('CLOSED', 'CANCELLED'))
  UNION ALL
  SELECT 'outbox', CAST(order_date AS DATE), CAST(event_ts AS DATE)
  FROM parsed WHERE status = 'ok' AND order_date IS NOT NULL
  UNION ALL
  SELECT 'delivery_feed', CAST(order_ts AS DATE), CAST(fetched_at AS DATE) FROM (
    SELECT d.*, row_number() OVER (PARTITION BY delivery_id
      ORDER BY fetched_at, delivery_ts DESC NULLS LAST, order_id DESC NULLS LAST) AS rn
    FROM delivery_feed d) WHERE rn = 1)
SELECT source, business AS business_date, count(*) AS late_rows,
  CAST(max(arrival - business) AS INTEGER) AS max_delay_days
FROM rows_ WHERE arrival > business GROUP BY 1, 2"""

USER_LATEST_BALANCE = """
WITH ev AS (
  SELECT id, event_ts, j FROM (
    SELECT id, event_ts, CASE WHEN json_valid(event_value) THEN json(event_value) END AS j
    FROM outbox WHERE event_type = 'user_balance')
  WHERE json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.balance') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
SELECT CAST(json_extract(j, '$.user_id') AS BIGINT) AS user_id,
  arg_max(TRY_CAST(json_extract_string(j, '$.balance') AS DECIMAL(14,2)), (event_ts, id)) AS balance,
  max(event_ts) AS as_of, count(*) AS n_events
FROM ev GROUP BY 1"""

USER_RANK_HISTORY = """
WITH ev AS (
  SELECT id, event_ts, CAST(json_extract(j, '$.user_id') AS BIGINT) AS user_id,
    CAST(json_extract(j, '$.rank_id') AS INTEGER) AS rank_id FROM (
    SELECT id, event_ts, CASE WHEN json_valid(event_value) THEN json(event_value) END AS j
    FROM outbox WHERE event_type = 'user_rank')
  WHERE json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.rank_id') IN ('BIGINT', 'UBIGINT')
  QUALIFY row_number() OVER (PARTITION BY CAST(json_extract(j, '$.user_id') AS BIGINT), event_ts ORDER BY id DESC) = 1),
marked AS (
  SELECT *, lag(rank_id) OVER (PARTITION BY user_id ORDER BY event_ts, id) AS prev,
    row_number() OVER (PARTITION BY user_id ORDER BY event_ts, id) AS rn FROM ev),
starts AS (SELECT * FROM marked WHERE rn = 1 OR prev IS DISTINCT FROM rank_id)
SELECT s.user_id, s.rank_id, r.name AS rank_name, s.event_ts AS valid_from,
  lead(s.event_ts) OVER (PARTITION BY s.user_id ORDER BY s.event_ts, s.id) AS valid_to
FROM starts s LEFT JOIN bonus_ranks r ON r.id = s.rank_id"""
