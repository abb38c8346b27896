"""Plain SQL statements of what several jobs return, for checking them with DuckDB.

Each statement reads the tables as views named like the tables. They restate
the job's definition independently of its Spark code and serve as tests.
"""

from __future__ import annotations

from ledgerlake.plans.exposure import CUSTOMER_RETURN_COUNTS_SQL
from ledgerlake.plans.load_history import UNLOADED_LOG_STRETCHES_SQL
from ledgerlake.plans.restatement import MONTH_CLOSE_RESTATEMENT_SQL
from ledgerlake.plans.sales_quarantine import SALES_ROW_QUARANTINE_SQL
from ledgerlake.plans.state_history import FIGURES_AT_QUERY_TIME_SQL

# Java's Unicode white space, spelled out for engines whose \s is ASCII only.
WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

ACCEPTED_SALES_SQL = """
WITH feed AS (SELECT DISTINCT * FROM sale_records),
flags AS (
  SELECT f.*, c.product_id IS NOT NULL AS known,
         count(*) OVER (PARTITION BY f.source_file, f.sale_id) AS copies
  FROM feed f LEFT JOIN product_catalog c USING (product_id)),
bad_files AS (
  SELECT DISTINCT source_file FROM flags
  WHERE sale_id IS NULL OR sale_date IS NULL OR product_id IS NULL OR quantity IS NULL
     OR unit_price_cents IS NULL OR unit_cost_cents IS NULL OR discount_cents IS NULL
     OR status IS NULL OR quantity <= 0 OR unit_price_cents < 0 OR unit_cost_cents < 0
     OR discount_cents < 0
     OR discount_cents::HUGEINT > quantity::HUGEINT * unit_price_cents::HUGEINT
     OR status NOT IN ('completed', 'pending', 'cancelled') OR NOT known OR copies > 1),
accepted AS (
  SELECT * EXCLUDE (known, copies),
         row_number() OVER (PARTITION BY sale_id ORDER BY source_file) AS r
  FROM flags WHERE source_file NOT IN (SELECT source_file FROM bad_files))
SELECT * EXCLUDE (r) FROM accepted WHERE r = 1
"""

EXTRACT_SQL = f"""
WITH store AS ({ACCEPTED_SALES_SQL})
SELECT s.sale_id, s.sale_date, p.product, p.category, s.quantity, s.unit_price_cents,
       s.unit_cost_cents, s.discount_cents
FROM store s JOIN product_catalog p USING (product_id)
WHERE s.status = 'completed' AND s.sale_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
"""

MONEY = """quantity * unit_price_cents - discount_cents AS revenue_cents,
           quantity * unit_cost_cents AS cost_cents,
           quantity * unit_price_cents - discount_cents - quantity * unit_cost_cents AS profit_cents"""

ORPHAN_SALES_SQL = """
SELECT s.sale_id, s.product_id, s.source_file FROM sale_records s
WHERE NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product_id = s.product_id)
"""

MONEY_METRICS_SQL = f"""
SELECT sale_id, status, {MONEY} FROM ({ACCEPTED_SALES_SQL}) t
"""

SUMMARY_BY_CATEGORY_SQL = f"""
SELECT category, CAST(sum(revenue_cents) AS BIGINT) AS revenue_cents,
       CAST(sum(cost_cents) AS BIGINT) AS cost_cents, CAST(sum(profit_cents) AS BIGINT) AS profit_cents
FROM (SELECT category, {MONEY} FROM ({EXTRACT_SQL}) e) t GROUP BY category
"""

SUMMARY_BY_MONTH_SQL = f"""
SELECT strftime(sale_date, '%Y-%m') AS month, CAST(sum(revenue_cents) AS BIGINT) AS revenue_cents,
       CAST(sum(cost_cents) AS BIGINT) AS cost_cents, CAST(sum(profit_cents) AS BIGINT) AS profit_cents
FROM (SELECT sale_date, {MONEY} FROM ({EXTRACT_SQL}) e) t GROUP BY 1
"""



def _half_even(num: str, den: str) -> str:
    """num / den rounded half to even, in integers (DuckDB's round is half away from zero)."""
    a, b = f"abs({num})::HUGEINT", f"abs({den})::HUGEINT"
    q, r = f"({a} // {b})", f"({a} % {b})"
    rounded = (f"(CASE WHEN 2 * {r} > {b} OR (2 * {r} = {b} AND {q} % 2 = 1) "
               f"THEN {q} + 1 ELSE {q} END)")
    return f"(CASE WHEN {den} <> 0 THEN sign({num}) * sign({den}) * {rounded} END)"


SALES_KPIS_SQL = f"""
WITH e AS ({EXTRACT_SQL}),
t AS (SELECT count(*) AS sales, coalesce(sum(quantity), 0) AS units,
             coalesce(sum(quantity * unit_price_cents - discount_cents), 0) AS revenue_cents,
             coalesce(sum(quantity * unit_cost_cents), 0) AS cost_cents FROM e)
SELECT CAST(sales AS BIGINT) AS sales, CAST(units AS BIGINT) AS units,
       CAST(revenue_cents AS BIGINT) AS revenue_cents, CAST(cost_cents AS BIGINT) AS cost_cents,
       CAST(revenue_cents - cost_cents AS BIGINT) AS profit_cents,
       CAST({_half_even("revenue_cents", "sales")} AS DOUBLE) / 100 AS avg_ticket,
       CAST({_half_even("(revenue_cents - cost_cents) * 10000", "revenue_cents")} AS DOUBLE) / 100
         AS margin_pct
FROM t
"""

SALES_FILE_GATE_SQL = """
WITH f AS (
  SELECT s.*, c.product_id IS NOT NULL AS known,
         count(*) OVER (PARTITION BY s.source_file, s.sale_id) AS copies
  FROM sale_records s LEFT JOIN product_catalog c USING (product_id)),
r AS (
  SELECT source_file, 'null_value' AS rule,
    count(*) FILTER (WHERE sale_id IS NULL OR sale_date IS NULL OR product_id IS NULL
      OR quantity IS NULL OR unit_price_cents IS NULL OR unit_cost_cents IS NULL
      OR discount_cents IS NULL OR status IS NULL) AS v FROM f GROUP BY 1
  UNION ALL SELECT source_file, 'quantity_not_positive', count(*) FILTER (WHERE quantity <= 0)
    FROM f GROUP BY 1
  UNION ALL SELECT source_file, 'negative_money', count(*) FILTER (WHERE
    unit_price_cents IS NOT NULL AND unit_cost_cents IS NOT NULL AND discount_cents IS NOT NULL
    AND (unit_price_cents < 0 OR unit_cost_cents < 0 OR discount_cents < 0)) FROM f GROUP BY 1
  UNION ALL SELECT source_file, 'discount_above_gross', count(*) FILTER (WHERE
    discount_cents::HUGEINT > quantity::HUGEINT * unit_price_cents::HUGEINT
    OR quantity::HUGEINT * unit_price_cents::HUGEINT > 9223372036854775807) FROM f GROUP BY 1
  UNION ALL SELECT source_file, 'status_outside_domain', count(*) FILTER (WHERE status NOT IN
    ('completed', 'pending', 'cancelled')) FROM f GROUP BY 1
  UNION ALL SELECT source_file, 'unknown_product', count(*) FILTER (WHERE product_id IS NOT NULL
    AND NOT known) FROM f GROUP BY 1
  UNION ALL SELECT source_file, 'repeated_sale_id', count(*) FILTER (WHERE copies > 1)
    FROM f GROUP BY 1)
SELECT source_file, rule, CAST(v AS BIGINT) AS violations FROM r WHERE v > 0
"""

HIGH_WATER_MARK_SQL = "SELECT CAST(coalesce(max(event_seq), 0) AS BIGINT) AS top FROM order_events"

CURSOR_PAGE_SQL = """
SELECT * FROM order_events WHERE event_seq > 0 ORDER BY event_seq LIMIT 100
"""

NORMALIZE_CATEGORIES_SQL = f"""
SELECT raw, lower(regexp_replace(raw, '^{WS}+|{WS}+$', '', 'g')) AS normalized
FROM (SELECT DISTINCT category AS raw FROM order_events) t
"""


def _latest_images(events: str) -> str:
    return f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_seq DESC) AS r
  FROM {events})
SELECT order_id, event_seq,
       CASE WHEN regexp_full_match(sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
       lower(regexp_replace(category, '^{WS}+|{WS}+$', '', 'g')) AS category,
       quantity, unit_price_cents, unit_cost_cents, discount_cents, status, changed_at,
       {MONEY}
FROM ranked WHERE r = 1
"""


LATEST_PER_KEY_SQL = _latest_images("order_events")

_CATCH_UP_PAGES = f"""
SELECT *, row_number() OVER (ORDER BY event_seq) - 1 AS pos,
       count(*) OVER (PARTITION BY event_seq) > 1 OR event_seq IS NULL OR order_id IS NULL OR sale_date IS NULL
       OR category IS NULL OR quantity IS NULL OR unit_price_cents IS NULL OR unit_cost_cents IS NULL
       OR discount_cents IS NULL OR status IS NULL OR changed_at IS NULL
       OR greatest(abs(event_seq), abs(order_id), abs(quantity), abs(unit_price_cents), abs(unit_cost_cents),
                   abs(discount_cents)) > 1000000000
       OR least(event_seq, order_id, quantity) <= 0 OR least(unit_price_cents, unit_cost_cents, discount_cents) < 0
       OR discount_cents::HUGEINT > quantity::HUGEINT * unit_price_cents::HUGEINT
       OR quantity::HUGEINT * greatest(unit_price_cents, unit_cost_cents)::HUGEINT > 1000000000000
       OR status NOT IN ('completed', 'pending', 'cancelled')
       OR regexp_replace(category, '^{WS}+|{WS}+$', '', 'g') = ''
       OR NOT regexp_full_match(sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       OR try_strptime(sale_date, '%Y-%m-%d') IS NULL
       OR NOT regexp_matches(changed_at, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')
       OR try_cast(changed_at AS TIMESTAMPTZ) IS NULL AS bad
FROM order_events
"""
_LOADED_EVENTS = f"""(
  SELECT * FROM ({_CATCH_UP_PAGES}) e
  WHERE pos < coalesce((SELECT min(pos) // 100 * 100 FROM ({_CATCH_UP_PAGES}) b WHERE bad),
                       (SELECT count(*) FROM order_events)))"""

INCREMENTAL_CATCH_UP_SQL = _latest_images(_LOADED_EVENTS)

DAILY_SUMMARY_SQL = f"""
SELECT sale_date, category, count(*) AS orders, CAST(sum(revenue_cents) AS BIGINT) AS revenue_cents,
       CAST(sum(cost_cents) AS BIGINT) AS cost_cents, CAST(sum(profit_cents) AS BIGINT) AS profit_cents
FROM ({INCREMENTAL_CATCH_UP_SQL}) f WHERE status = 'completed' GROUP BY sale_date, category
"""

STATE_KPIS_SQL = f"""
SELECT count(*) AS orders, count(*) FILTER (done) AS completed_orders,
       CAST(coalesce(sum(revenue_cents) FILTER (done), 0) AS BIGINT) AS revenue_cents,
       CAST(coalesce(sum(cost_cents) FILTER (done), 0) AS BIGINT) AS cost_cents,
       CAST(coalesce(sum(profit_cents) FILTER (done), 0) AS BIGINT) AS profit_cents,
       coalesce((SELECT max(event_seq) FROM {_LOADED_EVENTS} c), 0) AS cursor
FROM (SELECT *, status = 'completed' AS done FROM ({INCREMENTAL_CATCH_UP_SQL}) f) t
"""

ACCESS_DECISIONS_SQL = """
SELECT r.request_id, r.role, r.action,
       CASE WHEN EXISTS (SELECT 1 FROM role_grants g WHERE g.role = r.role AND g.action = r.action)
            THEN 'allowed' ELSE 'denied' END AS decision
FROM access_requests r
"""

RECENT_RUNS_SQL = """
SELECT * FROM load_runs ORDER BY started_at DESC, run_id ASC LIMIT 20
"""

CONFLICTING_IDS_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT DISTINCT * FROM delivery_orders_raw) t GROUP BY order_id HAVING count(*) > 1
"""

_STATES = f"""
WITH n AS (SELECT count(*) AS n FROM order_events),
mid AS (SELECT event_seq AS p FROM (SELECT event_seq, row_number() OVER (ORDER BY event_seq) - 1 AS i
        FROM order_events) t, n WHERE i = n.n // 2),
latest_a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_seq DESC) r
             FROM order_events, mid WHERE event_seq <= mid.p) t WHERE r = 1),
latest_b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_seq DESC) r
             FROM order_events) t WHERE r = 1),
a AS (SELECT order_id,
        CASE WHEN regexp_full_match(sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
        lower(regexp_replace(category, '^{WS}+|{WS}+$', '', 'g')) AS category, quantity, {MONEY}
      FROM latest_a WHERE status = 'completed'),
b AS (SELECT order_id,
        CASE WHEN regexp_full_match(sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
        lower(regexp_replace(category, '^{WS}+|{WS}+$', '', 'g')) AS category, quantity, {MONEY}
      FROM latest_b WHERE status = 'completed')
"""

KEY_SETS_SQL = _STATES + """
SELECT 'only_a' AS membership, CAST(count(*) AS BIGINT) AS keys FROM a WHERE order_id NOT IN (SELECT order_id FROM b)
UNION ALL SELECT 'only_b', CAST(count(*) AS BIGINT) FROM b WHERE order_id NOT IN (SELECT order_id FROM a)
UNION ALL SELECT 'both', CAST(count(*) AS BIGINT) FROM a WHERE order_id IN (SELECT order_id FROM b)
"""

VERSION_DIFF_SQL = _STATES + """
SELECT coalesce(a.order_id, b.order_id) AS order_id,
       CASE WHEN a.order_id IS NULL THEN 'added' WHEN b.order_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM a FULL OUTER JOIN b ON a.order_id = b.order_id
WHERE a.order_id IS NULL OR b.order_id IS NULL
   OR a.sale_date IS DISTINCT FROM b.sale_date OR a.category IS DISTINCT FROM b.category
   OR a.quantity IS DISTINCT FROM b.quantity OR a.revenue_cents IS DISTINCT FROM b.revenue_cents
   OR a.cost_cents IS DISTINCT FROM b.cost_cents OR a.profit_cents IS DISTINCT FROM b.profit_cents
"""

EVENT_LOG_GATE_SQL = f"""
WITH e AS (SELECT *, count(*) OVER (PARTITION BY event_seq) AS copies FROM order_events),
c AS (SELECT
  count(*) FILTER (WHERE event_seq IS NULL OR order_id IS NULL OR sale_date IS NULL
    OR category IS NULL OR quantity IS NULL OR unit_price_cents IS NULL
    OR unit_cost_cents IS NULL OR discount_cents IS NULL OR status IS NULL
    OR changed_at IS NULL) AS missing_value,
  count(*) FILTER (WHERE copies > 1) AS repeated_seq,
  count(*) FILTER (WHERE greatest(abs(event_seq), abs(order_id), abs(quantity),
    abs(unit_price_cents), abs(unit_cost_cents), abs(discount_cents)) > 1000000000)
    AS integer_above_limit,
  count(*) FILTER (WHERE event_seq <= 0 OR order_id <= 0 OR quantity <= 0) AS not_positive,
  count(*) FILTER (WHERE unit_price_cents < 0 OR unit_cost_cents < 0 OR discount_cents < 0)
    AS negative_money,
  count(*) FILTER (WHERE discount_cents::HUGEINT > quantity::HUGEINT * unit_price_cents::HUGEINT
    OR quantity::HUGEINT * unit_price_cents::HUGEINT > 9223372036854775807)
    AS discount_above_gross,
  count(*) FILTER (WHERE quantity::HUGEINT * unit_price_cents::HUGEINT > 1000000000000)
    AS gross_above_limit,
  count(*) FILTER (WHERE quantity::HUGEINT * unit_cost_cents::HUGEINT > 1000000000000)
    AS cost_above_limit,
  count(*) FILTER (WHERE status NOT IN ('completed', 'pending', 'cancelled'))
    AS status_outside_domain,
  count(*) FILTER (WHERE regexp_replace(category, '^{WS}+|{WS}+$', '', 'g') = '')
    AS blank_category,
  count(*) FILTER (WHERE sale_date IS NOT NULL AND (NOT regexp_full_match(sale_date,
    '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR try_strptime(sale_date, '%Y-%m-%d') IS NULL))
    AS invalid_sale_date,
  count(*) FILTER (WHERE changed_at IS NOT NULL AND NOT regexp_full_match(changed_at,
    '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]{{1,9}})?)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
    OR changed_at IS NOT NULL AND try_cast(changed_at AS TIMESTAMPTZ) IS NULL)
    AS timestamp_without_zone
  FROM e)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM c
UNPIVOT (violations FOR rule IN (missing_value, repeated_seq, integer_above_limit, not_positive,
  negative_money, discount_above_gross, gross_above_limit, cost_above_limit,
  status_outside_domain, blank_category, invalid_sale_date, timestamp_without_zone))
"""

GOVERNANCE_GATE_SQL = f"""
WITH s AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM customer_orders),
c AS (SELECT
  count(*) FILTER (WHERE order_id IS NULL OR sale_date IS NULL OR customer IS NULL
    OR contact IS NULL OR category IS NULL OR quantity IS NULL OR unit_price_cents IS NULL
    OR unit_cost_cents IS NULL OR discount_cents IS NULL OR status IS NULL) AS missing_value,
  count(*) FILTER (WHERE copies > 1) AS repeated_order_id,
  count(*) FILTER (WHERE order_id <= 0) AS id_not_positive,
  count(*) FILTER (WHERE quantity NOT BETWEEN 1 AND 100000) AS quantity_out_of_range,
  count(*) FILTER (WHERE unit_price_cents IS NOT NULL AND unit_cost_cents IS NOT NULL
    AND discount_cents IS NOT NULL AND (unit_price_cents NOT BETWEEN 0 AND 1000000000
    OR unit_cost_cents NOT BETWEEN 0 AND 1000000000
    OR discount_cents NOT BETWEEN 0 AND 1000000000)) AS money_out_of_range,
  count(*) FILTER (WHERE discount_cents::HUGEINT > quantity::HUGEINT * unit_price_cents::HUGEINT
    OR quantity::HUGEINT * unit_price_cents::HUGEINT > 9223372036854775807)
    AS discount_above_gross,
  count(*) FILTER (WHERE sale_date IS NOT NULL AND (NOT regexp_full_match(sale_date,
    '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR try_strptime(sale_date, '%Y-%m-%d') IS NULL))
    AS invalid_sale_date,
  count(*) FILTER (WHERE status NOT IN ('completed', 'pending', 'cancelled'))
    AS status_outside_domain,
  count(*) FILTER (WHERE regexp_replace(category, '^{WS}+|{WS}+$', '', 'g') = '')
    AS blank_category,
  count(*) FILTER (WHERE NOT regexp_full_match(customer, 'ENTITY_[0-9]{{3,}}'))
    AS customer_pattern,
  count(*) FILTER (WHERE NOT regexp_full_match(contact, 'contact_[0-9]{{3,}}@example[.]invalid'))
    AS contact_pattern
  FROM s)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM c
UNPIVOT (violations FOR rule IN (missing_value, repeated_order_id, id_not_positive,
  quantity_out_of_range, money_out_of_range, discount_above_gross, invalid_sale_date,
  status_outside_domain, blank_category, customer_pattern, contact_pattern))
"""

ORDER_PROGRESS_SQL = f"""
WITH good AS (
  SELECT *, changed_at::TIMESTAMPTZ AS moment,
         row_number() OVER (PARTITION BY order_id ORDER BY event_seq DESC) AS nth
  FROM order_events
  WHERE regexp_full_match(changed_at, '.*(Z|[+-][0-9]{{2}}:[0-9]{{2}})') AND try_cast(changed_at AS TIMESTAMPTZ) IS NOT NULL
    AND regexp_full_match(sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(sale_date, '%Y-%m-%d') IS NOT NULL
    AND regexp_replace(category, '^{WS}+|{WS}+$', '', 'g') <> '' AND status IN ('completed', 'pending', 'cancelled')
    AND least(event_seq, order_id, quantity) > 0 AND least(unit_price_cents, unit_cost_cents, discount_cents) >= 0
    AND greatest(event_seq, order_id, quantity, unit_price_cents, unit_cost_cents, discount_cents) <= 1000000000
    AND discount_cents <= quantity * unit_price_cents
    AND quantity * greatest(unit_price_cents, unit_cost_cents) <= 1000000000000)
SELECT order_id, count(*) AS events, min(moment) AS first_event_at,
       min(moment) FILTER (status = 'completed') AS first_completed_at, max(event_seq) AS event_seq,
       max(sale_date::DATE) FILTER (nth = 1) AS sale_date,
       max(lower(regexp_replace(category, '^{WS}+|{WS}+$', '', 'g'))) FILTER (nth = 1) AS category, max(status) FILTER (nth = 1) AS status,
       max(quantity * unit_price_cents - discount_cents) FILTER (nth = 1) AS revenue_cents
FROM good GROUP BY order_id
"""

MONTHLY_VERSION_REPORT_SQL = f"""
WITH months AS (
  SELECT strftime(m, '%Y-%m') AS month, strftime(m, '%Y-%m-%d') AS first, strftime(last_day(m), '%Y-%m-%d') AS last
  FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) t(m)),
rows_ AS (
  SELECT m.month, o.*, count(*) OVER (PARTITION BY m.month, o.order_id) AS copies
  FROM customer_orders o JOIN months m ON o.sale_date BETWEEN m.first AND m.last),
judged AS (
  SELECT *, coalesce(copies = 1 AND order_id > 0 AND quantity BETWEEN 1 AND 100000
    AND greatest(unit_price_cents, unit_cost_cents, discount_cents) <= 1000000000
    AND least(unit_price_cents, unit_cost_cents, discount_cents) >= 0
    AND unit_price_cents IS NOT NULL AND unit_cost_cents IS NOT NULL AND discount_cents IS NOT NULL
    AND discount_cents::HUGEINT <= quantity::HUGEINT * unit_price_cents::HUGEINT
    AND regexp_full_match(sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(sale_date, '%Y-%m-%d') IS NOT NULL
    AND status IN ('completed', 'pending', 'cancelled')
    AND regexp_replace(category, '^{WS}+|{WS}+$', '', 'g') <> ''
    AND regexp_full_match(customer, 'ENTITY_[0-9]{{3,}}')
    AND regexp_full_match(contact, 'contact_[0-9]{{3,}}@example[.]invalid'), false) AS valid
  FROM rows_),
f AS (
  SELECT month, count(order_id IS NULL) AS source_rows, count(*) FILTER (NOT valid) AS invalid_rows,
         count(*) FILTER (status = 'completed') AS completed_orders,
         sum(quantity::HUGEINT * unit_price_cents - discount_cents) FILTER (status = 'completed') AS revenue,
         sum(quantity::HUGEINT * unit_cost_cents) FILTER (status = 'completed') AS cost
  FROM judged GROUP BY month),
r AS (
  SELECT m.month, coalesce(source_rows, 0) AS source_rows, coalesce(invalid_rows, 0) AS invalid_rows,
         coalesce(invalid_rows, 0) = 0 AS ok, coalesce(completed_orders, 0) AS completed_orders,
         coalesce(revenue, 0) AS revenue, coalesce(cost, 0) AS cost
  FROM months m LEFT JOIN f USING (month))
SELECT month, source_rows, invalid_rows,
       CASE WHEN ok THEN 'v' || lpad((count(*) FILTER (ok) OVER (ORDER BY month))::VARCHAR, 4, '0') END AS version,
       CASE WHEN ok THEN completed_orders END AS completed_orders, CASE WHEN ok THEN revenue::BIGINT END AS revenue_cents,
       CASE WHEN ok THEN cost::BIGINT END AS cost_cents, CASE WHEN ok THEN (revenue - cost)::BIGINT END AS profit_cents
FROM r
"""

VOLUME_ALERT_SQL = _STATES + """,
t AS (SELECT (SELECT count(*) FROM a) AS rows_a, (SELECT count(*) FROM b) AS rows_b,
             (SELECT coalesce(sum(revenue_cents), 0) FROM a) AS revenue_a,
             (SELECT coalesce(sum(revenue_cents), 0) FROM b) AS revenue_b)
SELECT CAST(rows_a AS BIGINT) AS rows_a, CAST(rows_b AS BIGINT) AS rows_b,
       CAST(revenue_a AS BIGINT) AS revenue_a, CAST(revenue_b AS BIGINT) AS revenue_b,
       CAST(revenue_b - revenue_a AS BIGINT) AS revenue_delta,
       CASE WHEN rows_a <> 0 THEN (rows_b - rows_a) * 100.0 / rows_a END AS row_change_pct,
       coalesce(abs(CASE WHEN rows_a <> 0 THEN (rows_b - rows_a) * 100.0 / rows_a END) > 30,
                false) AS alert
FROM t
"""

CURRENT_DAILY_REVENUE_SQL = f"""
WITH latest AS ({LATEST_PER_KEY_SQL})
SELECT sale_date, category, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(revenue_cents) AS BIGINT) AS revenue_cents,
       CAST(sum(cost_cents) AS BIGINT) AS cost_cents,
       CAST(sum(profit_cents) AS BIGINT) AS profit_cents
FROM latest WHERE status = 'completed' GROUP BY sale_date, category
"""

_NUM = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
_INF = "[+-]?(inf|infinity)"


def _coerce(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{_NUM}') THEN TRY_CAST({col} AS DOUBLE) "
            f"WHEN regexp_full_match(lower({col}), '{_INF}') THEN CASE WHEN {col} LIKE '-%' "
            f"THEN -CAST('inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END")


def _flags(col: str, short: str) -> str:
    return (f"({col} IS NOT NULL AND NOT (regexp_full_match({col}, '{_NUM}') OR "
            f"regexp_full_match(lower({col}), '{_INF}'))) AS {short}_not_numeric, "
            f"coalesce(isinf(_{short}) OR isnan(_{short}), false) AS {short}_not_finite")


_DELIVERY_TAGGED = f"""
WITH d AS (SELECT DISTINCT * FROM delivery_orders_raw),
ids AS (SELECT order_id, count(*) AS n FROM d GROUP BY order_id),
t AS (
  SELECT d.*, ids.n > 1 AS conflict,
         {_coerce("d.order_value")} AS _value, {_coerce("d.quantity")} AS _quantity,
         {_coerce("d.distance_km")} AS _distance, {_coerce("d.late")} AS _label,
         CASE WHEN regexp_full_match(d.order_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
              THEN try_strptime(d.order_date, '%Y-%m-%d') END AS _date
  FROM d JOIN ids ON d.order_id IS NOT DISTINCT FROM ids.order_id),
r AS (
  SELECT *, {_flags("order_value", "value")}, {_flags("quantity", "quantity")},
         {_flags("distance_km", "distance")}, {_flags("late", "label")}
  FROM t),
v AS (
  SELECT *, NOT (conflict OR order_id IS NULL OR NOT regexp_full_match(order_id, 'ORD[0-9]+')
    OR _date IS NULL OR value_not_numeric OR value_not_finite OR quantity_not_numeric
    OR quantity_not_finite OR distance_not_numeric OR distance_not_finite OR label_not_numeric
    OR label_not_finite OR _quantity IS NULL OR _quantity <= 0 OR isinf(_quantity)
    OR _quantity <> floor(_quantity) OR coalesce(_value <= 0, false)
    OR coalesce(_distance < 0, false) OR coalesce(_label NOT IN (0, 1), true)) AS valid
  FROM r)
"""

DELIVERY_QUALITY_PROFILE_SQL = _DELIVERY_TAGGED + """
SELECT (SELECT count(*) FROM delivery_orders_raw) AS raw_rows,
       (SELECT count(*) FROM delivery_orders_raw) - count(*) AS duplicate_rows,
       count(*) FILTER (WHERE NOT valid) AS rejected_rows,
       count(*) FILTER (WHERE valid) AS valid_rows,
       count(*) FILTER (WHERE valid AND _value IS NULL) AS missing_order_value,
       count(*) FILTER (WHERE valid AND _quantity IS NULL) AS missing_quantity,
       count(*) FILTER (WHERE valid AND _distance IS NULL) AS missing_distance_km,
       count(*) FILTER (WHERE valid AND (channel IS NULL OR
         regexp_replace(channel, '^{WS}+|{WS}+$', '', 'g') = '')) AS missing_channel,
       count(*) FILTER (WHERE valid AND (region IS NULL OR
         regexp_replace(region, '^{WS}+|{WS}+$', '', 'g') = '')) AS missing_region
FROM v
"""

_CLEAN_DAYS = f""",
clean AS (SELECT order_id, CAST(_date AS DATE) AS order_date, CAST(_label AS INTEGER) AS late,
                 _value AS order_value, _quantity AS quantity, _distance AS distance_km,
                 nullif(lower(regexp_replace(strip_accents(channel), '^{WS}+|{WS}+$', '', 'g')),
                        '') AS channel,
                 nullif(lower(regexp_replace(strip_accents(region), '^{WS}+|{WS}+$', '', 'g')),
                        '') AS region
          FROM v WHERE valid),
days AS (SELECT order_date, row_number() OVER (ORDER BY order_date) - 1 AS pos,
                count(*) OVER () AS n FROM (SELECT DISTINCT order_date FROM clean) x),
cuts AS (SELECT max(n) AS distinct_days,
                max(CASE WHEN pos = floor(n * 0.6) THEN order_date END) AS validation_cut,
                max(CASE WHEN pos = floor(n * 0.8) THEN order_date END) AS test_cut FROM days),
split AS (SELECT clean.*, CASE
            WHEN order_date + INTERVAL 7 DAY < validation_cut THEN 'train'
            WHEN order_date >= validation_cut AND order_date + INTERVAL 7 DAY < test_cut
              THEN 'validation'
            WHEN order_date >= test_cut THEN 'test' ELSE 'embargo' END AS split
          FROM clean, cuts)
"""

TEMPORAL_CUTOFFS_SQL = _DELIVERY_TAGGED + _CLEAN_DAYS + """
SELECT CAST(distinct_days AS BIGINT) AS distinct_days, validation_cut, test_cut FROM cuts
"""

TEMPORAL_SPLIT_SQL = _DELIVERY_TAGGED + _CLEAN_DAYS + """
SELECT order_id, order_date, split FROM split
"""

_TRAIN = """,
train AS (SELECT order_value, quantity, distance_km,
                 CASE WHEN order_value IS NOT NULL THEN order_value / quantity END
                   AS value_per_item,
                 CAST(isodow(order_date) - 1 AS DOUBLE) AS weekday
          FROM split WHERE split = 'train'),
longf AS (SELECT 'order_value' AS feature, order_value AS x FROM train
          UNION ALL SELECT 'quantity', quantity FROM train
          UNION ALL SELECT 'distance_km', distance_km FROM train
          UNION ALL SELECT 'value_per_item', value_per_item FROM train
          UNION ALL SELECT 'weekday', weekday FROM train),
bounds AS (SELECT feature, quantile_cont(x, 0.01) AS lower, quantile_cont(x, 0.99) AS upper
           FROM longf GROUP BY feature),
medians AS (SELECT l.feature,
                   median(CASE WHEN l.x IS NOT NULL
                               THEN least(greatest(l.x, b.lower), b.upper) END) AS median,
                   count(*) > count(l.x) AS has_gaps
            FROM longf l JOIN bounds b USING (feature) GROUP BY l.feature),
imputed AS (SELECT l.feature,
                   coalesce(CASE WHEN l.x IS NOT NULL
                                 THEN least(greatest(l.x, b.lower), b.upper) END, m.median) AS y,
                   CASE WHEN l.x IS NULL THEN 1.0 ELSE 0.0 END AS gap, m.has_gaps
            FROM longf l JOIN bounds b USING (feature) JOIN medians m USING (feature))
"""

WINSORIZE_BOUNDS_SQL = _DELIVERY_TAGGED + _CLEAN_DAYS + _TRAIN + """
SELECT feature, lower, upper FROM bounds
"""

IMPUTE_MEDIANS_SQL = _DELIVERY_TAGGED + _CLEAN_DAYS + _TRAIN + """
SELECT feature, median, has_gaps FROM medians
"""

STANDARDIZE_PARAMS_SQL = _DELIVERY_TAGGED + _CLEAN_DAYS + _TRAIN + """
SELECT feature AS "column", avg(y) AS mean,
       CASE WHEN stddev_pop(y) = 0 THEN 1.0 ELSE stddev_pop(y) END AS scale
FROM imputed GROUP BY feature
UNION ALL
SELECT 'missing_' || feature, avg(gap),
       CASE WHEN stddev_pop(gap) = 0 THEN 1.0 ELSE stddev_pop(gap) END
FROM imputed WHERE has_gaps GROUP BY feature
"""

# Accent stripping stands in for compatibility folding: it agrees on plain
# accented letters, which is what these category spellings use.
ONE_HOT_CATEGORIES_SQL = _DELIVERY_TAGGED + _CLEAN_DAYS + """
SELECT feature, category, CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1
                               AS INTEGER) AS position
FROM (SELECT DISTINCT 'channel' AS feature, coalesce(channel, 'unknown') AS category
      FROM split WHERE split = 'train'
      UNION SELECT DISTINCT 'region', coalesce(region, 'unknown') FROM split
      WHERE split = 'train') c
"""

PRIOR_BASELINE_SQL = _DELIVERY_TAGGED + _CLEAN_DAYS + """
SELECT order_id, split, (SELECT avg(late) FROM split WHERE split = 'train') AS probability
FROM split WHERE split IN ('validation', 'test')
"""

SPLIT_PROFILE_SQL = _DELIVERY_TAGGED + _CLEAN_DAYS + """
SELECT split, CAST(count(*) AS BIGINT) AS rows, min(order_date) AS first_date,
       max(order_date) AS last_date, CAST(sum(late) AS BIGINT) AS positives,
       any_value(validation_cut) AS validation_cut, any_value(test_cut) AS test_cut
FROM split, cuts GROUP BY split
"""


def oracle_queries() -> dict[str, str]:
    """Query name to SQL, for every job whose result plain SQL states exactly."""
    return {
        "figures_at_query_time": FIGURES_AT_QUERY_TIME_SQL,
        "unloaded_log_stretches": UNLOADED_LOG_STRETCHES_SQL,
        "customer_return_counts": CUSTOMER_RETURN_COUNTS_SQL,
        "high_water_mark": HIGH_WATER_MARK_SQL,
        "cursor_page": CURSOR_PAGE_SQL,
        "normalize_categories": NORMALIZE_CATEGORIES_SQL,
        "latest_per_key": LATEST_PER_KEY_SQL,
        "incremental_catch_up": INCREMENTAL_CATCH_UP_SQL,
        "daily_summary": DAILY_SUMMARY_SQL,
        "state_kpis": STATE_KPIS_SQL,
        "recent_runs": RECENT_RUNS_SQL,
        "delivery_conflicting_ids": CONFLICTING_IDS_SQL,
        "key_sets": KEY_SETS_SQL,
        "version_diff": VERSION_DIFF_SQL,
        "event_log_gate": EVENT_LOG_GATE_SQL,
        "governance_gate": GOVERNANCE_GATE_SQL,
        "delivery_quality_profile": DELIVERY_QUALITY_PROFILE_SQL,
        "temporal_cutoffs": TEMPORAL_CUTOFFS_SQL,
        "temporal_split": TEMPORAL_SPLIT_SQL,
        "split_profile": SPLIT_PROFILE_SQL,
        "winsorize_bounds": WINSORIZE_BOUNDS_SQL,
        "impute_medians": IMPUTE_MEDIANS_SQL,
        "standardize_params": STANDARDIZE_PARAMS_SQL,
        "one_hot_categories": ONE_HOT_CATEGORIES_SQL,
        "prior_baseline": PRIOR_BASELINE_SQL,
        "volume_alert": VOLUME_ALERT_SQL,
        "current_daily_revenue": CURRENT_DAILY_REVENUE_SQL,
        "monthly_version_report": MONTHLY_VERSION_REPORT_SQL,
        "streaming_order_progress": ORDER_PROGRESS_SQL,
        "month_close_restatement": MONTH_CLOSE_RESTATEMENT_SQL,
        "sales_load_row_quarantine": SALES_ROW_QUARANTINE_SQL,
    }
