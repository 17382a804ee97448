"""Reference SQL (DuckDB dialect) for the order analyses."""

_HEADERS = "(SELECT DISTINCT ON (order_id) * FROM purchases)"
_LINES = "(SELECT DISTINCT * FROM order_lines)"

PURCHASES_DEDUP_LOAD_SQL = """
SELECT order_id, any_value(shopper_id) AS shopper_id, any_value(order_number) AS order_number,
       any_value(placed_at) AS placed_at, any_value(logged_at) AS logged_at,
       any_value(days_since_prior) AS days_since_prior, count(*) AS copies,
       CAST(floor((epoch_us(any_value(logged_at)) - epoch_us(any_value(placed_at))) / 1000000) AS BIGINT) AS delay_seconds
FROM purchases GROUP BY order_id
"""

ORDER_LINES_VALIDATE_SQL = """
SELECT l.order_id, l.add_to_cart_order, l.product_id, l.reordered, l.dup_count,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'bad' END AS status, reason
FROM (
  SELECT l.*, CASE WHEN l.product_id IS NULL THEN 'null_product'
                   WHEN l.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
                   WHEN l.order_id NOT IN (SELECT order_id FROM purchases) THEN 'no_header' END AS reason
  FROM (SELECT order_id, add_to_cart_order, product_id, reordered, count(*) AS dup_count
        FROM order_lines GROUP BY ALL) l) l
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH s AS (SELECT order_id, count(DISTINCT product_id) AS size FROM order_lines GROUP BY order_id),
h AS (SELECT DISTINCT order_id FROM purchases)
SELECT CAST(coalesce(s.size, 0) AS INTEGER) AS size, count(*) AS orders,
       count(h.order_id) AS with_header
FROM s FULL OUTER JOIN h ON s.order_id = h.order_id GROUP BY 1
"""

HOURLY_ORDER_VOLUME_SQL = f"""
WITH h AS (SELECT order_id, timezone('UTC', placed_at) AS t FROM {_HEADERS}),
l AS (SELECT order_id, count(*) AS lines FROM {_LINES} GROUP BY order_id)
SELECT CAST(isodow(h.t) AS INTEGER) AS weekday, CAST(hour(h.t) AS INTEGER) AS hour, count(*) AS orders,
       CAST(sum(coalesce(l.lines, 0)) AS BIGINT) AS lines, sum(coalesce(l.lines, 0)) / count(*) AS mean_basket
FROM h LEFT JOIN l USING (order_id) GROUP BY 1, 2
"""

ORDER_LOGGING_DELAY_SQL = f"""
SELECT day, bucket, count(*) AS orders, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share FROM (
  SELECT CAST(timezone('UTC', placed_at) AS DATE) AS day,
         CASE WHEN d < 60000000 THEN 'under_1m' WHEN d < 3600000000 THEN 'under_1h'
              WHEN d < 86400000000 THEN 'under_1d' ELSE 'later' END AS bucket
  FROM (SELECT placed_at, epoch_us(logged_at) - epoch_us(placed_at) AS d FROM {_HEADERS}))
GROUP BY day, bucket
"""

DEPARTMENT_DAILY_LINES_SQL = f"""
SELECT CAST(timezone('UTC', h.placed_at) AS DATE) AS day, coalesce(p.department, 'unknown') AS department,
       count(*) AS lines, count(DISTINCT l.order_id) AS orders, avg(l.reordered) AS reorder_share
FROM {_LINES} l JOIN {_HEADERS} h ON l.order_id = h.order_id
LEFT JOIN products p ON l.product_id = p.product_id
GROUP BY 1, 2
"""

PRODUCT_POPULARITY_SQL = f"""
SELECT g.product_id, p.product_name, p.department, g.lines, g.orders, g.shoppers, g.reorder_rate FROM (
  SELECT l.product_id, count(*) AS lines, count(DISTINCT l.order_id) AS orders,
         count(DISTINCT h.shopper_id) AS shoppers, avg(l.reordered) AS reorder_rate
  FROM {_LINES} l LEFT JOIN {_HEADERS} h ON l.order_id = h.order_id
  WHERE l.product_id IS NOT NULL GROUP BY l.product_id) g
LEFT JOIN products p ON g.product_id = p.product_id
"""

SHOPPER_REORDER_PROFILE_SQL = f"""
WITH h AS {_HEADERS},
l AS (SELECT l.*, h.shopper_id FROM {_LINES} l JOIN h ON l.order_id = h.order_id)
SELECT s.shopper_id, s.orders, coalesce(x.lines, 0) AS lines, coalesce(x.lines, 0) / s.orders AS mean_basket,
       x.reorder_share, s.mean_days
FROM (SELECT shopper_id, count(*) AS orders, avg(days_since_prior) AS mean_days FROM h GROUP BY shopper_id) s
LEFT JOIN (SELECT shopper_id, count(*) AS lines, avg(reordered) AS reorder_share FROM l GROUP BY shopper_id) x
USING (shopper_id)
"""

SAMPLED_ORDER_LINES_SQL = """
SELECT order_id, product_id, add_to_cart_order, reordered FROM order_lines
WHERE CAST(('0x' || substr(md5('sample:' || CAST(order_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.01
"""
