"""Reference SQL (DuckDB dialect) for the basket analyses.

Frequent itemsets are stated level by level (Apriori): the sets of size
k + 1 are counted only as extensions of frequent sets of size k by a larger
item of the same basket. ``max_len`` levels are generated; the tests check
that no itemset reaches that length.
"""


def _mining_ctes(basket_items: str, n_baskets: str, min_support: str = "0.005", max_len: int = 6) -> str:
    """CTEs ending in ``fis(items, freq)``; ``basket_items`` yields distinct (order_id, item)."""
    parts = [
        f"bi AS ({basket_items})",
        f"nb AS ({n_baskets})",
        f"th AS (SELECT ceil({min_support} * n) AS m FROM nb)",
        "l1 AS (SELECT [item] AS items, count(*) AS freq FROM bi GROUP BY item "
        "HAVING count(*) >= (SELECT m FROM th))",
        "bf AS (SELECT bi.* FROM bi SEMI JOIN l1 ON l1.items[1] = bi.item)",
        "o1 AS (SELECT order_id, [item] AS items, item AS last FROM bf)",
    ]
    for k in range(2, max_len + 1):
        parts.append(
            f"c{k} AS (SELECT o.order_id, list_append(o.items, b.item) AS items, b.item AS last "
            f"FROM o{k-1} o JOIN bf b ON b.order_id = o.order_id AND b.item > o.last)"
        )
        parts.append(
            f"l{k} AS (SELECT items, count(*) AS freq FROM c{k} GROUP BY items "
            f"HAVING count(*) >= (SELECT m FROM th))"
        )
        parts.append(f"o{k} AS (SELECT c.* FROM c{k} c SEMI JOIN l{k} USING (items))")
    union = " UNION ALL ".join(f"SELECT items, freq FROM l{k}" for k in range(1, max_len + 1))
    parts.append(f"fis AS ({union})")
    return "WITH " + ",\n".join(parts)


_PRODUCT_ITEMS = "SELECT DISTINCT order_id, product_id AS item FROM order_lines WHERE product_id IS NOT NULL"
_PRODUCT_N = "SELECT count(DISTINCT order_id) AS n FROM order_lines"
_DEPT_ITEMS = (
    "SELECT DISTINCT l.order_id, p.department AS item FROM order_lines l "
    "JOIN products p ON l.product_id = p.product_id WHERE p.department IS NOT NULL"
)

_RULES = """
cand AS (SELECT items, freq, unnest(items) AS consequent FROM fis WHERE len(items) >= 2),
r AS (SELECT list_filter(c.items, lambda x: x <> c.consequent) AS antecedent, c.consequent, c.freq,
             c.freq / a.freq AS confidence, s.freq AS cons_freq
      FROM cand c JOIN fis a ON a.items = list_filter(c.items, lambda x: x <> c.consequent)
      JOIN fis s ON s.items = [c.consequent]),
rules AS (SELECT antecedent, consequent, freq, confidence,
                 confidence / (cons_freq / (SELECT n FROM nb)) AS lift, freq / (SELECT n FROM nb) AS support
          FROM r WHERE confidence >= 0.3)
"""

_TOP_SETS = "top_sets AS (SELECT CAST(row_number() OVER (ORDER BY freq DESC, items) AS INTEGER) AS rank, items, freq FROM (SELECT * FROM fis ORDER BY freq DESC, items LIMIT 10))"
_TOP_RULES = ("top_rules AS (SELECT CAST(row_number() OVER (ORDER BY confidence DESC, antecedent, consequent) AS INTEGER) AS rank, * "
              "FROM (SELECT * FROM rules ORDER BY confidence DESC, antecedent, consequent LIMIT 10))")


def frequent_itemsets_sql(max_len: int = 6) -> str:
    return _mining_ctes(_PRODUCT_ITEMS, _PRODUCT_N, max_len=max_len) + "\nSELECT items, freq FROM fis"


def association_rules_sql(max_len: int = 6) -> str:
    return (_mining_ctes(_PRODUCT_ITEMS, _PRODUCT_N, max_len=max_len) + ",\n" + _RULES
            + "SELECT antecedent, consequent, confidence, lift, support FROM rules")


def top_itemsets_sql(max_len: int = 6) -> str:
    return _mining_ctes(_PRODUCT_ITEMS, _PRODUCT_N, max_len=max_len) + ",\n" + _TOP_SETS + "\nSELECT * FROM top_sets"


def top_rules_sql(max_len: int = 6) -> str:
    return (_mining_ctes(_PRODUCT_ITEMS, _PRODUCT_N, max_len=max_len) + ",\n" + _RULES + "," + _TOP_RULES
            + "\nSELECT rank, antecedent, consequent, confidence FROM top_rules")


def product_pair_counts_sql(max_len: int = 2) -> str:
    return _mining_ctes(_PRODUCT_ITEMS, _PRODUCT_N, max_len=max_len) + """
SELECT p.items[1] AS product_a, p.items[2] AS product_b, p.freq AS n_ab, a.freq AS n_a, b.freq AS n_b,
       p.freq / a.freq AS conf_ab, p.freq / b.freq AS conf_ba,
       p.freq * (SELECT n FROM nb) / (a.freq * b.freq) AS lift
FROM fis p JOIN fis a ON a.items = [p.items[1]] JOIN fis b ON b.items = [p.items[2]]
WHERE len(p.items) = 2
"""


def basket_rules_job_sql(max_len: int = 6) -> str:
    return (_mining_ctes(_PRODUCT_ITEMS, _PRODUCT_N, max_len=max_len) + ",\n" + _RULES + "," + _TOP_SETS + "," + _TOP_RULES + """
SELECT 'itemset' AS section, rank, items, CAST(NULL AS BIGINT) AS consequent, freq, CAST(NULL AS DOUBLE) AS confidence
FROM top_sets
UNION ALL
SELECT 'rule' AS section, rank, antecedent AS items, consequent, freq, confidence FROM top_rules
""")


def basket_report_lines_sql(max_len: int = 6) -> str:
    return (_mining_ctes(_PRODUCT_ITEMS, _PRODUCT_N, max_len=max_len) + ",\n" + _RULES + "," + _TOP_SETS + "," + _TOP_RULES + """,
lines AS (
  SELECT 0 AS part, 0 AS pos, 'The top 10 frequent item sets are' AS line
  UNION ALL SELECT 1, rank, array_to_string(list_transform(items, lambda x: CAST(x AS VARCHAR)), ' ') || '|' || CAST(freq AS VARCHAR) FROM top_sets
  UNION ALL SELECT 2, 0, 'The top 10 association rules are'
  UNION ALL SELECT 3, rank, array_to_string(list_transform(antecedent, lambda x: CAST(x AS VARCHAR)), ' ') || '|'
            || CAST(consequent AS VARCHAR) || '|' || printf('%.6f', round(confidence, 6)) FROM top_rules)
SELECT CAST(row_number() OVER (ORDER BY part, pos) AS INTEGER) AS line_no, line FROM lines
""")


def named_top_rules_sql(max_len: int = 6) -> str:
    return (_mining_ctes(_PRODUCT_ITEMS, _PRODUCT_N, max_len=max_len) + ",\n" + _RULES + "," + _TOP_RULES + """,
u AS (SELECT rank, unnest(antecedent) AS pid, generate_subscripts(antecedent, 1) AS pos FROM top_rules),
ante AS (SELECT u.rank, list(trim(p.product_name) ORDER BY u.pos) AS antecedent_names
         FROM u LEFT JOIN products p ON p.product_id = u.pid GROUP BY u.rank)
SELECT r.rank, a.antecedent_names, trim(p.product_name) AS consequent_name, r.confidence
FROM top_rules r JOIN ante a ON a.rank = r.rank LEFT JOIN products p ON p.product_id = r.consequent
""")


def department_itemsets_sql(max_len: int = 10) -> str:
    return (_mining_ctes(_DEPT_ITEMS, _PRODUCT_N, max_len=max_len) + ",\n" + _RULES + """
SELECT 'itemset' AS section, items, CAST(NULL AS VARCHAR) AS consequent, freq, CAST(NULL AS DOUBLE) AS confidence FROM fis
UNION ALL
SELECT 'rule', antecedent, consequent, freq, confidence FROM rules
""")


ORDER_BASKETS_SQL = """
SELECT order_id, coalesce(list_sort(list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL)), []) AS items,
       count(*) AS n_lines
FROM order_lines GROUP BY order_id
"""


_REORDERED_ITEMS = (
    "SELECT DISTINCT order_id, product_id AS item FROM order_lines WHERE product_id IS NOT NULL AND reordered = 1"
)


def reorder_rules_sql(max_len: int = 6) -> str:
    return (_mining_ctes(_REORDERED_ITEMS, _PRODUCT_N, max_len=max_len) + ",\n" + _RULES
            + "SELECT antecedent, consequent, confidence, lift, support FROM rules")


def basket_recommendations_sql(max_len: int = 6) -> str:
    """The rules applied to each basket that holds all of the left side and not the right."""
    return (_mining_ctes(_PRODUCT_ITEMS, _PRODUCT_N, max_len=max_len) + ",\n" + _RULES + f"""
, b AS (SELECT order_id, list(item) AS items FROM ({_PRODUCT_ITEMS}) GROUP BY order_id)
SELECT order_id, consequent AS product_id, max(confidence) AS confidence, count(*) AS n_rules
FROM b JOIN rules ON list_contains(items, antecedent[1]) AND list_has_all(items, antecedent) AND NOT list_contains(items, consequent)
GROUP BY order_id, consequent""")
