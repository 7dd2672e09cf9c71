"""Reference SQL (DuckDB dialect) for the integrity checks and the audit log.

``model_sellers``, ``model_products`` and ``model_sales`` hold the keys of the
migrated model.
"""

from tendero.schema import PAYMENT_LABELS

LEGAL_LABELS_SQL = str(PAYMENT_LABELS)

CHECK_DOMAIN = f"""
SELECT DISTINCT 'pos_history' AS table_name, sale_id, payment_method FROM pos_history
WHERE payment_method IS NOT NULL AND payment_method NOT IN {LEGAL_LABELS_SQL}
UNION
SELECT DISTINCT 'pos_short', sale_id, payment_method FROM pos_short
WHERE payment_method IS NOT NULL AND payment_method NOT IN {LEGAL_LABELS_SQL}
"""

CHECK_REQUIRED = """
SELECT 'pos_history' AS table_name, sale_id AS id, 'payment_method' AS rule FROM pos_history WHERE payment_method IS NULL
UNION
SELECT 'pos_short', sale_id, 'payment_method' FROM pos_short WHERE payment_method IS NULL
UNION
SELECT 'directory_changes', change_id, 'name' FROM directory_changes
WHERE operation IN ('INSERT', 'UPDATE') AND name IS NULL
"""

CHECK_RANGES = """
SELECT 'pos_history' AS table_name, sale_id, 'quantity' AS rule FROM pos_history WHERE quantity <= 0
UNION SELECT 'pos_history', sale_id, 'warranty_months' FROM pos_history WHERE warranty_months < 0
UNION SELECT 'pos_short', sale_id, 'quantity' FROM pos_short WHERE quantity <= 0
"""

_LIMITS = [
    ("customer_id", 20), ("seller_id", 20), ("product_id", 20), ("customer_phone", 20),
    ("customer_name", 100), ("seller_name", 100), ("product_name", 100), ("branch_name", 100),
    ("supplier_name", 100), ("customer_city", 50), ("supplier_city", 50), ("customer_state", 50),
    ("supplier_state", 50), ("category", 50), ("subcategory", 50), ("bank", 50),
]

CHECK_TYPES = "\nUNION\n".join(
    [
        f"SELECT 'pos_history' AS table_name, sale_id, '{c}' AS column_name, length({c})::INT AS length "
        f"FROM pos_history WHERE length({c}) > {n}"
        for c, n in _LIMITS
    ]
    + [
        f"SELECT 'pos_short', sale_id, '{c}', length({c})::INT FROM pos_short WHERE length({c}) > {n}"
        for c, n in _LIMITS
        if c in ("seller_id", "product_id")
    ]
)

CHECK_UNIQUE = """
SELECT 'pos_history' AS table_name, sale_id, count(*)::BIGINT AS n_rows, count(DISTINCT h)::BIGINT AS n_distinct
FROM pos_history h GROUP BY sale_id HAVING count(*) > 1
UNION ALL
SELECT 'pos_short', sale_id, count(*), count(DISTINCT h) FROM pos_short h GROUP BY sale_id HAVING count(*) > 1
"""

CHECK_REFERENCES = """
SELECT DISTINCT sale_id, 'seller_id' AS column_name, seller_id AS value FROM pos_short
WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM model_sellers)
UNION
SELECT DISTINCT sale_id, 'product_id', product_id FROM pos_short
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM model_products)
"""

CHECK_DEPENDENCIES = """
SELECT dependency, lhs, count(*)::BIGINT AS n_variants FROM (
  SELECT DISTINCT 'DF1' AS dependency, sale_id::VARCHAR AS lhs,
    [sold_at::VARCHAR, customer_id, seller_id, product_id, quantity::VARCHAR, unit_price::VARCHAR, payment_method, bank] AS rhs
  FROM pos_history
  UNION SELECT DISTINCT 'DF2', customer_id, [customer_name, customer_phone, customer_city] FROM pos_history
  UNION SELECT DISTINCT 'DF3', customer_city, [customer_state] FROM pos_history
  UNION SELECT DISTINCT 'DF4', seller_id, [seller_name, branch_name] FROM pos_history
  UNION SELECT DISTINCT 'DF5', product_id,
    [product_name, category, subcategory, supplier_name, warranty_months::VARCHAR] FROM pos_history
  UNION SELECT DISTINCT 'DF6', supplier_name, [supplier_city] FROM pos_history
  UNION SELECT DISTINCT 'DF7', supplier_city, [supplier_state] FROM pos_history)
WHERE lhs IS NOT NULL GROUP BY dependency, lhs HAVING count(*) > 1
"""

AUDIT_LOOKUP = """
SELECT * FROM audit_history WHERE operation = 'UPDATE' ORDER BY changed_at DESC, audit_id DESC LIMIT 10
"""

AUDIT_PERIOD_ACTIVITY = """
SELECT changed_at::DATE AS day, operation, changed_by, count(*)::BIGINT AS n_entries,
       count(DISTINCT sale_id)::BIGINT AS n_sales
FROM audit_history
WHERE changed_at >= TIMESTAMP '2023-10-01 00:00:00' AND changed_at < TIMESTAMP '2024-01-01 00:00:00'
GROUP BY 1, 2, 3
"""

REPLAY_AUDIT_STATE = """
SELECT sale_id, n_entries, operation AS last_operation, operation <> 'DELETE' AS exists,
       CASE WHEN operation <> 'DELETE' THEN after_json END AS image FROM (
  SELECT *, count(*) OVER (PARTITION BY sale_id)::BIGINT AS n_entries,
         row_number() OVER (PARTITION BY sale_id ORDER BY changed_at DESC, audit_id DESC) rn
  FROM audit_history) WHERE rn = 1
"""

APPLY_DEFAULTS = """
SELECT change_id, sale_id,
  CASE WHEN json_exists(after_json, '$.sold_at') THEN (after_json ->> 'sold_at')::TIMESTAMP ELSE changed_at END AS sold_at,
  (after_json ->> 'quantity')::INT AS quantity,
  CASE WHEN json_exists(after_json, '$.unit_price') THEN (after_json ->> 'unit_price')::DECIMAL(10,2)
       ELSE 0.00::DECIMAL(10,2) END AS unit_price,
  CASE WHEN json_exists(after_json, '$.payment_method') THEN after_json ->> 'payment_method'
       ELSE 'efectivo' END AS payment_method,
  after_json ->> 'bank' AS bank,
  after_json ->> 'customer_id' AS customer_id,
  after_json ->> 'seller_id' AS seller_id,
  after_json ->> 'product_id' AS product_id
FROM (SELECT DISTINCT * FROM sale_changes) WHERE operation = 'INSERT'
"""

_SHORT_JUDGED = f"""
short_distinct AS (SELECT DISTINCT * FROM pos_short),
short_ok AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY sale_id) AS n_id FROM short_distinct)
  WHERE n_id = 1
    AND payment_method IN {LEGAL_LABELS_SQL}
    AND coalesce(quantity > 0, true)
    AND coalesce(length(seller_id) <= 20, true) AND coalesce(length(product_id) <= 20, true)
    AND (seller_id IS NULL OR seller_id IN (SELECT seller_id FROM model_sellers))
    AND (product_id IS NULL OR product_id IN (SELECT product_id FROM model_products))
)
"""

LOAD_SHORT_SALES = (
    "WITH " + _SHORT_JUDGED
    + " SELECT sale_id, sold_at, seller_id, product_id, quantity, unit_price, payment_method FROM short_ok"
)

MERGE_SHORT_SALES = (
    "WITH " + _SHORT_JUDGED
    + """ SELECT sale_id, sold_at, quantity, unit_price, payment_method, NULL::VARCHAR AS bank,
    NULL::VARCHAR AS customer_id, seller_id, product_id
  FROM short_ok WHERE sale_id NOT IN (SELECT sale_id FROM model_sales)"""
)
