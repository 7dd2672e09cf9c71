"""Declared shapes of every table and the rules of the legacy sales table.

Schemas are always declared, never inferred: a reader that infers types
would turn a file with an odd first row into a different table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five legal payment labels of the legacy enum, in declared order.
# Matching is exact: case, spacing, accents and Unicode form all matter,
# and 'Nequ' is spelled as declared.
PAYMENT_LABELS = (
    "efectivo",
    "tarjeta Crédito",
    "tarjeta Débito",
    "transferencia",
    "transferencia bolsillo (Nequ, Daviplata, otro)",
)

# Declared defaults of the sales table, used for omitted columns only.
DEFAULT_PAYMENT = "efectivo"
DEFAULT_PRICE = "0.00"

# Placeholder state given to a city registered on the fly.
PLACEHOLDER_STATE = "Sin definir"

# Character limits of the legacy text columns (varchar(n)).
TEXT_LIMITS = {
    "customer_id": 20,
    "seller_id": 20,
    "product_id": 20,
    "customer_phone": 20,
    "customer_name": 100,
    "seller_name": 100,
    "product_name": 100,
    "branch_name": 100,
    "supplier_name": 100,
    "customer_city": 50,
    "supplier_city": 50,
    "customer_state": 50,
    "supplier_state": 50,
    "category": 50,
    "subcategory": 50,
    "bank": 50,
}

PRICE = T.DecimalType(10, 2)
AMOUNT = T.DecimalType(21, 2)
REVENUE = T.DecimalType(31, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, NTZ, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType(), T.TimestampType()

SALES_WIDE = _struct(
    ("sale_id", L),
    ("sold_at", NTZ),
    ("customer_id", S),
    ("seller_id", S),
    ("product_id", S),
    ("customer_name", S),
    ("seller_name", S),
    ("product_name", S),
    ("customer_city", S),
    ("supplier_city", S),
    ("customer_state", S),
    ("supplier_state", S),
    ("customer_phone", S),
    ("branch_name", S),
    ("category", S),
    ("subcategory", S),
    ("supplier_name", S),
    ("quantity", I),
    ("unit_price", PRICE),
    ("payment_method", S),
    ("bank", S),
    ("warranty_months", I),
)

SALES_SHORT = _struct(
    ("sale_id", L),
    ("sold_at", NTZ),
    ("seller_id", S),
    ("product_id", S),
    ("quantity", I),
    ("unit_price", PRICE),
    ("payment_method", S),
)

SALE_CHANGES = _struct(
    ("change_id", L),
    ("changed_at", NTZ),
    ("received_at", TS),
    ("operation", S),
    ("sale_id", L),
    ("after_json", S),
    ("changed_by", S),
)

DIRECTORY_CHANGES = _struct(
    ("change_id", L),
    ("received_at", TS),
    ("entity", S),
    ("operation", S),
    ("entity_key", S),
    ("name", S),
    ("phone", S),
    ("city", S),
)

KEY_RENAMES = _struct(
    ("rename_id", L),
    ("requested_at", NTZ),
    ("entity", S),
    ("old_key", S),
    ("new_key", S),
)

AUDIT = _struct(
    ("audit_id", L),
    ("operation", S),
    ("sale_id", L),
    ("before_json", S),
    ("after_json", S),
    ("changed_by", S),
    ("changed_at", NTZ),
)

CITY_REGISTRY = _struct(("city", S), ("state", S))

# Normalized model.
CITIES = _struct(("city", S), ("state", S))
CUSTOMERS = _struct(("customer_id", S), ("customer_name", S), ("customer_phone", S), ("city", S))
SUPPLIERS = _struct(("supplier_id", L), ("supplier_name", S), ("city", S))
BRANCHES = _struct(("branch_id", L), ("branch_name", S), ("city", S))
SELLERS = _struct(("seller_id", S), ("seller_name", S), ("branch_id", L))
PRODUCTS = _struct(
    ("product_id", S),
    ("product_name", S),
    ("category", S),
    ("subcategory", S),
    ("warranty_months", I),
    ("supplier_id", L),
)
SALES = _struct(
    ("sale_id", L),
    ("sold_at", NTZ),
    ("quantity", I),
    ("unit_price", PRICE),
    ("payment_method", S),
    ("bank", S),
    ("customer_id", S),
    ("seller_id", S),
    ("product_id", S),
)

# The nine sales columns in image order; also the keys of a JSON image.
SALE_COLUMNS = tuple(SALES.fieldNames())

# Sales columns that a change image can set (all but the key).
SALE_VALUE_COLUMNS = SALE_COLUMNS[1:]

# Source tables by name, with their declared schemas.
SOURCES = {
    "pos_history": SALES_WIDE,
    "pos_short": SALES_SHORT,
    "sale_changes": SALE_CHANGES,
    "directory_changes": DIRECTORY_CHANGES,
    "key_renames": KEY_RENAMES,
    "audit_history": AUDIT,
    "city_registry": CITY_REGISTRY,
}

MODEL_TABLES = ("cities", "customers", "suppliers", "branches", "sellers", "products", "sales")

MODEL_SCHEMAS = {
    "cities": CITIES,
    "customers": CUSTOMERS,
    "suppliers": SUPPLIERS,
    "branches": BRANCHES,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "sales": SALES,
}
