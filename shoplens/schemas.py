"""Declared schemas of the shop tables and the rules the schema states about them.

Every table is read with its declared ``StructType``, never by inference, so a type
drift in the files fails the read instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

METADATA = T.StructType([
    T.StructField("device", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("app_version", T.StringType()),
])


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


MONEY = T.DecimalType(10, 2)
AMOUNT = T.DecimalType(12, 2)
REVENUE = T.DecimalType(31, 2)

SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(
        ("customer_id", T.LongType()), ("name", T.StringType()), ("city", T.StringType()),
        ("country", T.StringType()), ("phone", T.StringType()),
        ("payment_preference", T.StringType()), ("email", T.StringType()),
        ("signup_date", T.DateType())),
    "categories": _struct(("category_id", T.LongType()), ("name", T.StringType())),
    "products": _struct(
        ("product_id", T.LongType()), ("name", T.StringType()), ("category_id", T.LongType()),
        ("price", MONEY), ("stock", T.IntegerType()), ("description", T.StringType())),
    "shop_orders": _struct(
        ("order_id", T.LongType()), ("customer_id", T.LongType()), ("order_date", T.DateType()),
        ("status", T.StringType()), ("delivery_city", T.StringType())),
    "order_lines": _struct(
        ("line_id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
        ("quantity", T.IntegerType()), ("unit_price", MONEY)),
    "payments": _struct(
        ("payment_id", T.LongType()), ("order_id", T.LongType()), ("method", T.StringType()),
        ("amount", AMOUNT), ("status", T.StringType()), ("paid_at", T.TimestampNTZType())),
    "deliveries": _struct(
        ("delivery_id", T.LongType()), ("order_id", T.LongType()), ("city", T.StringType()),
        ("address", T.StringType()), ("status", T.StringType()), ("delivery_date", T.DateType())),
    "activity_logs": _struct(
        ("user_id", T.LongType()), ("action", T.StringType()), ("ts", T.TimestampType()),
        ("metadata", METADATA)),
    "price_history": _struct(
        ("product_id", T.LongType()), ("price", MONEY), ("changed_at", T.TimestampType())),
    "reviews": _struct(
        ("review_id", T.LongType()), ("customer_id", T.LongType()), ("product_id", T.LongType()),
        ("rating", T.IntegerType()), ("comment", T.StringType()),
        ("reviewed_at", T.TimestampType()), ("verified_purchase", T.BooleanType())),
    "line_changes": _struct(
        ("seq", T.LongType()), ("batch_id", T.LongType()), ("op", T.StringType()),
        ("line_id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
        ("quantity", T.IntegerType()), ("unit_price", MONEY), ("changed_at", T.TimestampType())),
    "raw_documents": _struct(
        ("object_id", T.StringType()), ("collection", T.StringType()), ("body", T.StringType()),
        ("exported_at", T.TimestampType())),
}

RELATIONAL_TABLES = ("customers", "categories", "products", "shop_orders", "order_lines",
                     "payments", "deliveries")

# Columns the relational schema declares NOT NULL.
REQUIRED_COLUMNS = {
    "customers": ("customer_id", "name", "city", "country", "payment_preference"),
    "products": ("product_id", "name", "category_id", "price", "stock"),
    "shop_orders": ("order_id", "customer_id", "order_date", "status"),
    "order_lines": ("line_id", "order_id", "product_id", "quantity", "unit_price"),
}

# Primary keys and UNIQUE columns.
UNIQUE_COLUMNS = (
    ("customers", "customer_id"), ("customers", "email"),
    ("categories", "category_id"), ("categories", "name"),
    ("products", "product_id"), ("shop_orders", "order_id"), ("order_lines", "line_id"),
    ("payments", "payment_id"), ("deliveries", "delivery_id"), ("reviews", "review_id"),
)

# Foreign keys: (child table, child column, parent table, parent key).
FOREIGN_KEYS = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("products", "category_id", "categories", "category_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
    ("deliveries", "order_id", "shop_orders", "order_id"),
)

# CHECK constraints, named by their SQL text: (name, table, column, comparison, bound).
VALUE_CHECKS = (
    ("products.price > 0", "products", "price", ">", 0),
    ("products.stock >= 0", "products", "stock", ">=", 0),
    ("order_lines.quantity > 0", "order_lines", "quantity", ">", 0),
    ("order_lines.unit_price > 0", "order_lines", "unit_price", ">", 0),
    ("payments.amount > 0", "payments", "amount", ">", 0),
)

# Enumerated types of the relational schema.
ORDER_STATUSES = ("pending", "delivered", "cancelled")
PAYMENT_STATUSES = ("pending", "succeeded", "failed", "refunded")
DELIVERY_STATUSES = ("preparing", "shipped", "delivered", "returned")
ALLOWED_VALUES = (
    ("shop_orders", "status", ORDER_STATUSES),
    ("payments", "status", PAYMENT_STATUSES),
)

# Declared VARCHAR widths: (table, column, width).
TEXT_WIDTHS = (
    ("customers", "name", 100), ("customers", "city", 50), ("customers", "country", 50),
    ("customers", "phone", 20), ("customers", "payment_preference", 20),
    ("customers", "email", 150), ("products", "name", 100),
    ("shop_orders", "delivery_city", 50), ("payments", "method", 20),
    ("deliveries", "city", 50), ("deliveries", "address", 200), ("deliveries", "status", 20),
)

# Values the synthetic generators draw from.
ACTIONS = ("login", "product_view", "add_to_cart", "purchase", "logout")
DEVICES = ("mobile", "desktop", "tablet")
PAYMENT_METHODS = ("Card", "Cash", "MobileWallet", "BankTransfer", "Voucher")

PRODUCT_REPORT_COLUMNS = _struct(
    ("product_id", T.LongType()), ("product", T.StringType()), ("category", T.StringType()),
    ("units_sold", T.LongType()), ("revenue", REVENUE), ("avg_rating", T.DoubleType()),
    ("review_count", T.LongType()), ("view_count", T.LongType()))
