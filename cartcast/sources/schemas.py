"""Schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDERS = _schema(
    order_id=LongType(),
    user_id=LongType(),
    eval_set=StringType(),
    order_number=IntegerType(),
    order_dow=IntegerType(),
    order_hour_of_day=IntegerType(),
    days_since_prior_order=DoubleType(),
)

ORDER_LINES = _schema(
    order_id=LongType(),
    product_id=LongType(),
    add_to_cart_order=IntegerType(),
    reordered=IntegerType(),
)

PRODUCTS = _schema(
    product_id=LongType(),
    product_name=StringType(),
    aisle_id=LongType(),
    department_id=LongType(),
)

BASKETS = _schema(order_id=LongType(), products=StringType())

STREAKS = _schema(user_id=LongType(), product_id=LongType(), order_streak=IntegerType())

MODEL_SCORES = _schema(
    order_id=LongType(),
    product_id=LongType(),
    score_a=DoubleType(),
    score_b=DoubleType(),
    score_c=DoubleType(),
)

DELIVERED_FILES = _schema(
    file_id=LongType(),
    file_kind=StringType(),
    exported_at=TimestampType(),
    csv_text=StringType(),
)

# Lineage of a delivered record. Fields are compared in this order, and the greater value is newer.
RECORD_ORIGIN = _schema(
    exported_at=TimestampType(), file_id=LongType(), line_no=IntegerType()
)

QUARANTINE = _schema(file_id=LongType(), line_no=IntegerType(), raw_text=StringType())

TABLE_SCHEMAS = {
    "user_orders": ORDERS,
    "prior_lines": ORDER_LINES,
    "train_lines": ORDER_LINES,
    "products": PRODUCTS,
    "submission_template": BASKETS,
    "model_scores": MODEL_SCORES,
    "csv_files": DELIVERED_FILES,
}
