"""Table schemas and feature lists shared by the batch, training and streaming jobs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDERS_SCHEMA = make_schema(
    order_id=BIGINT,
    user_id=BIGINT,
    eval_set=STRING,
    order_number=INT,
    order_dow=INT,
    order_hour_of_day=INT,
    days_since_prior_order=DOUBLE,
)
ORDER_LINES_SCHEMA = make_schema(
    order_id=BIGINT, product_id=BIGINT, add_to_cart_order=INT, reordered=INT
)
PRODUCTS_SCHEMA = make_schema(
    product_id=BIGINT, product_name=STRING, aisle_id=BIGINT, department_id=BIGINT
)
AISLES_SCHEMA = make_schema(aisle_id=BIGINT, aisle=STRING)
DEPARTMENTS_SCHEMA = make_schema(department_id=BIGINT, department=STRING)

MESSAGES_SCHEMA = make_schema(
    message_id=BIGINT, sent_at=TIMESTAMP, arrived_at=TIMESTAMP, payload=STRING
)
TOPIC_RECORDS_SCHEMA = make_schema(
    record_id=BIGINT,
    partition_id=BIGINT,
    log_offset=BIGINT,
    arrived_at=TIMESTAMP,
    payload=STRING,
)
REQUESTS_SCHEMA = make_schema(request_id=BIGINT, user_id=BIGINT, requested_at=TIMESTAMP)
EXPORT_LINES_SCHEMA = make_schema(
    line_id=BIGINT,
    table_name=STRING,
    file_name=STRING,
    line_no=BIGINT,
    line_text=STRING,
)

ORDER_EVENT_SCHEMA = make_schema(
    order_id=BIGINT,
    user_id=BIGINT,
    products=ArrayType(BIGINT),
    order_dow=INT,
    order_hour_of_day=INT,
    timestamp_hour=DOUBLE,
)
PREDICTION_LIST_TYPE = ArrayType(
    make_schema(product_id=BIGINT, reorder_probability=DOUBLE)
)

SHOP_TABLE_SCHEMAS = {
    "basket_orders": ORDERS_SCHEMA,
    "order_products_prior": ORDER_LINES_SCHEMA,
    "order_products_train": ORDER_LINES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "aisles": AISLES_SCHEMA,
    "departments": DEPARTMENTS_SCHEMA,
}
INPUT_TABLE_SCHEMAS = {
    **SHOP_TABLE_SCHEMAS,
    "order_messages": MESSAGES_SCHEMA,
    "topic_log": TOPIC_RECORDS_SCHEMA,
    "prediction_requests": REQUESTS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
}

PAIR_KEYS = ["user_id", "product_id"]

# The 17 input features of the reorder model, in feature vector order.
HABIT_FEATURES = [
    "total_orders",
    "avg_days_between_orders",
    "avg_basket_size",
    "overall_reorder_rate",
]
USER_FEATURES = [
    *HABIT_FEATURES,
    "favorite_hour",
    "favorite_day",
    "favorite_department",
    "favorite_aisles",
]
PRODUCT_FEATURES = [
    "product_total_orders",
    "product_reorder_rate",
    "product_unique_users",
]
PAIR_STATS = ["up_times_bought", "up_reorder_rate", "up_avg_cart_pos", "up_last_order"]
PAIR_FEATURES = [*PAIR_STATS, "orders_since_last_buy", "up_order_rate"]
MODEL_FEATURES = [*USER_FEATURES, *PRODUCT_FEATURES, *PAIR_FEATURES]

# Fill values for missing features in both training and scoring: -1 for category IDs, otherwise 0.
FEATURE_DEFAULTS = {
    **dict.fromkeys(MODEL_FEATURES, 0.0),
    "favorite_department": -1.0,
    "favorite_aisles": -1.0,
}

# The 14 features computed without using any data from a user's last order.
USER_PROFILE_FEATURES = [
    "total_orders",
    "avg_days_between_orders",
    "median_days_between_orders",
    "avg_basket_size",
    "favorite_hour",
    "favorite_day",
]
PRODUCT_PROFILE_FEATURES = [*PRODUCT_FEATURES, "product_avg_cart_position"]
HISTORY_FEATURES = [*PAIR_STATS, *USER_PROFILE_FEATURES, *PRODUCT_PROFILE_FEATURES]

# The persisted feature tables with their key columns, and the labelled dataset that joins them.
FEATURE_TABLE_KEYS = {
    "user_features": ["user_id"],
    "product_features": ["product_id"],
    "up_features": PAIR_KEYS,
}
FINAL_DATASET = "final_dataset"
DERIVED_TABLES = [*FEATURE_TABLE_KEYS, FINAL_DATASET]
