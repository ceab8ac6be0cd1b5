"""Schema definitions for input tables and the documents exchanged between jobs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LOCAL_TIME = TimestampNTZType()
LONG = LongType()
MONEY = DecimalType(18, 2)
STRING = StringType()


def make_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


SALES = make_schema(ds=DATE, series=STRING, units=LONG, avg_price=DOUBLE, revenue=MONEY)
SALES_REVISIONS = make_schema(
    make_schema(revision_id=LONG, received_at=LOCAL_TIME), SALES
)
SALES_FILE_LINES = make_schema(file_name=STRING, line_no=LONG, line_text=STRING)
ORDER_LINES = make_schema(
    line_id=LONG,
    order_id=LONG,
    sold_at=LOCAL_TIME,
    received_at=LOCAL_TIME,
    sku_id=LONG,
    series=STRING,
    units=LONG,
    unit_price=MONEY,
    buyer_note=STRING,
)
ORDER_DAYS = make_schema(SALES, n_lines=LONG)
STOCK_LEVELS = make_schema(ds=DATE, series=STRING, on_hand=LONG, on_order=LONG)

FORECASTS = make_schema(ds=DATE, series=STRING, actual=LONG, pred_gb=LONG, pred_rf=LONG)
PREDICTIONS = make_schema(FORECASTS, pred_ensemble=LONG)
MODEL_SCORES = make_schema(
    run_id=LONG,
    scored_at=LOCAL_TIME,
    ds=DATE,
    series=STRING,
    score_gb=DOUBLE,
    score_rf=DOUBLE,
)
MODEL_RUNS = make_schema(run_id=LONG, finished_at=LOCAL_TIME, run_json=STRING)

METRIC_SET = make_schema(mae=DOUBLE, rmse=DOUBLE, mape=DOUBLE, r2=DOUBLE)
RUN_DOCUMENT = make_schema(
    features=ArrayType(STRING),
    target=STRING,
    train_start=DATE,
    train_end=DATE,
    test_start=DATE,
    test_end=DATE,
    n_train=LONG,
    n_test=LONG,
    metrics_gb=METRIC_SET,
    metrics_rf=METRIC_SET,
    metrics_ensemble=METRIC_SET,
    top_features=ArrayType(make_schema(feature=STRING, importance=DOUBLE)),
)

SERIES_PARAMS = make_schema(
    series=STRING,
    department=STRING,
    family_id=LONG,
    base=DOUBLE,
    price=DOUBLE,
    trend=DOUBLE,
)
MONTH_FACTORS = make_schema(month_no=LONG, factor=DOUBLE)
WEEKDAY_FACTORS = make_schema(dow=LONG, factor=DOUBLE)
EVENT_FACTORS = make_schema(month_no=LONG, week_of_month=LONG, factor=DOUBLE)
FEATURE_LABELS = make_schema(feature=STRING, label_text=STRING)

# The shipping system's tables have more columns; only these are read.
SHIPMENT_LINES = make_schema(
    l_partkey=LONG, l_quantity=DOUBLE, l_extendedprice=DOUBLE, l_shipdate=LOCAL_TIME
)
PARTS = make_schema(p_partkey=LONG, p_brand=STRING, p_type=STRING)

INPUT_TABLES = {
    "daily_sales": SALES,
    "sales_revisions": SALES_REVISIONS,
    "sales_file_lines": SALES_FILE_LINES,
    "order_lines": ORDER_LINES,
    "stock_levels": STOCK_LEVELS,
    "forecasts": FORECASTS,
    "model_scores": MODEL_SCORES,
    "model_runs": MODEL_RUNS,
    "series_params": SERIES_PARAMS,
    "month_factors": MONTH_FACTORS,
    "weekday_factors": WEEKDAY_FACTORS,
    "event_factors": EVENT_FACTORS,
    "feature_labels": FEATURE_LABELS,
    "lineitem": SHIPMENT_LINES,
    "part": PARTS,
}
