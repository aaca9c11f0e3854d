"""Schema definitions for the tables that the library reads and writes."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Monetary values are decimals so that sums are exact and independent of row order.
PRICE = DecimalType(12, 3)
LINE_VALUE = DecimalType(33, 3)

ANONYMOUS = "Anonymous"
NO_DESCRIPTION = "(No description)"

BASKET_KEYS = ["invoice_no", "customer_id", "country"]


def _struct_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


RAW_LINE = StructType(
    _struct_fields(
        invoice_no=StringType(),
        stock_code=StringType(),
        description=StringType(),
        quantity=LongType(),
        invoice_date=TimestampNTZType(),
        unit_price=PRICE,
        customer_id=StringType(),
        country=StringType(),
    )
)

CLEAN_LINE = StructType(
    RAW_LINE.fields + _struct_fields(is_return=BooleanType(), total_price=LINE_VALUE)
)

DELIVERY = StructType(
    _struct_fields(delivery_id=LongType(), received_at=TimestampNTZType())
    + RAW_LINE.fields
)

CSV_RECORD = StructType(
    _struct_fields(
        file_name=StringType(), record_no=LongType(), csv_record=StringType()
    )
)

REJECTED_RECORD = StructType(CSV_RECORD.fields + _struct_fields(reason=StringType()))

_BASKET_KEY_FIELDS = [RAW_LINE[name] for name in BASKET_KEYS]

SCORED_ORDER = StructType(
    _BASKET_KEY_FIELDS
    + _struct_fields(true_return=IntegerType(), prob_return=DoubleType())
)

PREDICTION = StructType(
    _BASKET_KEY_FIELDS
    + _struct_fields(
        true_return=IntegerType(),
        predicted_return=IntegerType(),
        prob_return=DoubleType(),
    )
)

# Mapping from column names to CSV header names.
CSV_HEADERS = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
    "is_return": "IsReturn",
    "total_price": "TotalPrice",
    "true_return": "TrueReturn",
    "predicted_return": "PredictedReturn",
    "prob_return": "ProbReturn",
}
