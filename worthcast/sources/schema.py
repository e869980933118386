"""The canonical invoice line schema, with validation and type conversion helpers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    isnan,
    lit,
    nullif,
    raise_error,
    struct,
    to_timestamp_ntz,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from worthcast.errors import InputError
from worthcast.functions.parsing import parse_number, parse_timestamp, parse_integer

LINE_TYPES = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "timestamp_ntz",
    "unit_price": "double",
    "customer_id": "bigint",
    "country": "string",
}
LINE_COLUMNS = tuple(LINE_TYPES)
LINE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in LINE_TYPES.items())
REQUIRED_COLUMNS = (
    "invoice_no",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
)

# Maps canonical column names to the headers used in ledgers and exports.
HEADERS = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
}

ACCEPTED = "accepted"
REJECTED = "rejected"

_CASTABLE_FROM = {
    "string": (StringType, IntegralType),
    "int": (IntegralType,),
    "bigint": (IntegralType,),
    "double": (NumericType,),
    "timestamp_ntz": (TimestampNTZType, TimestampType, DateType),
}


def require_columns(
    df: DataFrame, required_columns: Iterable[str], dataset_name: str
) -> None:
    """Raise ``InputError`` listing any ``required_columns`` that are missing from ``df``."""
    actual_columns = df.columns
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise InputError(
            f"missing required columns in {dataset_name}: {', '.join(missing)}"
        )


def conform_lines(
    df: DataFrame, date_format: str | None = None, headers: Mapping[str, str] = HEADERS
) -> DataFrame:
    """Conform a typed table to the eight canonical columns, validating its schema before any rows are read.

    Columns may use their canonical names or those in ``headers``. Missing optional columns are filled with nulls.
    String dates require a ``date_format``, because inferring one could silently swap days and months.
    """
    lines = df.withColumnsRenamed(
        {header: name for name, header in headers.items() if name not in df.columns}
    )
    require_columns(lines, REQUIRED_COLUMNS, "the invoice lines")
    source_types = {field.name: field.dataType for field in lines.schema}
    columns_to_cast = [
        name for name, dtype in LINE_TYPES.items() if (name, dtype) not in lines.dtypes
    ]
    converted = {
        name: _conform_column(name, source_types.get(name), date_format)
        for name in columns_to_cast
    }
    return lines.withColumns(converted).select(*LINE_COLUMNS)


def _conform_column(
    name: str, source_type: DataType | None, date_format: str | None
) -> Column:
    column = col(name)
    target_type = LINE_TYPES[name]
    if source_type is None or isinstance(source_type, NullType):
        return lit(None).cast(target_type)
    if isinstance(source_type, _CASTABLE_FROM[target_type]):
        return _fail_on_lossy_cast(name, column, column.try_cast(target_type))
    if target_type in ("int", "bigint") and isinstance(source_type, FractionalType):
        number = when(~isnan(column), column)
        return _fail_on_lossy_cast(
            name, number, when(number % 1 == 0, number.try_cast(target_type))
        )
    if (
        target_type == "timestamp_ntz"
        and isinstance(source_type, StringType)
        and date_format
    ):
        return _fail_on_lossy_cast(
            name, column, to_timestamp_ntz(column, lit(date_format))
        )
    hint = " (set date_format to read text)" if target_type == "timestamp_ntz" else ""
    raise InputError(
        f"column {name} has the unusable type {source_type.simpleString()}; expected {target_type}{hint}"
    )


def _fail_on_lossy_cast(name: str, original: Column, converted: Column) -> Column:
    """Return ``converted``, failing the job if the conversion turns a non-null value into null."""
    message = concat(
        lit(f"column {name} holds a value that is no {LINE_TYPES[name]}: "),
        original.cast("string"),
    )
    return when(original.isNotNull(), coalesce(converted, raise_error(message)))


def cast_fields(df: DataFrame, date_format: str | None = None) -> DataFrame:
    """Cast string columns to their canonical types.

    Adds ``reason``, the name of the first field that failed to parse, or null for a valid row.
    """
    text_cols = {
        name: nullif(trim(name), lit("NaN"))
        for name in ("quantity", "unit_price", "customer_id")
    }
    text_cols["invoice_date"] = trim("invoice_date")
    typed_cols = {
        "quantity": parse_integer(col("quantity_text"), "int"),
        "invoice_date": parse_timestamp(col("invoice_date_text"), date_format),
        "unit_price": parse_number(col("unit_price_text")),
        "customer_id": parse_integer(col("customer_id_text"), "bigint"),
    }
    parse_errors = [
        when(col(f"{name}_text").isNotNull() & col(name).isNull(), name)
        for name in typed_cols
    ]
    # inline blocks predicate pushdown, so each field is parsed only once regardless of downstream operations.
    parsed = inline(
        array(struct(*[value.alias(name) for name, value in typed_cols.items()]))
    )
    return (
        df.withColumns({f"{name}_text": value for name, value in text_cols.items()})
        .drop(*typed_cols)
        .select("*", parsed)
        .withColumn("reason", coalesce(*parse_errors))
        .drop(*[f"{name}_text" for name in typed_cols])
    )
