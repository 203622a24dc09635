"""Declared table schemas.

Version 1.4 is the current layout; 1.3 is the older one with integer city
keys and a separate ``city`` table.  Every field is nullable: Parquet tables do
not enforce NOT NULL, so required columns are checked by
:mod:`orgframe.operators.quality` instead.
"""

from __future__ import annotations

from pyspark.sql import types as T

SCHEMA_VERSION = "1.4"
OLDER_VERSION = "1.3"

DEPARTMENT_1_4 = T.StructType([
    T.StructField("department_id", T.IntegerType()),
    T.StructField("department_name", T.StringType()),
    T.StructField("department_city", T.StringType()),
])

EMPLOYEE_1_4 = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("employee_department", T.IntegerType()),
    T.StructField("boss", T.LongType()),
    T.StructField("salary", T.DecimalType(10, 2)),
    T.StructField("employee_city", T.StringType()),
])

CITY_1_3 = T.StructType([
    T.StructField("city_id", T.IntegerType()),
    T.StructField("city_name", T.StringType()),
])

DEPARTMENT_1_3 = T.StructType([
    T.StructField("department_id", T.IntegerType()),
    T.StructField("department_name", T.StringType()),
    T.StructField("department_city", T.IntegerType()),
])

EMPLOYEE_1_3 = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("employee_department", T.IntegerType()),
    T.StructField("employee_city", T.IntegerType()),
    T.StructField("boss", T.LongType()),
    T.StructField("salary", T.DecimalType(10, 2)),
])

# Constraints of the 1.4 tables: primary keys, required columns, references,
# and text/decimal bounds.
PRIMARY_KEYS = {"employee": "employee_id", "department": "department_id"}
REQUIRED = {
    "employee": ("employee_id", "first_name", "last_name", "employee_department", "employee_city"),
    "department": ("department_id", "department_name", "department_city"),
}
TEXT_COLUMNS = {
    "employee": ("first_name", "last_name", "employee_city"),
    "department": ("department_name", "department_city"),
}
EMPLOYEE_COLUMNS = tuple(f.name for f in EMPLOYEE_1_4.fields)
DEPARTMENT_COLUMNS = tuple(f.name for f in DEPARTMENT_1_4.fields)


def conform(df, schema: T.StructType):
    """Select the schema's columns in order and cast them to its types."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
