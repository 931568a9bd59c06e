"""Declared schemas of the seven workforce tables.

Each table is described once, column by column, with the type the source
database declares, whether it may be NULL, its key role, its default and,
for text, its maximum length.  Everything else (the Spark read schemas, the
load-time checks, the column descriptions) is derived from these specs so
that the rules live in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    declared_type: str
    spark_type: T.DataType
    nullable: bool = True
    key: str = ""
    default: str | None = None
    max_length: int | None = None


def _varchar(n: int) -> tuple[str, T.DataType, int]:
    return f"varchar({n})", T.StringType(), n


def _col(name, declared, spark_type, nullable=True, key="", default=None, max_length=None):
    return ColumnSpec(name, declared, spark_type, nullable, key, default, max_length)


def _text(name, n, nullable=True, key="", default=None):
    declared, spark_type, length = _varchar(n)
    return ColumnSpec(name, declared, spark_type, nullable, key, default, length)


LONG = T.LongType()
DATE = T.DateType()

# Column order is the order of the stored tables.
TABLE_SPECS: dict[str, tuple[ColumnSpec, ...]] = {
    "regions": (
        _col("region_id", "decimal(5,0)", LONG, nullable=False, key="PRI"),
        _text("region_name", 25, key="UNI"),
    ),
    "countries": (
        _text("country_id", 2, nullable=False, key="PRI"),
        _text("country_name", 40),
        _col("region_id", "decimal(10,0)", LONG),
    ),
    "locations": (
        _col("location_id", "decimal(4,0)", LONG, nullable=False, key="PRI", default="0"),
        _text("street_address", 40),
        _text("postal_code", 12),
        _text("city", 30, nullable=False),
        _text("state_province", 25),
        _text("country_id", 2),
    ),
    "departments": (
        _col("department_id", "decimal(4,0)", LONG, nullable=False, key="PRI", default="0"),
        _text("department_name", 30, nullable=False),
        _col("manager_id", "decimal(6,0)", LONG),
        _col("location_id", "decimal(4,0)", LONG),
    ),
    "jobs": (
        _text("job_id", 10, nullable=False, key="PRI", default=""),
        _text("job_title", 35, nullable=False),
        _col("min_salary", "decimal(6,0)", T.DecimalType(6, 0)),
        _col("max_salary", "decimal(6,0)", T.DecimalType(6, 0)),
    ),
    "employees": (
        _col("employee_id", "decimal(6,0)", LONG, nullable=False, key="PRI", default="0"),
        _text("first_name", 20),
        _text("last_name", 25, nullable=False),
        _text("email", 25, nullable=False, key="UNI"),
        _text("phone_number", 20),
        _col("hire_date", "date", DATE, nullable=False),
        _text("job_id", 10, nullable=False),
        _col("salary", "decimal(8,2)", T.DecimalType(8, 2)),
        _col("commission_pct", "decimal(2,2)", T.DecimalType(2, 2)),
        _col("manager_id", "decimal(6,0)", LONG),
        _col("department_id", "decimal(4,0)", LONG),
    ),
    "job_history": (
        _col("employee_id", "decimal(6,0)", LONG, nullable=False, key="PRI"),
        _col("start_date", "date", DATE, nullable=False, key="PRI"),
        _col("end_date", "date", DATE, nullable=False),
        _text("job_id", 10, nullable=False),
        _col("department_id", "decimal(4,0)", LONG),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SPECS)

# job_history arrives with its dates as raw text; they are typed by conforming.
RAW_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {"job_history": ("start_date", "end_date")}

# Implied foreign keys: (child table, child column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("countries", "region_id", "regions", "region_id"),
    ("locations", "country_id", "countries", "country_id"),
    ("departments", "location_id", "locations", "location_id"),
    ("departments", "manager_id", "employees", "employee_id"),
    ("employees", "job_id", "jobs", "job_id"),
    ("employees", "manager_id", "employees", "employee_id"),
    ("employees", "department_id", "departments", "department_id"),
    ("job_history", "employee_id", "employees", "employee_id"),
    ("job_history", "job_id", "jobs", "job_id"),
    ("job_history", "department_id", "departments", "department_id"),
)

# Keys whose values must not repeat: (table, columns).  The first key of each
# table is its primary key; the last two are declared unique.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("regions", ("region_id",)),
    ("countries", ("country_id",)),
    ("locations", ("location_id",)),
    ("departments", ("department_id",)),
    ("jobs", ("job_id",)),
    ("employees", ("employee_id",)),
    ("job_history", ("employee_id", "start_date")),
    ("employees", ("email",)),
    ("regions", ("region_name",)),
)


def columns(table: str) -> tuple[str, ...]:
    return tuple(c.name for c in TABLE_SPECS[table])


def declared_schema(table: str) -> T.StructType:
    """The conformed Spark schema of a table (job_history dates as dates)."""
    return T.StructType([T.StructField(c.name, c.spark_type, True) for c in TABLE_SPECS[table]])


def raw_schema(table: str) -> T.StructType:
    """The schema a raw table is read with: as declared, except raw text columns."""
    text = RAW_TEXT_COLUMNS.get(table, ())
    return T.StructType(
        [
            T.StructField(c.name, T.StringType() if c.name in text else c.spark_type, True)
            for c in TABLE_SPECS[table]
        ]
    )
