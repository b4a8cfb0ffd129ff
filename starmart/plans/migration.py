"""Bringing a warehouse of the original layout into the present one.

The original build stored dates counted from the wrong epoch, departure month
and year in each other's column, admission numbers clipped to 32 bits, key
codes as doubles, some columns under other names, and countries without names.

The migrated warehouse is written beside the old one, which stays as it is, so
readers can use it until the new one has passed its audit. Everything is
computed from the old tables. A migration that stopped is therefore simply
repeated, and no date is shifted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.parse import truncate_to, whole_to_int
from starmart.operators.conform import verdict
from starmart.plans import warehouse
from starmart.plans.arrivals import DEFAULT_EPOCH, DIMENSION_NAMES, DIMENSION_SCHEMAS, FACT_SCHEMA, LEGACY_EPOCH, PARTITION_COLUMN
from starmart.plans.warehouse import FACT_DIR, TRAVELLER, is_complete, path_exists, table_path
from starmart.sources.layouts import as_declared

OLD_FACT_DIR = "immigration"
# Present column names and those of the original layout.
OLD_NAMES = {
    "immigration_expiration_raw": "immigration_expiration_data",
    "birth_year": "bird_year",
    "airport_ident": "airport_identifiant",
    "airline_iata": "airline_tata",
}
_CODES = ("immigration_arrival_mode", "immigration_country_origin", "immigration_country_cit")
# What a number outside the range of 32 bits was clipped to.
_CLIPPED = (2**31 - 1, -(2**31))


def _declared(table: DataFrame, schema) -> DataFrame:
    """The table's columns under their present names and types; a missing one is NULL."""
    columns = []
    for field in schema.fields:
        name = next((n for n in (field.name, OLD_NAMES.get(field.name)) if n in table.columns), None)
        value = F.lit(None).cast(field.dataType) if name is None else as_declared(F.col(name), table.schema[name].dataType, field.dataType)
        columns.append(value.alias(field.name))
    return table.select(*columns)


def migrated_fact(old: DataFrame, records: DataFrame) -> DataFrame:
    """Old fact rows in the present layout, one for one.

    A clipped admission number is taken from the arrival ``records`` with the
    same record id. It becomes NULL if they hold none, or several different
    ones. Fractional codes become NULL.
    """
    late = (LEGACY_EPOCH - DEFAULT_EPOCH).days
    arrival, departure = F.col(PARTITION_COLUMN), F.col("immigration_departure_date")
    fact = _declared(old.withColumns({c: whole_to_int(F.col(c).cast("double")) for c in _CODES}), FACT_SCHEMA)
    fact = fact.withColumns({PARTITION_COLUMN: F.date_sub(arrival, late), "immigration_departure_date": F.date_sub(departure, late)})
    fact = fact.withColumns(
        {
            f"immigration_{name}_{part.__name__}": part(day)
            for name, day in (("arrival", arrival), ("departure", departure))
            for part in (F.month, F.year)
        }
    )
    number = truncate_to("admnum", "bigint")
    known = records.groupBy(truncate_to("cicid", "bigint").alias("__id")).agg(F.min(number).alias("__least"), F.max(number).alias("__most"))
    one = F.when(F.col("__least") == F.col("__most"), F.col("__least"))
    found = fact.join(known, F.col("immigration_id") == F.col("__id"), "left")
    restored = F.when(F.col(TRAVELLER).isin(*_CLIPPED), one).otherwise(F.col(TRAVELLER))
    return found.withColumn(TRAVELLER, restored).select(*FACT_SCHEMA.fieldNames())


def migrate(spark: SparkSession, old_root: str, new_root: str, records: DataFrame, countries: DataFrame) -> DataFrame:
    """Write the warehouse at ``old_root`` to ``new_root`` in the present layout; return its fact.

    ``records`` are the raw arrival records and ``countries`` the cleaned
    countries with their names. Raises if the new warehouse fails its audit.
    A warehouse that is already in the present layout is left as it is and
    nothing is written. The same holds for a finished migration, which may have
    been loaded into since. Any other warehouse at ``new_root`` is refused.
    """
    if not path_exists(spark, table_path(old_root, OLD_FACT_DIR)):
        return warehouse.read_fact(spark, table_path(old_root, FACT_DIR))
    fact_path, steps = table_path(new_root, FACT_DIR), table_path(new_root, "migration")
    if is_complete(spark, f"{steps}/finished"):
        return warehouse.read_fact(spark, fact_path)
    if not is_complete(spark, f"{steps}/started"):
        if any(path_exists(spark, table_path(new_root, name)) for name in [*DIMENSION_NAMES, FACT_DIR]):
            raise FileExistsError(f"{new_root} holds a warehouse that no migration began")
        _mark(spark, f"{steps}/started")
    dims = {name: _declared(spark.read.parquet(table_path(old_root, name)), DIMENSION_SCHEMAS[name]) for name in DIMENSION_NAMES}
    codes = dims["countries"].select(F.col("country_code").alias("__code")).distinct()
    named = codes.join(countries, F.col("__code").eqNullSafe(F.col("country_code")), "left")
    dims["countries"] = named.select(F.col("__code").alias("country_code"), "country_name")
    warehouse.write_dimensions(dims, new_root, "overwrite")
    old = spark.read.parquet(table_path(old_root, OLD_FACT_DIR))
    warehouse.write_fact(migrated_fact(old, records), fact_path, "overwrite")
    report = warehouse.audit(spark, new_root)
    if not verdict(report):
        raise RuntimeError(f"integrity audit failed for the migrated warehouse {new_root}")
    _mark(spark, f"{steps}/finished")
    return warehouse.read_fact(spark, fact_path)


def _mark(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([], "step string").write.mode("overwrite").parquet(path)
