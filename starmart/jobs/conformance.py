"""Jobs that check the arrivals fact against its six dimensions.

``conformed_fact`` answers the warehouse's central question: which arrivals
have all six keys in the dimensions. The others expose the rows and keys that
fail: rejected rows with their reasons, orphan keys per relation, a per-day
reconciliation, and the integrity audit of the unconformed fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.star_sql import CONFORMED_FACT_SQL, FOREIGN_KEY_SQL, STAR_CTES_SQL
from starmart.operators.conform import integrity_report, orphans
from starmart.operators.reuse import run_together
from starmart.plans import audit, warehouse
from starmart.plans.arrivals import CITIZENSHIP_KEY, FOREIGN_KEYS
from starmart.plans.star import Star
from starmart.session import fresh_folder

__all__ = ["CONFORMED_FACT_SQL"]


def conformed_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival rows whose six foreign keys all resolve, repeats kept."""
    return Star.from_tables(spark, tables_dir).conformed()


def rejected_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival rows failing conformance, with the relations whose key did not resolve.

    The rows are written beside the conformed fact, partitioned the same way,
    and returned as read back.
    """
    star = Star.from_tables(spark, tables_dir)
    root = fresh_folder(spark, "conformance")
    rejected_path = warehouse.table_path(root, warehouse.REJECTED_DIR)
    run_together(
        [
            lambda: warehouse.write_fact(star.conformed(), warehouse.table_path(root, warehouse.FACT_DIR)),
            lambda: warehouse.write_rejected(star.rejected(), rejected_path),
        ]
    )
    return warehouse.read_rejected(spark, rejected_path)


def _orphans(spark: SparkSession, tables_dir: str, relation: str) -> DataFrame:
    star = Star.from_tables(spark, tables_dir)
    fk = next(f for f in FOREIGN_KEYS if f.relation == relation)
    return orphans(star.fact, fk, star.keys)


def orphans_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State-of-stay values with no match in the demographics dimension, with row counts."""
    return _orphans(spark, tables_dir, "demographics")


def orphans_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port-of-entry values with no match in the airports dimension, with row counts."""
    return _orphans(spark, tables_dir, "airports")


def orphans_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier codes with no match in the airlines dimension, with row counts."""
    return _orphans(spark, tables_dir, "airlines")


def orphans_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residence country codes with no match in the countries dimension, with row counts."""
    return _orphans(spark, tables_dir, "countries")


def orphans_visa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visa codes with no match in the visa dimension, with row counts."""
    return _orphans(spark, tables_dir, "visa")


def orphans_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel modes with no match in the mode dimension, with row counts."""
    return _orphans(spark, tables_dir, "mode")


def orphans_citizenship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citizenship country codes with no match in the countries dimension.

    Conformance does not check this key, so these rows can reach the fact.
    """
    star = Star.from_tables(spark, tables_dir)
    return orphans(star.fact, CITIZENSHIP_KEY, star.keys)


def integrity_before_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integrity audit run on the unconformed fact: how far raw arrivals violate the schema."""
    star = Star.from_tables(spark, tables_dir)
    return integrity_report(star.fact, star.keys, FOREIGN_KEYS)


def fact_row_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: input rows, kept rows, rejected rows and failures per relation."""
    return audit.row_accounting(Star.from_tables(spark, tables_dir))


def _orphans_sql(fact_col: str, cte: str, dim_col: str) -> str:
    return (
        STAR_CTES_SQL
        + f"""SELECT f.{fact_col} AS orphan_key, count(*) AS n_rows
FROM clean_arrivals f
WHERE NOT EXISTS (SELECT 1 FROM {cte} d WHERE d.{dim_col} = f.{fact_col})
GROUP BY f.{fact_col}"""
    )


ORPHANS_SQL = {rel: _orphans_sql(fc, cte, dc) for rel, fc, cte, dc in FOREIGN_KEY_SQL}
ORPHANS_DEMOGRAPHICS_SQL = ORPHANS_SQL["demographics"]
ORPHANS_AIRPORTS_SQL = ORPHANS_SQL["airports"]
ORPHANS_AIRLINES_SQL = ORPHANS_SQL["airlines"]
ORPHANS_COUNTRIES_SQL = ORPHANS_SQL["countries"]
ORPHANS_VISA_SQL = ORPHANS_SQL["visa"]
ORPHANS_MODE_SQL = ORPHANS_SQL["mode"]
ORPHANS_CITIZENSHIP_SQL = _orphans_sql("immigration_country_cit", "clean_countries", "country_code")


def _fail(fact_col: str, cte: str, dim_col: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM {cte} d WHERE d.{dim_col} = f.{fact_col})"


REJECTED_ARRIVALS_SQL = (
    STAR_CTES_SQL
    + "SELECT * EXCLUDE (fails), list_filter(fails, lambda x: x IS NOT NULL) AS failed_relations FROM (\n"
    + "  SELECT f.*, ["
    + ", ".join(f"CASE WHEN {_fail(fc, cte, dc)} THEN '{rel}' END" for rel, fc, cte, dc in FOREIGN_KEY_SQL)
    + "] AS fails FROM clean_arrivals f\n) WHERE len(list_filter(fails, lambda x: x IS NOT NULL)) > 0"
)

def integrity_sql(fact_cte: str) -> str:
    """The integrity report over one of the star's CTEs (``clean_arrivals`` or ``conformed_fact``)."""
    return (
        STAR_CTES_SQL
        + "SELECT relation, orphan_keys, orphan_rows, orphan_rows = 0 AS passed FROM (\n"
        + "\nUNION ALL\n".join(
            f"""  SELECT '{rel}' AS relation, CAST(count(*) AS BIGINT) AS orphan_keys,
         CAST(coalesce(sum(n), 0) AS BIGINT) AS orphan_rows
  FROM (SELECT f.{fc} AS k, count(*) AS n FROM {fact_cte} f
        WHERE {_fail(fc, cte, dc)} GROUP BY f.{fc})"""
            for rel, fc, cte, dc in FOREIGN_KEY_SQL
        )
        + "\n)"
    )


INTEGRITY_BEFORE_CONFORM_SQL = integrity_sql("clean_arrivals")

FACT_ROW_ACCOUNTING_SQL = (
    STAR_CTES_SQL
    + "SELECT immigration_arrival_date AS arrival_date, count(*) AS n_input,\n"
    + "  count(*) FILTER (WHERE n_fail = 0) AS n_kept, count(*) FILTER (WHERE n_fail > 0) AS n_rejected,\n"
    + ",\n".join(f"  count(*) FILTER (WHERE fail_{rel}) AS n_fail_{rel}" for rel, *_ in FOREIGN_KEY_SQL)
    + "\nFROM (SELECT f.immigration_arrival_date, "
    + ", ".join(f"{_fail(fc, cte, dc)} AS fail_{rel}" for rel, fc, cte, dc in FOREIGN_KEY_SQL)
    + ", "
    + " + ".join(f"CAST({_fail(fc, cte, dc)} AS INTEGER)" for rel, fc, cte, dc in FOREIGN_KEY_SQL)
    + " AS n_fail FROM clean_arrivals f)\nGROUP BY immigration_arrival_date"
)
