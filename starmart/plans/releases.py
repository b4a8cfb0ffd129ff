"""Releases of a warehouse: a new build lies beside the one in use and is shown only if it passes.

Under one home folder::

    <home>/builds/<build>        a whole warehouse, never changed once it is released
    <home>/releases/<number>     which build readers see from this release on

A release is one small table. It counts once its write committed, so readers
change from one build to the next with all tables at once. Who has opened a
build keeps reading its files, since no later build touches them. Returning to
a former build is one more release. Releases of one home are made one at a
time; a second writer that takes the same number fails.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Row, SparkSession

from starmart.operators.reuse import run_together
from starmart.plans import warehouse
from starmart.plans.arrivals import DIMENSION_NAMES
from starmart.plans.warehouse import FACT_DIR, complete_folders, table_path

_RELEASE = "build string, former string"


class Outcome(NamedTuple):
    """Whether a build was released, and if not, what failed."""

    released: bool
    failing_relations: list[str]
    empty_tables: list[str]


def build_root(home: str, build: str) -> str:
    """The warehouse root of a build."""
    return f"{home.rstrip('/')}/builds/{build}"


def _last_release(spark: SparkSession, home: str) -> Row | None:
    path = table_path(home, "releases")
    numbers = complete_folders(spark, path)
    return spark.read.schema(_RELEASE).parquet(f"{path}/{numbers[-1]}").first() if numbers else None


def _show(spark: SparkSession, home: str, build: str) -> None:
    path = table_path(home, "releases")
    number = int((complete_folders(spark, path) or ["0"])[-1]) + 1
    while warehouse.path_exists(spark, f"{path}/{number:09d}"):  # left by a release that stopped
        number += 1
    entry = spark.createDataFrame([(build, visible_build(spark, home))], _RELEASE)
    entry.coalesce(1).write.parquet(f"{path}/{number:09d}")


def visible_build(spark: SparkSession, home: str) -> str | None:
    """The build that readers see now; None before the first release. Open its tables under :func:`build_root`."""
    last = _last_release(spark, home)
    return last and last.build


def release(spark: SparkSession, home: str, build: str) -> Outcome:
    """Audit a finished build and show it to readers if it passes; otherwise they keep the former one.

    It passes if the fact and all six dimensions have rows and every foreign
    key of the stored fact resolves in the stored dimensions.
    """
    root = build_root(home, build)
    tables = {name: warehouse.read_dimension(spark, root, name) for name in DIMENSION_NAMES}
    tables[FACT_DIR] = warehouse.read_fact(spark, table_path(root, FACT_DIR))
    *has_none, report = run_together([*[df.isEmpty for df in tables.values()], warehouse.audit(spark, root).collect])
    empty = [name for name, none in zip(tables, has_none, strict=True) if none]
    failing = [row.relation for row in report if not row.passed]
    if not empty and not failing:
        _show(spark, home, build)
    return Outcome(not empty and not failing, failing, empty)


def return_to_former(spark: SparkSession, home: str) -> str:
    """Show readers the build that they saw before the current one, without building it again; return its name."""
    last = _last_release(spark, home)
    if last is None or last.former is None:
        raise ValueError(f"no former release in {home}")
    _show(spark, home, last.former)
    return last.former
