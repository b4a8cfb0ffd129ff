"""One opened arrivals star: raw sources, cleaned fact and dimensions, key sets.

A :class:`Star` is built once per job and shared by the steps of that job. Its
members are lazy DataFrames. The only eager work is measuring the six
dimension key sets, which decides whether each one may be broadcast, and that
happens at most once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.conform import (
    DEFAULT_MAX_BROADCAST_ROWS,
    KeySets,
    conform,
    flag_conformance,
    key_sets,
    reject,
)
from starmart.plans.arrivals import (
    DEFAULT_EPOCH,
    DIMENSIONS,
    FOREIGN_KEYS,
    clean_arrivals,
    clean_dimensions,
    parquet_catalog,
)
from starmart.sources.catalog import Catalog


# Sources that the fact and the dimensions come from.
STAR_SOURCES = ["immigration", *(source for source, _ in DIMENSIONS.values())]


@dataclass
class Star:
    """Sources (by source name), the cleaned fact and the six cleaned dimensions.

    ``fact`` may be None when the star only supplies stored dimensions (and
    their key sets) to facts passed in later, as in daily loads and streams.
    """

    sources: dict[str, DataFrame]
    fact: DataFrame | None
    dims: dict[str, DataFrame]
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
    _keys: KeySets | None = field(default=None, repr=False)

    @classmethod
    def from_sources(
        cls,
        sources: dict[str, DataFrame],
        epoch: dt.date = DEFAULT_EPOCH,
        max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    ) -> "Star":
        return cls(sources, clean_arrivals(sources["immigration"], epoch), clean_dimensions(sources), max_broadcast_rows)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        catalog: Catalog,
        epoch: dt.date = DEFAULT_EPOCH,
        max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    ) -> "Star":
        return cls.from_sources(catalog.open(spark, STAR_SOURCES), epoch, max_broadcast_rows)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, epoch: dt.date = DEFAULT_EPOCH) -> "Star":
        """The star over a folder of Parquet source tables."""
        return cls.open(spark, parquet_catalog(tables_dir), epoch)

    def with_fact(self, fact: DataFrame) -> "Star":
        """The same dimensions (and measured key sets) with another fact."""
        return Star(self.sources, fact, self.dims, self.max_broadcast_rows, self._keys)

    def with_dims(self, dims: dict[str, DataFrame]) -> "Star":
        """The same fact against other dimensions (for example, the stored ones)."""
        return Star(self.sources, self.fact, dims, self.max_broadcast_rows)

    @property
    def keys(self) -> KeySets:
        if self._keys is None:
            self._keys = key_sets(self.dims, FOREIGN_KEYS, self.max_broadcast_rows)
        return self._keys

    def conformed(self, fact: DataFrame | None = None) -> DataFrame:
        """Fact rows whose six foreign keys all resolve."""
        return conform(self.fact if fact is None else fact, self.keys, FOREIGN_KEYS)

    def flagged(self, fact: DataFrame | None = None) -> DataFrame:
        """The fact with one ``ok_<relation>`` flag per foreign key."""
        return flag_conformance(self.fact if fact is None else fact, self.keys, FOREIGN_KEYS)

    def rejected(self, fact: DataFrame | None = None) -> DataFrame:
        """Fact rows failing a check, with the relations they failed."""
        return reject(self.fact if fact is None else fact, self.keys, FOREIGN_KEYS)
