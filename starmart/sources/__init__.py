"""Sources: delimited and Parquet readers, and a named source catalog."""

from starmart.sources.catalog import (
    Catalog,
    SourceSpec,
    canonical_columns,
    load_report,
    missing_required,
    open_source,
    schema_conformance,
    schema_conformance_frame,
)
from starmart.sources.layouts import read_changing_layouts
from starmart.sources.readers import clean_header, read_delimited, read_parquet_dataset, read_positional

__all__ = [
    "Catalog",
    "SourceSpec",
    "canonical_columns",
    "clean_header",
    "load_report",
    "missing_required",
    "open_source",
    "read_changing_layouts",
    "read_delimited",
    "read_parquet_dataset",
    "read_positional",
    "schema_conformance",
    "schema_conformance_frame",
]
