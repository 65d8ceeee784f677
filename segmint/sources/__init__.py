"""Table schemas, readers and file input/output."""

from segmint.sources.tables import (
    BASKET_SCHEMA,
    CUSTOMER_SCHEMA,
    LABEL_SCHEMA,
    MAPPING_SCHEMA,
    read_baskets,
    read_customers,
    read_labels,
    read_mapping,
    read_table,
)

__all__ = [
    "BASKET_SCHEMA",
    "CUSTOMER_SCHEMA",
    "LABEL_SCHEMA",
    "MAPPING_SCHEMA",
    "read_baskets",
    "read_customers",
    "read_labels",
    "read_mapping",
    "read_table",
]
