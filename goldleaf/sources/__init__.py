"""Sources and sinks: landing extracts, the layered lakehouse catalog, JDBC extracts."""

from goldleaf.sources.landing import read_extract, rescue_columns
from goldleaf.sources.lakehouse import Lakehouse

__all__ = ["Lakehouse", "read_extract", "rescue_columns"]
