"""Column-level helpers built only from Spark built-in expressions (JVM side, codegen)."""

from goldleaf.functions.columns import EMAIL_PATTERN, all_equal_null_safe, half_up, row_digest

__all__ = ["EMAIL_PATTERN", "all_equal_null_safe", "half_up", "row_digest"]
