"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from riskframe.functions.columns import (
    is_missing,
    nan_to_null,
    numeric_columns,
    safe_ratio,
    sum0,
    type_name,
)

__all__ = ["is_missing", "nan_to_null", "numeric_columns", "safe_ratio", "sum0", "type_name"]
