"""Column name mapping for warehouses created with camelCase telemetry tables."""

from lakegauge.operators.conform import TableSpec
from lakegauge.warehouse.tables import TASK_ROLLUPS

# Warehouse column names that are exceptions to the conversion rule below.
_NAME_OVERRIDES = {
    "check_name": "check",
    "constraint_name": "constraint",
    "subject_table": "tabela_referente",
    "task_index": "index",
    "stage_name": "name",
    "jvm_gc_time": "jvmGCTime",
}


def camel_case_name(table: TableSpec, column: str) -> str:
    """Map a column to its warehouse name, for use as the ``stored_name`` of a ``JdbcWarehouse``.

    Unless overridden, telemetry columns become camelCase, while check result and run metadata columns are unchanged.
    """
    if (table.name, column) == (TASK_ROLLUPS.name, "num_tasks"):
        return "numtasks"
    if column in _NAME_OVERRIDES:
        return _NAME_OVERRIDES[column]
    if column.startswith(("check_", "constraint_", "execution_")):
        return column
    first, *rest = column.split("_")
    return first + "".join(map(str.capitalize, rest))
