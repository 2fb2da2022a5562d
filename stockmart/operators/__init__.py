"""DataFrame -> DataFrame building blocks shared by the jobs."""

from stockmart.operators.cleaning import CleanResult, Rule, TableRules, apply_rules
from stockmart.operators.keys import dense_key
from stockmart.operators.latest import current_values, latest_rows, smallest_key_lookup
from stockmart.operators.running import total_before

__all__ = [
    "CleanResult",
    "Rule",
    "TableRules",
    "apply_rules",
    "current_values",
    "dense_key",
    "latest_rows",
    "smallest_key_lookup",
    "total_before",
]
