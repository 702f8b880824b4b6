"""Relational building blocks shared by the reports."""

from mercurio.operators.current import bounded_broadcast, current_lines, latest_loads
from mercurio.operators.ranking import (first_per_key, latest_per_key, top_n,
                                        top_n_per_group, with_total)

__all__ = ["bounded_broadcast", "current_lines", "first_per_key", "latest_loads",
           "latest_per_key", "top_n", "top_n_per_group", "with_total"]
