"""Jobs and reports built from the operators, with their reference SQL."""

from depotally.reference import reference_sql, reference_sql_names

__all__ = ["reference_sql", "reference_sql_names"]
