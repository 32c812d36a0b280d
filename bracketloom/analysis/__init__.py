"""Diagnostic reports on source tables, ranking systems and features, for model maintainers."""
