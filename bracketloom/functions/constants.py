"""Helpers for embedding Python values as literals in a query plan."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_literal(value: float | str) -> str:
    """Return a SQL literal for a double or string. Strings are hex-encoded, so they need no escaping."""
    return (
        f"string(X'{value.encode().hex()}')"
        if isinstance(value, str)
        else f"double('{value}')"
    )


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array, with dicts as structs. It uses one plan node, whereas ``lit`` creates one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
