"""Expression helpers for column references, nested literals and let-bindings."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.schemas import quoted


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from JSON, avoiding the several JVM calls ``lit`` makes per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` exactly once per row and pass it to ``func``.

    Referencing a Column twice duplicates its expression. That repeats expensive work and, for a
    non-deterministic value such as a ciphertext, produces two different results.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
