"""Evaluate an expensive expression once per row and reuse it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a bound variable.

    A column expression referenced many times is re-evaluated at each reference, and
    Catalyst inlines projected aliases into filters, so a JSON parse shared by many
    checks would run once per check. A lambda over a one-element array binds it instead.
    """
    return F.get(F.transform(F.array(value), body), 0)
