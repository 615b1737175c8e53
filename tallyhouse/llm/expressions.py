"""Let bindings for column expressions, so that each intermediate value is evaluated once."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(*steps: Callable[..., Column], known: tuple[Column, ...] = ()) -> Column:
    """Return the last step's result. Each step receives `known` and the results of all earlier steps.

    A column expression is re-evaluated at every reference, and once per element inside a lambda.
    Wrapping it in a single-element array and binding it with `transform` evaluates it only once.
    """
    first, *rest = steps
    if not rest:
        return first(*known)
    return F.transform(
        F.array(first(*known)), lambda value: let(*rest, known=(*known, value))
    )[0]
