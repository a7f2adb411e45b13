"""Hints that control how Spark evaluates an expensive expression without changing its value."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Force an expression to be evaluated once per row.

    Predicate pushdown inlines a projected expression into every filter pushed past the projection, which would parse
    a line or payload several times. Filters on a generator's output are not pushed down.
    """
    return F.explode(F.array(expression))


def without_whole_stage_codegen(expression: Column) -> Column:
    """Exclude an expression's projection from whole-stage codegen so that the JVM can compile it quickly.

    Whole-stage codegen puts a projection into a single method. With a term for each sensor, the JVM takes half a
    minute to JIT-compile that method, or gives up, and runs it several times slower until then. A higher-order function
    disables whole-stage codegen for the projection, so Spark splits it into small methods.
    """
    return F.when(F.exists(F.array(F.lit(True)), lambda flag: flag), expression)
