"""Least squares with high-dimensional fixed effects.

The input has one row per combination of factor levels, with the record count `n` and the target
sum `total`. The sparse normal equations are aggregated once into a table and solved by conjugate
gradients with a Jacobi (diagonal) preconditioner. Each vector is a DataFrame with one row per
level, so neither a task nor the client has to hold all levels in memory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from laborfisc.errors import JobError
from laborfisc.operators.joins import is_small
from laborfisc.sources.scratch import materialize

MAX_ITERATIONS = 2000

_TOLERANCE = 1e-11


def factor_effects(
    cells_df: DataFrame,
    factor: str,
    controls: Sequence[str],
    max_iterations: int = MAX_ITERATIONS,
) -> dict[str, float]:
    """Estimate the effect of each level of a low-cardinality `factor`, adjusting for `controls`.

    Only differences between effects are meaningful. If these are not identified, the result is the
    minimum-norm solution, weighted by record count. Levels must not be null.
    """
    levels = F.array(
        *[F.concat(F.lit(f"{name}="), name) for name in (factor, *controls)]
    )
    equations_df = materialize(
        cells_df.withColumn("row", F.explode(levels))
        .withColumn("column", F.explode(levels))
        .groupBy("row", "column")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    solution_df = _conjugate_gradients(equations_df, max_iterations)
    effects_df = solution_df.filter(F.col("row").startswith(f"{factor}=")).select(
        "row", "effect"
    )
    return {
        level.removeprefix(f"{factor}="): effect
        for level, effect in effects_df.collect()
    }


def _conjugate_gradients(equations_df: DataFrame, max_iterations: int) -> DataFrame:
    """Solve the equations with the conjugate gradient variant of Chronopoulos and Gear (1989).

    Both inner products are observed in the same pass, so each iteration needs only one write.
    """
    state_df = equations_df.filter(F.col("row") == F.col("column")).selectExpr(
        "row",
        "n",
        "0D AS effect",
        "total AS residual",
        "0D AS direction",
        "0D AS direction_pull",
    )
    join_hint = "broadcast" if is_small(state_df) else "merge"
    initial_error = error = alpha = None
    for _ in range(max_iterations):
        prev_error = error
        state_df, error, curvature = _with_matvec(state_df, equations_df, join_hint)
        initial_error = initial_error or error
        if error <= initial_error * _TOLERANCE**2:
            return state_df
        beta = error / prev_error if prev_error else 0.0
        alpha = error / (curvature - (beta * error / alpha if alpha else 0.0))
        direction = F.col("residual") / F.col("n") + beta * F.col("direction")
        direction_matvec = F.col("pull") + beta * F.col("direction_pull")
        state_df = state_df.select(
            "row",
            "n",
            (F.col("effect") + alpha * direction).alias("effect"),
            (F.col("residual") - alpha * direction_matvec).alias("residual"),
            direction.alias("direction"),
            direction_matvec.alias("direction_pull"),
        )
    raise JobError(f"The fixed effects did not converge in {max_iterations} iterations")


def _with_matvec(
    state_df: DataFrame, equations_df: DataFrame, join_hint: str
) -> tuple[DataFrame, float, float]:
    """Add `pull`, the product of the matrix and the preconditioned residual.

    Returns the materialized state and both inner products.
    """
    scaled_df = state_df.selectExpr("row AS column", "residual / n AS scaled").hint(
        join_hint
    )
    terms_df = equations_df.join(scaled_df, "column").selectExpr(
        "row", "n * scaled AS pull"
    )
    combined_df = state_df.unionByName(terms_df, allowMissingColumns=True)
    matvec_df = combined_df.groupBy("row").sum().toDF(*combined_df.columns)
    inner_products = Observation()
    error = F.expr("zeroifnull(sum(residual * residual / n)) AS error")
    curvature = F.expr("sum(pull * residual / n) AS curvature")
    materialized_df = materialize(matvec_df.observe(inner_products, error, curvature))
    return materialized_df, inner_products.get["error"], inner_products.get["curvature"]
