"""Imputation of missing or zero wages from the other attributes of an employment link.

Log wages are fitted in stages: a regression on sex, age, year, education and sector, then the mean
residual per occupation, then the mean residual per state. Fitting takes two passes over the links.
A null or unseen attribute contributes nothing to the prediction.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborfisc import codes
from laborfisc.functions import all_not_null
from laborfisc.functions.labels import age_band, decode, education_level, sector
from laborfisc.labour.measures import EDUCATION_CODE_COL, WAGE_COL
from laborfisc.labour.models import BASE_YEAR, REFERENCE_CATEGORIES
from laborfisc.operators.joins import materialize_for_join
from laborfisc.operators.regression import INTERCEPT, least_squares
from laborfisc.sources.scratch import materialize

ATTRIBUTES = (
    "ano",
    "sigla_uf",
    "sexo",
    "idade",
    "cbo_2002",
    "cnae_2_subclasse",
    EDUCATION_CODE_COL,
)

_EFFECT_KEYS = ("cbo_2002", "sigla_uf")
# Shrink each group's effect toward zero, as if it had this many extra links with zero residual.
_SMOOTHING_WEIGHT = 3
# Clamp predictions to the range of the wage column, however far a trend is extrapolated.
_WAGE_LIMITS = (0.01, 1e16)


@dataclass(frozen=True)
class WageModel:
    """Fitted regression coefficients and an `effect` lookup table for each grouping key."""

    coefficients: Mapping[str, float]
    effects: Mapping[str, DataFrame]

    def predict(self, links: DataFrame) -> DataFrame:
        """Add `predicted_wage` to raw links."""
        scored = links.withColumn("log_wage", _linear_predictor(self.coefficients))
        for key, effects in self.effects.items():
            scored = _apply_effect(
                scored, effects, key, "log_wage", "log_wage + effect"
            )
        min_wage, max_wage = map(F.lit, _WAGE_LIMITS)
        wage = F.greatest(min_wage, F.least(max_wage, F.exp("log_wage")))
        return scored.select(*links.columns, wage.alias("predicted_wage"))


def fit_wage_model(training: DataFrame) -> WageModel | None:
    """Fit a model on raw links with positive wages. Return None if the training set is empty."""
    fit = least_squares(
        training.withColumns(_categorical_features()),
        F.ln(WAGE_COL),
        _numeric_features(),
        REFERENCE_CATEGORIES,
    )
    coefficients = dict(fit.select("term", "coefficient").collect())
    if not coefficients:
        return None
    residual_sum = F.sum(F.ln(WAGE_COL) - _linear_predictor(coefficients)).alias(
        "remainder"
    )
    residuals = materialize(
        training.groupBy(*_EFFECT_KEYS).agg(residual_sum, F.count("*").alias("n"))
    )
    effect = (F.sum("remainder") / (F.sum("n") + _SMOOTHING_WEIGHT)).alias("effect")
    effects = {}
    for key in _EFFECT_KEYS:
        effects[key] = materialize_for_join(
            residuals.filter(all_not_null(key)).groupBy(key).agg(effect)
        )
        residuals = _apply_effect(
            residuals, effects[key], key, "remainder", "remainder - n * effect"
        )
    return WageModel(coefficients, effects)


def impute_missing_wages(links: DataFrame) -> DataFrame:
    """Predict wages for raw links without a positive wage ('imputed') and a test set ('holdout').

    The latest year is excluded from training. Its observed wages are returned alongside the
    predictions so that the prediction error can be measured.
    """
    is_paid = F.coalesce(F.col(WAGE_COL) > 0, F.lit(False))
    is_latest_year = F.col("ano") == links.agg(F.max("ano")).first()[0]
    role = F.when(is_paid, "holdout").otherwise("imputed").alias("role")
    links_to_score = links.filter(is_latest_year | ~is_paid).select(
        role, *ATTRIBUTES, WAGE_COL
    )
    model = fit_wage_model(links.filter(is_paid & ~is_latest_year))
    if model is None:
        return links_to_score.withColumn("predicted_wage", F.lit(None).cast("double"))
    return model.predict(links_to_score)


def _apply_effect(
    df: DataFrame, effects: DataFrame, join_key: str, target_col: str, update_expr: str
) -> DataFrame:
    """Look up each row's `effect` (0 if unmatched) and set `target_col` to `update_expr`."""
    joined = df.join(effects, join_key, "left").fillna(0, "effect")
    return joined.withColumn(target_col, F.expr(update_expr)).drop("effect")


def _linear_predictor(coefficients: Mapping[str, float]) -> Column:
    contributions = [
        value.cast("double") * coefficients[term]
        for term, value in _numeric_features().items()
    ]
    for name, label in _categorical_features().items():
        category_coefficients = {REFERENCE_CATEGORIES[name]: 0.0} | {
            term.removeprefix(f"{name}="): coefficient
            for term, coefficient in coefficients.items()
            if term.startswith(f"{name}=")
        }
        contributions.append(F.zeroifnull(decode(label, category_coefficients)))
    return sum(contributions, F.lit(coefficients[INTERCEPT]))


def _numeric_features() -> dict[str, Column]:
    sex = decode("sexo", codes.LINK_SEXES)
    scaled_age = F.when(
        age_band("idade").isNotNull(), (F.col("idade") - 40) / 10
    ).otherwise(0)
    return {
        "male": F.when(sex == codes.MALE, 1)
        .when(sex == codes.FEMALE, 0)
        .otherwise(0.5),
        "age": scaled_age,
        "age_squared": scaled_age * scaled_age,
        "year": F.col("ano") - BASE_YEAR,
    }


def _categorical_features() -> dict[str, Column]:
    labels = {
        "education": education_level(EDUCATION_CODE_COL),
        "sector": sector("cnae_2_subclasse"),
    }
    return {
        name: F.coalesce(label, F.lit(codes.UNKNOWN)) for name, label in labels.items()
    }
