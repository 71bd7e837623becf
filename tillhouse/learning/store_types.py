"""Predict store types from sales, to impute missing types and flag likely mislabelled ones.

The model is linear discriminant analysis with diagonal covariance. Its sufficient statistics are
sums, so subtracting one store's contribution gives exactly the model trained without that store.
This yields leave-one-out predictions for every store at the cost of a single fit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.reports.star import StarSchema
from tillhouse.sources.scratch import materialize
from tillhouse.tables import STORE_DEPT_KEY

STORE_TYPES = ("A", "B", "C")
MIN_KNOWN_STORES = 5

_FEATURES = ("breadth", "level")
# Features are fixed-point integers, so sums are exact and subtracting a store leaves no leakage.
_FEATURE_SCALE = 1000
# Prior for a feature's within-class variance.
_PRIOR_VARIANCE = (0.3 * _FEATURE_SCALE) ** 2


def predict_types(star: StarSchema) -> DataFrame:
    """Return the known type (if in ``STORE_TYPES``) and predicted type of each store with sales."""
    features_df = materialize(_build_features(star))
    contributions = {
        f"{store_type}_{name}": f"IF(known_type = '{store_type}', {value}, 0)"
        for store_type in STORE_TYPES
        for name, value in {"stores": "1", **{name: name for name in _FEATURES}}.items()
    } | {
        f"{name}_squares": f"nvl2(known_type, {name} * {name}, 0)" for name in _FEATURES
    }
    sums = features_df.selectExpr(
        *(f"coalesce(sum({expr}), 0)" for expr in contributions.values())
    ).first()
    totals = dict(zip(contributions, sums))
    leave_one_out_df = features_df.selectExpr(
        "*",
        *(
            f"double({totals[name]} - {expr}) AS {name}"
            for name, expr in contributions.items()
        ),
    )
    type_scores = (
        F.struct(_log_probability(t).alias("score"), F.lit(t).alias("type"))
        for t in STORE_TYPES
    )
    is_trainable = sum(totals[f"{t}_stores"] for t in STORE_TYPES) >= MIN_KNOWN_STORES
    predicted_type = F.when(F.lit(is_trainable), F.greatest(*type_scores)["type"])
    return leave_one_out_df.select(
        "store_id", "known_type", predicted_type.alias("predicted_type")
    )


def _build_features(star: StarSchema) -> DataFrame:
    """Compute each store's log department count and mean log sales across departments."""
    store_depts_df = star.sales.groupBy(*STORE_DEPT_KEY).agg(
        F.avg(F.ln("weekly_sales")).alias("level")
    )
    stores_df = store_depts_df.groupBy("store_id").agg(
        F.expr(f"bigint(round({_FEATURE_SCALE} * ln(count(*)))) AS breadth"),
        F.expr(f"bigint(round({_FEATURE_SCALE} * coalesce(avg(level), 0))) AS level"),
    )
    known_type = F.when(F.col("store_type").isin(*STORE_TYPES), F.col("store_type"))
    return star.with_listing(stores_df).select(
        "store_id", known_type.alias("known_type"), *_FEATURES
    )


def _log_probability(store_type: str) -> Column:
    """Return the unnormalized log posterior of a store type.

    The result is null, which sorts lowest, if no other store has that type.
    """
    distance_exprs = []
    for name in _FEATURES:
        between_class_sql = " + ".join(
            f"pow({t}_{name}, 2) / greatest({t}_stores, 1)" for t in STORE_TYPES
        )
        store_count_sql = " + ".join(f"{t}_stores" for t in STORE_TYPES)
        variance_sql = f"({name}_squares - ({between_class_sql}) + {_PRIOR_VARIANCE}) / ({store_count_sql} + 1)"
        mean_sql = f"try_divide({store_type}_{name}, {store_type}_stores)"
        distance_exprs.append(f"pow({name} - {mean_sql}, 2) / ({variance_sql})")
    return F.expr(f"ln({store_type}_stores) - ({' + '.join(distance_exprs)}) / 2")
