"""Scoring formulas for neighbourhood-based collaborative filtering and model blending."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.numeric import clip

# Model constants.
DEFAULT_GLOBAL_MEAN = 3.77  # fallback mean rating when there are no ratings
NEUTRAL_STARS = 3.5  # fallback for a missing score, average or true rating
UNIT_WEIGHT_RATERS = 5  # number of co-raters at which the significance weight is 1
FULL_CONFIDENCE_RATERS = (
    50  # number of raters at which a business's adjustment reaches full weight
)
OWN_MEAN_SHARE, GLOBAL_MEAN_SHARE = 0.7, 0.3  # weights of the cold-start score
CF_BLEND_WEIGHT = 0.1  # weight of the collaborative filtering score in the blend

_CANCELLATION_TOLERANCE = 1e-12


def _scaled_covariance(
    n: Column, sum_x: Column, sum_y: Column, sum_xy: Column
) -> Column:
    """Return the covariance scaled by n^2.

    Whole and half stars sum exactly. Other ratings can leave floating-point cancellation error, which is set to 0.
    """
    difference = n * sum_xy - sum_x * sum_y
    return F.when(
        F.abs(difference) > _CANCELLATION_TOLERANCE * F.abs(n * sum_xy), difference
    ).otherwise(0.0)


def pearson(
    n: Column,
    sum_x: Column,
    sum_y: Column,
    sum_xx: Column,
    sum_yy: Column,
    sum_xy: Column,
) -> Column:
    """Compute the Pearson correlation from sums. Return exactly 0 if either variance or the covariance is 0."""
    denominator = F.sqrt(
        _scaled_covariance(n, sum_x, sum_x, sum_xx)
        * _scaled_covariance(n, sum_y, sum_y, sum_yy)
    )
    correlation = F.coalesce(
        F.try_divide(_scaled_covariance(n, sum_x, sum_y, sum_xy), denominator),
        F.lit(0.0),
    )
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))


def significance_weight(similarity: Column, n_common: Column) -> Column:
    """Scale ``similarity`` down when there are few co-raters and up when there are many."""
    return similarity * (F.log1p(n_common) / math.log1p(UNIT_WEIGHT_RATERS))


def confidence(support: Column, saturation: int = FULL_CONFIDENCE_RATERS) -> Column:
    """Return the confidence weight, from 0 to 1, of the adjustment for a business with ``support`` raters."""
    return clip(F.log1p(support) / F.log1p(F.lit(saturation)), 0.0, 1.0)


def adjusted_mean(
    business_mean: Column,
    support: Column,
    adjustment: Column,
    saturation: int = FULL_CONFIDENCE_RATERS,
) -> Column:
    """Return the business mean plus the confidence-weighted adjustment from the user's ratings of its neighbours."""
    return clip(business_mean + confidence(support, saturation) * adjustment)


def cold_start_score(entity_mean: Column, global_mean: Column | float) -> Column:
    """Score a pair where only the user or the business is known, by shrinking its mean towards the global mean."""
    return clip(OWN_MEAN_SHARE * entity_mean + GLOBAL_MEAN_SHARE * global_mean)


def blend_scores(
    cf_score: Column, model_score: Column, alpha: Column | float = CF_BLEND_WEIGHT
) -> Column:
    """Return the weighted mean of the two scores, without clipping."""
    return alpha * cf_score + (1 - alpha) * model_score
