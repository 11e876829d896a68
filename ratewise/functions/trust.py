"""Reviewer trust model as Column expressions over five star-count columns.

A reviewer's history c1..c5 (n reviews) is compared with an ideal shape. The
overlap, scaled to [0, 1], is the balance; a logistic curve of n is the
activity; their product is the trust score, and floor(score * 100) is the
number of weight units each of the reviewer's reviews carries.

All arithmetic is IEEE double in a fixed order. The literals 0.93 and 0.8 are
kept as they are: (1.0 - 0.07) / 0.93 is 0.9999999999999999, so a perfect
history of ten reviews earns 49 units, not 50.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewise.functions.ratings import STARS

# Share of each star (1 to 5) in the bell-shaped ideal history.
NORMAL_SHARES = (0.07, 0.24, 0.38, 0.24, 0.07)
# Lowest overlap any history of the bell-shaped model can reach, and its span.
NORMAL_FLOOR = 0.07
NORMAL_SPAN = 0.93
# The flat ideal gives each star a fifth; lowest overlap and its span.
UNIFORM_FLOOR = 0.2
UNIFORM_SPAN = 0.8
# Activity curve: 1 / (1 + exp((MIDPOINT - n) / SCALE)).
ACTIVITY_MIDPOINT = 10
ACTIVITY_SCALE = 5


def _counts(prefix: str) -> list[Column]:
    return [F.col(f"{prefix}{s}").cast("double") for s in STARS]


def _n(prefix: str) -> Column:
    c = _counts(prefix)
    return c[0] + c[1] + c[2] + c[3] + c[4]


def normal_balance(prefix: str = "c") -> Column:
    """Overlap of a history with the bell-shaped ideal, scaled to [0, 1].

    cap_s = share_s * n; a star keeps c_s below its cap, else the cap rounded
    half away from zero. balance = max((min(sum(kept) / n, 1) - 0.07) / 0.93, 0).
    """
    n = _n(prefix)
    kept = []
    for share, c in zip(NORMAL_SHARES, _counts(prefix)):
        cap = F.lit(share) * n
        kept.append(F.when(c < cap, c).otherwise(F.round(cap, 0)))
    total = kept[0] + kept[1] + kept[2] + kept[3] + kept[4]
    overlap = F.least(total / n, F.lit(1.0))
    return F.greatest((overlap - F.lit(NORMAL_FLOOR)) / F.lit(NORMAL_SPAN), F.lit(0.0))


def uniform_balance(prefix: str = "c") -> Column:
    """Overlap of a history with the flat ideal, scaled to [0, 1].

    kept_s = min(c_s, n / 5.0), unrounded;
    balance = max((min(sum(kept) / n, 1) - 0.2) / 0.8, 0).
    """
    n = _n(prefix)
    kept = [F.least(c, n / F.lit(5.0)) for c in _counts(prefix)]
    total = kept[0] + kept[1] + kept[2] + kept[3] + kept[4]
    overlap = F.least(total / n, F.lit(1.0))
    return F.greatest((overlap - F.lit(UNIFORM_FLOOR)) / F.lit(UNIFORM_SPAN), F.lit(0.0))


def activity(n: Column | str = "n_reviews", stepped: bool = True) -> Column:
    """Logistic weight of a review count.

    Stepped (the scoring model): 1 / (1 + exp(floor((10 - n) / 5))) with real
    division before the floor, a staircase of 0.268941 for n = 1..5, 0.5 for
    6..10, 0.731059 for 11..15, ... Smooth: 1 / (1 + exp((10 - n) / 5)).
    """
    col = F.col(n) if isinstance(n, str) else n
    x = (F.lit(ACTIVITY_MIDPOINT) - col.cast("double")) / F.lit(float(ACTIVITY_SCALE))
    if stepped:
        x = F.floor(x).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(x))


def weight_units(score: Column | str = "score") -> Column:
    """Weight of each review by an author: floor(score * 100) as bigint."""
    col = F.col(score) if isinstance(score, str) else score
    return F.floor(col * F.lit(100.0)).cast("bigint")


# Names of the trust models the scoring operators accept.
MODELS = ("normal", "uniform", "smooth")


def trust_score(model: str = "normal", prefix: str = "c", n: str = "n_reviews") -> Column:
    """Score of a reviewer under ``model``.

    normal: normal balance x stepped activity (the model every job uses);
    uniform: uniform balance x stepped activity;
    smooth: normal balance x smooth activity.
    """
    if model == "normal":
        return normal_balance(prefix) * activity(n, stepped=True)
    if model == "uniform":
        return uniform_balance(prefix) * activity(n, stepped=True)
    if model == "smooth":
        return normal_balance(prefix) * activity(n, stepped=False)
    raise ValueError(f"unknown trust model {model!r}; expected one of {MODELS}")
