"""Column expressions about stars, ratings and review order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STARS = (1, 2, 3, 4, 5)


def star(overall: Column | str = "overall") -> Column:
    """Whole star of a rating: floor(overall) when it is 1 to 5, else null.

    4.9 counts as a four-star review; 0.0, 6.0 and null have no star.
    """
    col = F.col(overall) if isinstance(overall, str) else overall
    return F.when((col >= 1) & (col < 6), F.floor(col).cast("int"))


def star_counts(star_col: Column | str = "star", prefix: str = "c") -> list[Column]:
    """Five aggregate columns ``<prefix>1`` .. ``<prefix>5`` counting rows per star."""
    col = F.col(star_col) if isinstance(star_col, str) else star_col
    return [F.count_if(col == s).alias(f"{prefix}{s}") for s in STARS]


def star_sums(star_col: Column | str, value: Column | str, prefix: str) -> list[Column]:
    """Five aggregate columns summing ``value`` over the rows of each star."""
    col = F.col(star_col) if isinstance(star_col, str) else star_col
    val = F.col(value) if isinstance(value, str) else value
    return [F.coalesce(F.sum(F.when(col == s, val)), F.lit(0)).cast("bigint").alias(f"{prefix}{s}")
            for s in STARS]


def total_of(prefix: str) -> Column:
    """c1 + c2 + ... + c5 for the five columns of ``prefix``."""
    out = F.col(f"{prefix}1")
    for s in STARS[1:]:
        out = out + F.col(f"{prefix}{s}")
    return out


def star_sum(prefix: str) -> Column:
    """1*c1 + 2*c2 + ... + 5*c5 for the five columns of ``prefix``."""
    out = F.col(f"{prefix}1")
    for s in STARS[1:]:
        out = out + F.lit(s) * F.col(f"{prefix}{s}")
    return out


def histogram_map(prefix: str) -> Column:
    """map<int,bigint> from each star to its ``<prefix><star>`` column, zeros kept."""
    parts: list[Column] = []
    for s in STARS:
        parts += [F.lit(s), F.col(f"{prefix}{s}").cast("bigint")]
    return F.create_map(*parts)


def half_star_bin(value: Column | str) -> Column:
    """Displayed half-star value of a mean rating.

    [1, 1.25) shows 1.0, [v - 0.25, v + 0.25) shows v for v = 1.5 .. 4.5 and
    [4.75, 5.25] shows 5.0. Null and values outside [1, 5.25] get null.
    """
    col = F.col(value) if isinstance(value, str) else value
    raw = F.floor(col * 2 + 0.5) / 2
    return F.when((col >= 1) & (col <= 5.25), F.least(raw.cast("double"), F.lit(5.0)))


def half_star_values() -> list[float]:
    """The nine displayed values 1.0, 1.5, ..., 5.0."""
    return [1.0 + 0.5 * i for i in range(9)]


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and newlines included.

    ``trim`` alone removes only spaces.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def recency_order(columns: list[str] | None = None) -> list[Column]:
    """Order of a reviewer's or product's reviews, most recent first.

    unix_review_time descending, then reviewer_id, asin, summary and
    review_text ascending, nulls last. Rows tied on all of these are
    interchangeable; so that reruns pick the same row, the remaining review
    columns present in ``columns`` (name, rating, votes, date text) break
    such ties.
    """
    order = [
        F.col("unix_review_time").desc_nulls_last(),
        F.col("reviewer_id").asc_nulls_last(),
        F.col("asin").asc_nulls_last(),
        F.col("summary").asc_nulls_last(),
        F.col("review_text").asc_nulls_last(),
    ]
    for extra in ("reviewer_name", "overall", "helpful_yes", "helpful_total", "review_time"):
        if columns is not None and extra in columns:
            order.append(F.col(extra).asc_nulls_last())
    return order
