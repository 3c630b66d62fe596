"""The BM25-style scoring formulas as column expressions.

With ``N`` corpus rows, ``m`` query tokens (repeats counted), ``qtf(t)`` the repeats of term
``t`` in the query, ``df(t)`` the rows holding ``t``, ``len`` a row's token count and ``avg``
the mean count::

    sat(t, d) = tf * (k1 + 1) / (tf + k1 * (1 - b + b * len / avg))      0 when tf = 0

    additive:  idf(t) = ln((N*m + 1) / (qtf*df + 1)) if df > 0 else 0
               score(d) = sum_t qtf * (idf(t) + sat(t, d))
    okapi:     idf(t) = ln((N + 1) / (df + 1))
               score(d) = sum_t qtf * idf(t) * sat(t, d)

``additive`` is the historical form of this engine and the default: the IDF is added to the
saturated term frequency, so it is one constant per query and does not reorder documents.
``okapi`` is the product form of Robertson and Zaragoza (2009) with the same smoothed IDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_K1 = 1.5
DEFAULT_B = 0.75
SCORE_DIGITS = 6
SCORING_MODES = ("additive", "okapi")


def _c(x: Column | str | float | int) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def term_count(words: Column | str, term: Column | str) -> Column:
    """How many elements of ``words`` equal ``term`` exactly (0 when none)."""
    w = _c(words)
    t = F.lit(term) if isinstance(term, str) else term
    return (F.size(w) - F.size(F.array_remove(w, t))).cast("int")


def saturation(tf, doc_len, avg_len, k1=DEFAULT_K1, b=DEFAULT_B) -> Column:
    """Length-normalised, saturated term frequency; 0.0 whenever ``tf`` is 0.

    The guard on ``tf > 0`` also keeps an all-empty corpus (``avg = 0``) from dividing by zero.
    """
    tf, doc_len, avg_len, k1, b = (_c(x) for x in (tf, doc_len, avg_len, k1, b))
    tfd = tf.cast("double")
    norm = k1 * ((F.lit(1.0) - b) + b * (doc_len.cast("double") / avg_len))
    return F.when(tf > 0, tfd * (k1 + F.lit(1.0)) / (tfd + norm)).otherwise(F.lit(0.0))


def idf_additive(n_rows, m, qtf, df) -> Column:
    """ln((N*m + 1) / (qtf*df + 1)) for a term present in the corpus, else 0.0."""
    n_rows, m, qtf, df = (_c(x) for x in (n_rows, m, qtf, df))
    value = F.ln(
        (n_rows.cast("double") * m.cast("double") + 1.0) / (qtf.cast("double") * df.cast("double") + 1.0)
    )
    return F.when(df > 0, value).otherwise(F.lit(0.0))


def idf_okapi(n_rows, df) -> Column:
    """ln((N + 1) / (df + 1))."""
    n_rows, df = _c(n_rows), _c(df)
    return F.ln((n_rows.cast("double") + 1.0) / (df.cast("double") + 1.0))


def round_score(c: Column) -> Column:
    """Scores are compared after rounding to six places, so summation order cannot reorder ties."""
    return F.round(c, SCORE_DIGITS)
