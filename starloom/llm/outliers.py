"""Quality rules: fixed limits first, then robust multivariate outliers per language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import BLANKS, WORD, stored, text_or_empty

# The transformed statistics that are compared within a language and source.
FEATURES = {
    "word_length": "log1p(word_chars / greatest(n_words, 1))",
    "symbols": "sqrt(n_symbols / (word_chars + 1))",
    "repeated_lines": "3 * n_dup_lines / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}
# Added to every variance: differences below its root are noise. It keeps the covariance of
# small or constant groups regular.
NOISE = 0.002
# Share of each group that the estimates rest on, and steps to concentrate them. At one half,
# outliers do not shape the estimates while they are the minority of a group.
CORE = 0.5
STEPS = 3
# Squared distance beyond which a document is an outlier: one in 200,000 of a normal distribution.
CUTOFF = 30.0


def text_counts(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of every text of ``docs`` (doc_id, text, lang, source).

    word_chars counts the characters in words, n_symbols those of ``#*$%&|<>``,
    n_dup_lines the lines with a word that equal an earlier line, n_repeat_words
    the words that lie in a 3-word window found twice or more in the text.
    """
    text = text_or_empty()
    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counted = docs.select(
        "doc_id",
        "lang",
        "source",
        words.alias("words"),
        lines.alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
    ).select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # Each window's hash with its place, in order of hashes: repeated windows become neighbours.
        F.sort_array(
            F.transform(
                F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
                lambda word, i: F.struct(
                    F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)).alias("window"), i.alias("at")
                ),
            )
        ).alias("windows"),
    )

    def window_at(i: Column) -> Column:
        return F.get("windows", i)["window"]

    repeated = F.filter(
        "windows",
        lambda w, i: F.coalesce(
            (w["window"] == window_at(i - 1)) | (w["window"] == window_at(i + 1)),
            w["window"] == window_at(i - 1),
            w["window"] == window_at(i + 1),
            F.lit(False),
        ),
    )
    placed = counted.withColumn("places", F.sort_array(F.transform(repeated, lambda w: w["at"])))
    covered = F.transform("places", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - at, F.lit(3))))
    return placed.select(
        "doc_id",
        "lang",
        "source",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"),
    )


def with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join what is known of each language and source to its rows."""
    renamed = groups.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return rows.join(renamed, same, "left").drop("_lang", "_source")


def distances(rows: DataFrame, fitted: DataFrame) -> DataFrame:
    """Add to ``rows`` the squared Mahalanobis distance from their group's centre.

    ``fitted`` holds each group's means (m_0, ...) and the lower triangle of its
    covariance's Cholesky factor (c_00, c_10, ...); forward substitution does the rest.
    """
    solved = []
    for i, x in enumerate(FEATURES):
        known = "".join(f" - c_{i}{j} * y_{j}" for j in range(i))
        solved.append(f"({x} - m_{i}{known}) / c_{i}{i} AS y_{i}")
    total = " + ".join(f"y_{i} * y_{i}" for i in range(len(FEATURES)))
    return with_group(rows, fitted).selectExpr("*", *solved, f"{total} AS distance").select(*rows.columns, "distance")


def estimate(rows: DataFrame) -> DataFrame:
    """Means and the covariance's Cholesky factor of each group's rows.

    The moments combine inside each task, so a group of any size is one row a task.
    """
    names = list(FEATURES)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    moments = [F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)]
    moments += [F.covar_pop(names[i], names[j]).alias(f"s_{i}{j}") for i, j in pairs]
    factor = []
    for i, j in pairs:
        rest = f"s_{i}{j}" + (f" + {NOISE}" if i == j else "") + "".join(f" - c_{i}{k} * c_{j}{k}" for k in range(j))
        factor.append(f"sqrt({rest}) AS c_{i}{i}" if i == j else f"({rest}) / c_{j}{j} AS c_{i}{j}")
    means = [f"m_{i}" for i in range(len(names))]
    return rows.groupBy("lang", "source").agg(*moments).selectExpr("lang", "source", *means, *factor)


def robust_fit(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates of each language and source.

    Starting from all rows of a group, each step estimates again from the
    ``CORE`` share nearest to the current centre, which never raises the
    covariance's determinant.
    """
    fitted = stored(estimate(rows), "fit")
    for _ in range(STEPS):
        near = distances(rows, fitted)
        limits = near.groupBy("lang", "source").agg(F.percentile_approx("distance", F.lit(CORE), 1000).alias("limit"))
        fitted = stored(estimate(with_group(near, limits).filter("distance <= limit")), "fit")
    return fitted


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (doc_id, text, lang, source).

    A text fails the fixed limits with under 50 words, or with over half of its
    words in repeated 3-word windows. Of the others, each is compared with those
    of its language and source; far outliers are rejected.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and distance. A null text has no words
    and fails. Null languages and sources form groups of their own; a group of
    one stays. Repeated rows get equal verdicts. An empty table gives an empty result.
    """
    rows = stored(
        text_counts(docs).selectExpr(
            "*",
            "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
            *[f"{value} AS {name}" for name, value in FEATURES.items()],
        ),
        "features",
    )
    judged = distances(rows, robust_fit(rows.filter("NOT base_failed")))
    return judged.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        f"NOT base_failed AND coalesce(distance <= {CUTOFF}, true) AS kept",
        "distance",
    )
