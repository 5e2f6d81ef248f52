"""Quality rules by robust multivariate outliers, in DataFrame functions only.

Text statistics become a vector per document. Each language and source gets a
minimum-covariance-determinant estimate of centre and covariance, and documents whose Mahalanobis
distance from it is too large are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.session import ensure_checkpoint_dir

WHITE = " \t\n\x0b\x0c\r"
VECTOR = ["mean_word_chars", "symbol_rate", "dup_line_rate", "repeat_rate"]
#: Least standard deviation per statistic: smaller differences are never odd.
LEAST_SPREAD = [0.4, 0.07, 0.1, 0.1]
CORE_SHARE = 0.75
#: Makes the covariance of the core three quarters fit normal data in four dimensions.
CONSISTENCY = 1.48
CUTOFF = 50.0
STEPS = 4
LEAST_GROUP = 50
MAX_SENT_GROUPS = 100_000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the text.

    Window hashes carry their position in the low bits, so equal windows meet when sorted.
    """

    def count(w: Column) -> Column:
        room = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(w)))).cast("long")
        return let(room, lambda p: let(sorted_windows(w, p), lambda s: covered(s, p)))

    def sorted_windows(w: Column, p: Column) -> Column:
        return F.sort_array(
            F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]).bitwiseAND(-p).bitwiseOR(i.cast("long")))
        )

    def covered(s: Column, p: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return a.bitwiseXOR(b).bitwiseAND(-p) == 0

        twice = F.filter(s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1)))
        places = F.transform(twice, lambda x: x.bitwiseAND(p - 1))
        return F.size(F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(i, i + 1, i + 2)))))

    return F.when(F.size(words) < 4, 0).otherwise(let(words, count)).cast("long")


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of `text`."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    kept = [F.col(f"`{c}`") for c in keep if c.lower() not in names]
    statistics = F.struct(
        let(words_of(F.col("text")), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), repeated_words(w).alias("n_repeat_words"))).alias("w"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
    )
    # A one-element generate keeps the statistics from being computed again by what reads them.
    found = docs.select(*kept, F.explode(F.array(statistics)).alias("__s"))
    places = {"n_words": "w", "word_chars": "w", "n_repeat_words": "w", "n_symbols": None, "n_lines": "l", "n_dup_lines": "l"}
    return found.select(*kept, *[(F.col(f"__s.{places[n]}.{n}") if places[n] else F.col(f"__s.{n}")).alias(n) for n in names])


def statistic_vector() -> list[Column]:
    """Mean word length, square root of symbols per word, and shares of repeated lines and words."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return [F.col("word_chars") / words, F.sqrt(F.col("n_symbols") / words), F.col("n_dup_lines") / lines, F.col("n_repeat_words") / words]


def squared_distance(point: list[Column], centre: list[Column], factor: list[list[Column]]) -> Column:
    """Mahalanobis distance, squared, by forward substitution with the covariance's lower factor."""
    solved: list[Column] = []
    for i, x in enumerate(point):
        rest = x - centre[i]
        for j in range(i):
            rest = rest - factor[i][j] * solved[j]
        solved.append(rest / factor[i][i])
    return sum((s * s for s in solved[1:]), solved[0] * solved[0])


def core_estimate(rows: DataFrame) -> DataFrame:
    """Per group: the mean and the lower triangular factor of the covariance of its rows."""
    size = len(VECTOR)
    moments = [F.avg(v).alias(f"centre_{i}") for i, v in enumerate(VECTOR)]
    moments += [F.covar_pop(VECTOR[i], VECTOR[j]).alias(f"cov_{i}_{j}") for i in range(size) for j in range(i + 1)]
    estimate = rows.groupBy("group").agg(*moments)
    for j in range(size):
        for i in range(j, size):
            rest = CONSISTENCY * F.col(f"cov_{i}_{j}") + (F.lit(LEAST_SPREAD[i] ** 2) if i == j else F.lit(0.0))
            for k in range(j):
                rest = rest - F.col(f"factor_{i}_{k}") * F.col(f"factor_{j}_{k}")
            # The added least spread keeps the diagonal positive; the bound only absorbs rounding.
            value = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"factor_{j}_{j}")
            estimate = estimate.withColumn(f"factor_{i}_{j}", value)
    return estimate.select("group", *[f"centre_{i}" for i in range(size)], *[f"factor_{i}_{j}" for i in range(size) for j in range(i + 1)])


def join_groups(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Join one row per group to the rows. Up to a checked number, groups go to all tasks, so a group
    with a large share of the rows stays spread out."""
    return rows.join(F.broadcast(groups) if groups.count() <= MAX_SENT_GROUPS else groups, "group", how)


def with_distance(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    size = len(VECTOR)
    factor = [[F.col(f"factor_{i}_{j}") for j in range(i + 1)] for i in range(size)]
    distance = squared_distance([F.col(v) for v in VECTOR], [F.col(f"centre_{i}") for i in range(size)], factor)
    return join_groups(rows, estimate, "left").withColumn("distance", distance).drop(*[c for c in estimate.columns if c != "group"])


def robust_estimate(rows: DataFrame, steps: int = STEPS) -> DataFrame:
    """Minimum-covariance-determinant centre and covariance factor per group.

    Starts from medians and quartile ranges. Each step estimates from the three quarters of the
    rows nearest to the last estimate, which never raises the covariance's determinant.
    """
    quartiles = rows.groupBy("group").agg(*[F.percentile_approx(v, [0.25, 0.5, 0.75], 1000).alias(v) for v in VECTOR])
    size = len(VECTOR)
    estimate = quartiles.select(
        "group",
        *[F.col(v)[1].alias(f"centre_{i}") for i, v in enumerate(VECTOR)],
        *[
            (F.greatest((F.col(VECTOR[i])[2] - F.col(VECTOR[i])[0]) / 1.349, F.lit(LEAST_SPREAD[i])) if i == j else F.lit(0.0)).alias(f"factor_{i}_{j}")
            for i in range(size)
            for j in range(i + 1)
        ],
    ).checkpoint()
    for _ in range(steps):
        placed = with_distance(rows, estimate)
        limit = placed.groupBy("group").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit")).checkpoint()
        estimate = core_estimate(join_groups(placed, limit).where("distance <= limit")).checkpoint()
    return estimate


def quality_verdicts(docs: DataFrame, id_column: str = "doc_id", cutoff: float = CUTOFF) -> DataFrame:
    """One row per document: id, text statistics, base_failed, distance and kept.

    Reads `text`, `lang` and `source`. A document fails the base rules with fewer than 50 words or
    when over half of its words repeat; null and empty texts have no words and fail. The others
    are judged against their language and source (null is a value of its own); sources with few
    documents are judged together per language. Repeated rows each get the same verdict.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    keyed = docs.select(F.col(id_column), "text", F.to_json(F.struct("lang", "source")).alias("__own"), F.to_json(F.struct("lang")).alias("__lang"))
    counted = text_statistics(keyed, [id_column, "__own", "__lang"]).withColumn("base_failed", base_failed).withColumns(dict(zip(VECTOR, statistic_vector()))).checkpoint()
    sizes = counted.where("not base_failed").groupBy("__own").agg(F.count("*").alias("__size"))
    own = F.when(F.col("__size") >= LEAST_GROUP, F.col("__own")).otherwise(F.col("__lang"))
    rows = counted.join(sizes, "__own", "left").withColumn("group", own).drop("__own", "__lang", "__size")
    judged = with_distance(rows, robust_estimate(rows.where("not base_failed")))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)
    return judged.select(id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", kept.alias("kept"), *VECTOR)
