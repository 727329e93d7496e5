"""Rules that tell prose from junk, built from DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import stored

#: Frequent short words of the supported languages.
COMMON_WORDS = ("the", "of", "and", "to", "in", "is", "that", "for", "was", "with",
                "le", "la", "les", "des", "et", "que", "un", "une", "du", "pour",
                "der", "die", "und", "das", "den", "von", "zu", "mit", "sich", "ist",
                "el", "los", "las", "y", "en", "de", "una", "por", "con", "del")
_ANY_CASE = {form for word in COMMON_WORDS for form in (word, word.capitalize(), word.upper())}
#: Documents with fewer words are rejected, and have too few words to compare.
LEAST_WORDS = 50
#: Distance from the median, in steps from the first decile to it, that is still ordinary.
STEPS = 5.0
#: Distances of character classes and frequent words that are ordinary in any language.
ORDINARY = (0.17, 0.33)
_SPACE = "[\\x09-\\x0D ]+"
_CLASSES = {"upper": "\\p{Lu}", "digit": "0-9", "symbol": "#*$%&|<>", "mark": ".,;:!?'\"()\\-"}


def _only(characters: str) -> Column:
    return F.length(F.regexp_replace("text", f"[^{characters}]+", ""))


def _share(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda c: c / F.when(total > 0, total).otherwise(1))


def text_features(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules use.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the
    histograms ``classes`` and ``common`` as shares.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    rows = docs.withColumn("_in", F.struct(*docs.columns)).select("_in", text.alias("text"), bare.alias("bare"))
    rows = rows.select(
        "_in", "text", F.when(F.col("bare") == "", F.array().cast("array<string>"))
        .otherwise(F.split("bare", _SPACE)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x09-\\x0D ]")).alias("lines"))
    rows = rows.select(
        "_in", "text", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(F.filter("words", lambda w: w.isin(*_ANY_CASE)), lambda w: F.lower(w)).alias("frequent"),
        F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))).alias("windows"))
    rows = rows.withColumn("windows", F.slice("windows", 1, F.greatest(F.col("n_words") - 2, F.lit(0)).cast("int")))
    rows = rows.select(
        "_in", "n_words", "word_chars", "n_dup_lines", _repeated_words().alias("n_repeat_words"),
        *(_only(c).cast("long").alias(f"n_{name}s") for name, c in _CLASSES.items()),
        F.transform(F.array(*map(F.lit, COMMON_WORDS)),
                    lambda w: F.size("frequent") - F.size(F.array_remove("frequent", w))).alias("frequent"))
    counted = [F.col(f"n_{name}s") for name in _CLASSES]
    other = F.greatest(F.col("word_chars") - sum(counted[1:], counted[0]), F.lit(0))
    seen = F.aggregate("frequent", F.lit(0), lambda a, b: a + b)
    row = F.struct(
        *(F.col("_in")[c].alias(c) for c in docs.columns), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        _share(F.array(*counted, other), F.col("word_chars")).alias("classes"),
        _share(F.concat("frequent", F.array(F.col("n_words").cast("int") - seen)), F.col("n_words")).alias("common"))
    # A later filter does not pass a generator; below it, every count would be worked out again for the filter.
    return rows.select(F.inline(F.array(row)))


def _repeated_words() -> Column:
    """Words within three-word windows that occur twice or more.

    Windows are sorted by hash with their places, so equal ones are neighbours.
    """
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    beside = F.transform(F.array(placed), lambda s: F.transform(s, lambda x, i: F.struct(
        x.alias("x"), F.get(s, i - 1).alias("y"))))[0]
    equal = F.filter(beside, lambda p: p["x"]["h"] == p["y"]["h"])
    covered = F.flatten(F.transform(equal, lambda p: F.array(
        *(p[end]["i"] + step for end in ("x", "y") for step in range(3)))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    return F.when(repeats, F.size(F.array_distinct(covered))).otherwise(0).cast("long")


def divergence(a: str, b: str) -> Column:
    """Jensen-Shannon distance of two histograms of shares, between 0 and 1."""
    def half(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    parts = F.zip_with(a, b, lambda p, q: half(p, q) + half(q, p))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _length_class() -> Column:
    """Short texts scatter more, so each doubling of the length has its own limits."""
    return F.least(F.floor(F.log2(F.greatest("n_words", F.lit(1)))), F.lit(11)).cast("int")


def _with_distances(features: DataFrame, references: DataFrame) -> DataFrame:
    return (features.withColumn("_lang", F.coalesce("lang", F.lit(""))).join(references, "_lang", "left")
            .withColumn("class_distance", divergence("classes", "usual_classes"))
            .withColumn("word_distance", divergence("common", "usual_common"))
            .withColumn("_length", _length_class()))


def language_references(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Median histograms per language, and distance limits per language and length.

    Only documents that pass the plain rules count.  Both are stored first: they
    have a few rows per language, so Spark then broadcasts them instead of
    shuffling documents by language.
    """
    plain = features.where(~base_failed()).withColumn("_lang", F.coalesce("lang", F.lit("")))
    middle = lambda name, n: F.array(*(F.percentile_approx(F.col(name)[i], 0.5, 1000) for i in range(n))).alias(name)
    medians = plain.groupBy("_lang").agg(middle("classes", len(_CLASSES) + 1), middle("common", len(COMMON_WORDS) + 1))
    references = stored(medians.select("_lang", *(
        _share(F.col(c), F.aggregate(c, F.lit(0.0), lambda a, b: a + b)).alias(f"usual_{c}") for c in ("classes", "common"))), "references")
    marks = F.array(F.lit(0.1), F.lit(0.5))
    limit = lambda c: (F.percentile_approx(c, marks)[1] * (1 + STEPS) - F.percentile_approx(c, marks)[0] * STEPS)
    limits = (_with_distances(plain.drop("_lang"), references).groupBy("_lang", "_length")
              .agg(limit("class_distance").alias("class_limit"), limit("word_distance").alias("word_limit")))
    return references, stored(limits, "limits")


def judge(features: DataFrame, references: DataFrame, limits: DataFrame) -> DataFrame:
    """``features`` with base_failed, both distances and the verdict ``kept``."""
    usual = ((F.col("class_distance") <= F.greatest("class_limit", F.lit(ORDINARY[0])))
             & (F.col("word_distance") <= F.greatest("word_limit", F.lit(ORDINARY[1]))))
    return (_with_distances(features, references).join(limits, ["_lang", "_length"], "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True)))
            .drop("_lang", "_length", "usual_classes", "usual_common", "class_limit", "word_limit"))


def _measured(docs: DataFrame) -> DataFrame:
    return stored(text_features(docs.select("doc_id", "text", "lang")).drop("text"), "quality")


def quality_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text, lang).

    A document fails with under 50 words, or when over half of its words lie
    in repeated three-word windows.  Others are compared with their language:
    the Jensen-Shannon distances of their character classes and of their
    frequent words must not stand out among texts of like length.  Null texts
    count as empty and fail; documents without a language are compared with
    each other; repeated rows are judged one by one.
    """
    features = _measured(docs)
    return judge(features, *language_references(features))


def without_junk(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_report` keeps, all columns unchanged."""
    learned = language_references(_measured(docs))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text", "lang")
    return judge(text_features(rows), *learned).where("kept").select("_row.*")
