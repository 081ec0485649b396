"""Quality rules: how far a document's characters and words stray from what its language usually looks like.

Every language has two reference histograms, taken from all its documents: the kinds of characters, and its commonest
words. A document's own histograms are compared with them by Jensen-Shannon distance (0: the same, 1: nothing in common).
Lists of names, tables, code, shouting and stuffed keywords stray far. Texts too short to judge pass. Simple counts of
words, signs and repetition come first. Everything is built-in DataFrame work.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.storage import stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# Rules on counts: the fewest words, and the most words in repeated windows, in percent.
LEAST_WORDS = 20
WINDOW_WORDS = 8
MOST_REPEATED = 30

# Kinds of characters beside white space, each counted among those that the kinds before it leave.
KINDS = {"lower": r"\p{Ll}+", "mark": r"[.,;:!?'\"()\-]+", "upper": r"\p{Lu}+",
         "digit": r"\p{N}+", "letter": r"[\p{L}\p{M}]+"}
COMMON_WORDS = 30
# Words that the search for the commonest keeps count of; its error is below one in 2,000 words.
TRACKED_WORDS = 8192

# Texts with fewer characters or words aren't compared, nor are those of a language with fewer words in all.
LEAST_COMPARED_CHARACTERS = 200
LEAST_COMPARED_WORDS = 30
LEAST_REFERENCE_WORDS = 2000
# The greatest distance of both histograms together, as the length of a vector of the two.
MOST_DISTANCE = 0.24


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _pairs(halves: Column, step: int) -> Column:
    """A hash of every two ``halves`` that stand ``step`` apart."""
    joined = F.zip_with(halves, F.slice(halves, 1 + step, F.size(halves)), lambda a, b: F.xxhash64(a, b))
    return F.slice(joined, 1, F.size(halves) - step)


def _all_differ(values: Column) -> Column:
    return F.size(F.array_distinct(values)) == F.size(values)


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in windows of 8 words that stand there more than once, told by hash.

    Windows of 8 words are looked at only if any window of 4 stands there again.
    """

    def again(placed: Column) -> Column:
        """Starts of the windows whose hash another window has, in order; ``placed`` is in order of hashes."""
        same = F.transform(placed, lambda row, i: F.when(
            row["hash"].eqNullSafe(F.get(placed, i - 1)["hash"]) | row["hash"].eqNullSafe(F.get(placed, i + 1)["hash"]), row["start"]))
        return F.sort_array(F.filter(same, lambda start: start.isNotNull()))

    def covered(starts: Column) -> Column:
        nothing = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("last"))
        return F.aggregate(starts, nothing, lambda so_far, start: F.struct(
            (so_far["words"] + F.least(start - so_far["last"], F.lit(WINDOW_WORDS))).alias("words"), start.alias("last")),
            lambda so_far: so_far["words"])

    def counted(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return F.when(_all_differ(windows), 0).otherwise(covered(_let(placed, again)))

    fours = _let(F.transform(words, lambda word: F.xxhash64(word)), lambda ones: _let(
        _pairs(ones, 1), lambda twos: _pairs(twos, 2)))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(_let(fours, lambda found: F.when(
        _all_differ(found), 0).otherwise(_let(_pairs(found, 4), counted))))


def text_counts(texts: DataFrame) -> DataFrame:
    """``texts`` with counts of words, signs, repetition and kinds of characters in place of ``text``."""
    text, solid = F.col("text"), F.regexp_replace("text", f"[{SPACES}]+", "")
    trimmed = F.btrim("text", F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counts = {"n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
              "n_dup_lines": _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
              "word_chars": F.char_length(solid), "space": F.char_length(text) - F.char_length(solid)}
    rest = solid
    for kind, pattern in KINDS.items():
        left = F.regexp_replace(rest, pattern, "")
        counts[kind] = F.char_length(rest) - F.char_length(left)
        rest = left
    counts["other"] = F.char_length(rest)
    repetition = _let(words, lambda found: F.struct(F.size(found).alias("n"), repeated_words(found).alias("repeated")))
    counted = texts.select(*(c for c in texts.columns if c != "text"), repetition.alias("repetition"),
                           *(count.cast("long").alias(name) for name, count in counts.items()))
    return counted.withColumns({"n_words": F.col("repetition.n").cast("long"),
                                "n_repeat_words": F.col("repetition.repeated").cast("long")}).drop("repetition")


def _divergence(p: Column, q: Column) -> Column:
    """What one class adds to the Jensen-Shannon divergence (to base 2) of two distributions."""

    def half(x: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (p + q)) / 2).otherwise(0.0)

    return half(p) + half(q)


def _distance(divergence: Column) -> Column:
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _spread(classes: int, size: Column) -> Column:
    """The divergence that a sample of ``size`` has by chance alone from the distribution that it is drawn from."""
    return (classes - 1) / (8 * math.log(2) * size)


def character_distances(counted: DataFrame) -> DataFrame:
    """``counted`` (with ``language`` and a count for each kind) plus its ``character_distance`` from its language.

    A language's usual share of a kind is the median of its texts, which a minority of odd or huge texts doesn't move.
    """
    kinds = ["space", *KINDS, "other"]
    size = sum((F.col(kind) for kind in kinds), F.lit(0))
    long_enough = size >= LEAST_COMPARED_CHARACTERS
    # Stored, so that the planner knows how small it is and leaves the texts where they are.
    usual = stored(counted.where(long_enough).groupBy("language").agg(*(
        F.percentile_approx(F.col(kind) / size, 0.5, 1000).alias(f"usual_{kind}") for kind in kinds)), "usual_characters")
    usual_size = sum((F.col(f"usual_{kind}") for kind in kinds), F.lit(0.0))
    divergence = sum((_divergence(F.col(kind) / size, F.col(f"usual_{kind}") / usual_size) for kind in kinds), F.lit(0.0))
    distance = F.when(long_enough, _distance(divergence - _spread(len(kinds), size)))
    return counted.join(usual, "language", "left").withColumn("character_distance", distance).drop(
        *kinds, *(f"usual_{kind}" for kind in kinds))


def word_distances(texts: DataFrame) -> DataFrame:
    """``document_key, word_distance`` of ``texts`` (``document_key, language, text``) from the use of common words.

    Only texts with enough words, of a language with enough words, have a row.
    """
    words = texts.select("document_key", "language", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    words = words.where("word != ''")
    common = words.groupBy("language").agg(F.expr(f"approx_top_k(word, {COMMON_WORDS}, {TRACKED_WORDS})").alias("top"))
    common = stored(common.select("language", F.posexplode("top.item").alias("place", "word")), "common_words")
    # All other words make one class.
    place = F.coalesce("place", F.lit(COMMON_WORDS)).alias("place")
    used = stored(words.join(common, ["language", "word"], "left").groupBy("document_key", "language", place).agg(
        F.count("*").alias("times")), "word_use")

    usual = used.groupBy("language", "place").agg(F.sum("times").alias("usual"))
    totals = usual.groupBy("language").agg(F.sum("usual").alias("total")).where(F.col("total") >= LEAST_REFERENCE_WORDS)
    usual = stored(usual.join(totals, "language").select(
        "language", "place", (F.col("usual") / F.col("total")).alias("usual")), "usual_words")
    own = used.join(usual, ["language", "place"]).groupBy("document_key").agg(
        F.sum("times").alias("total"), F.collect_list(F.struct("times", "usual")).alias("classes"))
    # A class that the text lacks adds half its usual share.
    missing = F.aggregate("classes", F.lit(1.0), lambda left, c: left - c["usual"]) / 2
    divergence = F.aggregate("classes", missing, lambda so_far, c: so_far + _divergence(
        c["times"] / F.col("total"), c["usual"]))
    return own.where(F.col("total") >= LEAST_COMPARED_WORDS).select(
        "document_key", _distance(divergence - _spread(COMMON_WORDS + 1, F.col("total"))).alias("word_distance"))


def judged(docs: DataFrame) -> DataFrame:
    """The counts, distances and verdict of each row of ``docs`` (``doc_id, text, lang``), other columns ignored.

    ``base_failed`` marks texts with too few words or too much repetition. Others are ``kept`` unless their distances
    exceed MOST_DISTANCE; a distance is null where the text or all texts of its language are too short to compare. A null text
    counts as empty. Texts without a language are compared with each other. Repeated rows each have their row.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.coalesce("lang", F.lit("")).alias("language"),
                        F.xxhash64("doc_id", "text", "lang").alias("document_key"))
    counted = stored(text_counts(texts), "text_counts")
    out = character_distances(counted).join(word_distances(texts), "document_key", "left")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    distance = F.hypot(*(F.coalesce(name, F.lit(0.0)) for name in ("character_distance", "word_distance")))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                      failed.alias("base_failed"), (~failed & (distance <= MOST_DISTANCE)).alias("kept"), "character_distance", "word_distance")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances from the language's usual text, and verdict of every document."""
    return judged(spark.read.parquet(f"{folder}/documents.parquet"))
