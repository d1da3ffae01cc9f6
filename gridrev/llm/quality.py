"""Quality rules for documents: length, repetition, and divergence from their language.

A document is compared with how its language usually looks: the shares of
character classes, and the shares of the language's most common short words.
Both references are counted over all documents of the language.  The distance is the
Jensen-Shannon distance (0 the same, 1 nothing in common).  Short texts are
too noisy to compare, so each comparison has a minimum length.  Only built-in Spark
functions are used, and no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridrev.llm.saved import saved

WHITESPACE = r"[ \x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# Character classes that are counted; white space comes from the words, the rest are letters in lower case.
CLASSES = {"upper": r"[^\p{Lu}]+", "digits": r"[^\p{Nd}]+", "marks": r"[^\p{P}\p{S}]+"}

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# A common word is at most this long, which bounds the words counted over the corpus.
COMMON_LENGTH = 4
COMMON_WORDS = 12
# With fewer words a language's shares are too noisy to compare with.
MIN_REFERENCE_WORDS = 2_000

MIN_CHARS_TO_COMPARE = 200
MIN_WORDS_TO_COMPARE = 100
MAX_CLASS_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.27


def with_words(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, text``, the text's words and their length together.

    ``kept_columns`` holds the document's own columns for those who want them back.
    """
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit("")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("kept_columns"), "doc_id", F.coalesce(lang, F.lit("")).alias("lang"), text.alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", WHITESPACE), ""))
    return rows.withColumn("word_chars", F.char_length(F.array_join("words", "")).cast("bigint"))


def class_counts() -> list[Column]:
    """Characters of a text by class: upper case, digits, marks, white space, others."""
    counted = [F.char_length(F.regexp_replace("text", other, "")) for other in CLASSES.values()]
    return [*counted, F.char_length("text") - F.col("word_chars"), F.col("word_chars") - sum(counted[1:], counted[0])]


def repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in windows of eight that occur twice or more in the text.

    Windows are hashed to 64 bits.  Where some hash repeats, equal neighbours in
    hash order give the positions of repeated windows; in text order each
    covers the words up to the next one, at most a window's length.
    """
    starts = F.sequence(F.lit(1), F.size("words") - (WINDOW - 1))
    windows = F.when(F.size("words") > WINDOW, F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    rows = rows.withColumn("windows", windows)
    ranked = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("ranked", F.when(F.size("windows") > F.size(F.array_distinct("windows")), ranked))
    repeated = F.transform(
        "ranked",
        lambda x, i: F.when((x["h"] == F.get("ranked", i - 1)["h"]) | (x["h"] == F.get("ranked", i + 1)["h"]), x["i"]),
    )
    rows = rows.withColumn("repeated", F.sort_array(F.array_compact(repeated)))
    until_next = F.transform(
        "repeated", lambda at, i: F.least(F.coalesce(F.get("repeated", i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))
    )
    covered = F.aggregate(until_next, F.lit(0), lambda total, n: total + n)
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop(
        "windows", "ranked", "repeated"
    )


def shares(counts: Column) -> Column:
    """A histogram of counts as shares; NULL when it is empty."""
    total = F.aggregate(counts, F.lit(0.0), lambda t, n: t + n)
    return F.when(total > 0, F.transform(counts, lambda n: n / total))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, from 0 to 1."""

    def term(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: (term(x, y) + term(y, x)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda t, x: t + x), F.lit(0.0)))


def language_references(docs: DataFrame) -> DataFrame:
    """How each language looks, counted over all its documents.

    Returns ``of, class_shares, common, common_shares``: the language, its
    character classes, its most common short words, and their shares among its
    words with the share of all other words last.  Languages with fewer than
    ``MIN_REFERENCE_WORDS`` words have no row; documents without a language
    count as one of their own.
    """
    rows = with_words(docs)
    looks = (
        rows.select("lang", F.size("words").alias("n"), *[c.alias(f"c{i}") for i, c in enumerate(class_counts())])
        .groupBy("lang")
        .agg(
            F.sum("n").alias("n_words"),
            shares(F.array(*[F.sum(f"c{i}").cast("double") for i in range(len(CLASSES) + 2)])).alias("class_shares"),
        )
        .where(F.col("n_words") >= MIN_REFERENCE_WORDS)
    )
    short = F.filter("words", lambda w: F.char_length(w) <= COMMON_LENGTH)
    counted = rows.select("lang", F.explode(short).alias("word")).groupBy("lang", "word").agg(F.count("word").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    common = (
        counted.where(F.col("word").rlike(r"^\p{L}+$"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= COMMON_WORDS)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("top"))
    )
    counts = F.transform("top.n", lambda n: n.cast("double"))
    others = F.col("n_words") - F.aggregate(counts, F.lit(0.0), lambda t, n: t + n)
    return looks.join(common, "lang", "left").select(
        F.col("lang").alias("of"),
        "class_shares",
        F.col("top.word").alias("common"),
        shares(F.concat(counts, F.array(others))).alias("common_shares"),
    )


def measures(docs: DataFrame) -> DataFrame:
    """Counts and distances of every document; see ``judge``."""
    # Read back from a table, whose size is known: Spark then sends the references to the texts.
    references = saved(language_references(docs), "language_references")
    rows = with_words(docs)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    rows = repeated_words(rows.withColumn("lines", lines))
    like = references.select("of", F.struct("class_shares", "common", "common_shares").alias("like"))
    rows = rows.join(like, F.col("lang") == F.col("of"), "left").withColumn("n_words", F.size("words").cast("bigint"))
    hits = F.transform("like.common", lambda c: (F.size("words") - F.size(F.array_remove("words", c))).cast("double"))
    rows = rows.withColumn("hits", hits)
    others = F.col("n_words") - F.aggregate("hits", F.lit(0.0), lambda t, n: t + n)
    # Columns of their own, since ``shares`` reads a histogram several times.
    rows = rows.withColumns(
        {"by_class": F.array(*[c.cast("double") for c in class_counts()]), "by_word": F.concat("hits", F.array(others))}
    )
    figures = F.struct(
        "n_words",
        "word_chars",
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        F.when(
            (F.char_length("text") >= MIN_CHARS_TO_COMPARE) & F.col("like.class_shares").isNotNull(),
            distance(shares(F.col("by_class")), F.col("like.class_shares")),
        ).alias("class_distance"),
        F.when(
            (F.col("n_words") >= MIN_WORDS_TO_COMPARE) & F.col("like.common_shares").isNotNull(),
            distance(shares(F.col("by_word")), F.col("like.common_shares")),
        ).alias("word_distance"),
    )
    # Through a generator, since a filter on a figure would otherwise move below and repeat its whole computation.
    return rows.select("kept_columns", "doc_id", F.inline(F.array(figures)))


def judge(docs: DataFrame) -> DataFrame:
    """Whether each document is kept, and the figures that decide it.

    Returns ``kept_columns`` (a struct of the document's own columns), ``doc_id,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, class_distance, word_distance``, one row per input row.  A document fails outright with fewer than ``MIN_WORDS``
    words (so NULL and empty texts do) or when over ``MAX_REPEATED_PERCENT`` of
    its words repeat in windows of eight; else it goes if it lies too far from
    its language.  A distance is NULL, and rejects nothing, for texts too short
    to compare and for languages with too few words to know how they look.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    near = (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE
    )
    judged = measures(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & near)
    return judged.select(
        "kept_columns",
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )
