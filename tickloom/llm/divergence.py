"""Quality filtering by divergence from per-language character and word distributions."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    desc,
    explode,
    greatest,
    lit,
    log2,
    median,
    row_number,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tickloom.llm import text_counts
from tickloom.llm.frames import WORD, bind_once, stored, text_or_empty, total

UNDETERMINED_LANG = "und"


@dataclass(frozen=True)
class LanguageProfile:
    """A language's reference distributions. The last ``word_shares`` entry covers all other words."""

    lang: str
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document. Each distance check requires its minimum text length."""

    min_words: int = 10
    max_repeated_percent: int = 20
    max_char_distance: float = 0.2
    min_chars_for_distance: int = 250
    max_word_distance: float = 0.25
    min_words_for_distance: int = 40


def fit_profiles(
    docs: DataFrame, common_words: int = 16, max_languages: int = 64
) -> list[LanguageProfile]:
    """Fit character-class and common-word distributions for each ``lang``, over all documents.

    For robustness to low-quality text, each class uses its median share across documents, and
    common words must consist of letters only. A null ``lang`` is treated as "und". Only the
    ``max_languages`` languages with the most text are profiled; those without words are skipped.
    """
    text = text_or_empty()
    texts = docs.select(
        coalesce("lang", lit(UNDETERMINED_LANG)).alias("lang"), text.alias("text")
    )
    counts_df = _with_counts(texts.filter(col("text").rlike(WORD)))
    # Round to bound the number of distinct values that the exact median keeps in memory.
    doc_shares = [
        F.round(col("classes")[i] / col("length"), 3)
        for i in range(text_counts.N_CHAR_CLASSES)
    ]
    languages = (
        counts_df.groupBy("lang")
        .agg(
            F.sum("length").alias("length"),
            array(*map(median, doc_shares)).alias("medians"),
        )
        .orderBy(desc("length"), "lang")
        .limit(max_languages)
        .collect()
    )
    frequencies = stored(
        texts.filter(col("lang").isin([language.lang for language in languages]))
        .select("lang", explode(text_counts.words(text)).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    n_words_by_lang = dict(frequencies.groupBy("lang").agg(F.sum("count")).collect())
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    top_words = (
        frequencies.filter(col("word").rlike(r"^[\p{L}\p{M}]+\z"))
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") <= common_words)
        .collect()
    )

    profiles = []
    for lang, _, medians in languages:
        n_words = n_words_by_lang[lang]
        counts = dict(
            sorted((row.word, row["count"]) for row in top_words if row.lang == lang)
        )
        word_shares = [
            n / n_words for n in (*counts.values(), n_words - sum(counts.values()))
        ]
        class_shares = [share / (sum(medians) or 1) for share in medians]
        profiles.append(LanguageProfile(lang, class_shares, list(counts), word_shares))
    return profiles


def judge(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and a keep/drop decision per row, in one pass without a shuffle.

    Returns ``doc_id``, the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``, then ``base_failed`` (too few or too repetitive words), ``kept``, and the
    ``nearest_lang`` with its Jensen-Shannon ``char_distance`` and ``word_distance``, from 0 to 1.
    A document is kept if it passes the base rules and neither distance exceeds its threshold. Its
    declared language is ignored; ties for the nearest language are broken by the lower
    ``char_distance``, then by name.

    A null text is treated as empty and fails. Distances are null if the text has no words or there
    are no profiles; only the base rules apply then. Duplicate rows are evaluated independently.
    """
    text, words = col("text"), col("words")
    metrics_df = _with_counts(
        docs.select("doc_id", text_or_empty().alias("text"))
    ).select(
        "doc_id",
        size(words).cast("long").alias("n_words"),
        "word_chars",
        text_counts.count_matching_characters(
            text_counts.SYMBOLS, col("unusual")
        ).alias("n_symbols"),
        text_counts.duplicate_lines(text).alias("n_dup_lines"),
        text_counts.repeated_words(words).alias("n_repeat_words"),
        "length",
        _find_nearest_profile(col("classes"), words, profiles).alias("nearest"),
    )

    n_words = col("n_words")
    length = col("length")
    nearest = col("nearest")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeated_percent * n_words
    )
    char_distance_failed = (
        length >= thresholds.min_chars_for_distance
    ) & _exceeds_limit(
        nearest["char_distance"],
        thresholds.max_char_distance,
        lit(text_counts.N_CHAR_CLASSES - 1),
        length,
    )
    word_distance_failed = (
        n_words >= thresholds.min_words_for_distance
    ) & _exceeds_limit(
        nearest["word_distance"],
        thresholds.max_word_distance,
        nearest["n_common"],
        n_words,
    )
    result_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed
        & ~coalesce(char_distance_failed | word_distance_failed, lit(False)),
        "nearest_lang": nearest["lang"],
        "char_distance": nearest["char_distance"],
        "word_distance": nearest["word_distance"],
    }
    return metrics_df.withColumns(result_cols).drop("length", "nearest")


def jensen_shannon_distance(counts: Column, reference_probs: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between a non-empty histogram and a distribution."""

    def bin_divergence(p: Column, q: Column) -> Column:
        p_term, q_term = (
            when(x > 0, x * log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q)
        )
        return (p_term + q_term) / 2

    observed_probs = bind_once(
        total(counts),
        lambda total_count: transform(counts, lambda count: count / total_count),
    )
    return sqrt(
        greatest(
            total(zip_with(observed_probs, reference_probs, bin_divergence), "double"),
            lit(0.0),
        )
    )


def _with_counts(texts: DataFrame) -> DataFrame:
    text = col("text")
    derived_cols = {
        "length": F.length(text).cast("long"),
        "words": text_counts.words(text),
        "word_chars": text_counts.count_word_characters(text),
        "unusual": text_counts.strip_common_characters(text),
    }
    class_counts = text_counts.count_character_classes(
        col("length"), col("word_chars"), col("unusual")
    )
    return texts.withColumns(derived_cols).withColumn("classes", class_counts)


def _find_nearest_profile(
    class_counts: Column, words: Column, profiles: Sequence[LanguageProfile]
) -> Column:
    """Return the language with the lowest sum of character and word distances, and both distances."""
    profile_array = array(
        *(
            struct(lit(p.lang), lit(p.class_shares), lit(p.words), lit(p.word_shares))
            for p in profiles
        )
    ).cast(
        "array<struct<lang:string, classes:array<double>,"
        " words:array<string>, shares:array<double>>>"
    )
    vocabulary = sorted({word for profile in profiles for word in profile.words})

    def score_profile(known_words: Column, profile: Column) -> Column:
        counts = transform(
            profile["words"],
            lambda word: size(known_words) - size(array_remove(known_words, word)),
        )
        histogram = bind_once(
            counts, lambda bins: concat(bins, array(size(words) - total(bins)))
        )
        distances = array(
            jensen_shannon_distance(class_counts, profile["classes"]),
            bind_once(
                histogram, lambda bins: jensen_shannon_distance(bins, profile["shares"])
            ),
        )
        return bind_once(
            distances,
            lambda pair: struct(
                (pair[0] + pair[1]).alias("sum"),
                pair[0].alias("char_distance"),
                pair[1].alias("word_distance"),
                profile["lang"].alias("lang"),
                size(profile["words"]).alias("n_common"),
            ),
        )

    nearest = bind_once(
        F.filter(words, lambda word: word.isin(vocabulary)),
        lambda known_words: array_min(
            transform(
                profile_array, lambda profile: score_profile(known_words, profile)
            )
        ),
    )
    return when(size(words) > 0, nearest)


def _exceeds_limit(
    distance: Column, limit: float, degrees_of_freedom: Column, sample_size: Column
) -> Column:
    """Return whether ``distance`` exceeds ``limit`` after allowing for sampling noise.

    Noise alone gives a divergence of about degrees_of_freedom / (8 * sample_size * ln 2); twice
    that is allowed.
    """
    return distance * distance > limit**2 + try_divide(
        degrees_of_freedom, 4 * log(2) * sample_size
    )
