"""Quality rules whose thresholds adapt to each language and source.

What is normal differs: German words are long, and a source of code is full of symbols. So the texts
are measured once, every signal is sketched per language and source, and a document is rejected
when a signal lies far outside the middle half of its own group. All of it is built-in SQL.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm import sketches
from cartcast.llm.corpus import WORD, drop_null_ids, let, text_or_empty, words
from cartcast.llm.steps import stored

SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualitySignal:
    """The ratio of two counts, suspicious when high and, if ``two_sided``, when low.

    ``least_spread`` stands in for a smaller interquartile range. Most prose has no symbols at all,
    and a range of zero would reject a text for its first one.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """The signal of a measured document; null if there is nothing to divide by."""
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", least_spread=0.5, two_sided=True
    ),
    QualitySignal("symbols", "n_symbols", "n_words", least_spread=0.04),
    QualitySignal("capitals", "n_capitals", "word_chars", least_spread=0.08),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.18),
    QualitySignal("stutter", "n_stutters", "n_words", least_spread=0.08),
)


@dataclass(frozen=True)
class QualityRules:
    """How documents are judged.

    Texts under ``min_words`` words, or with over ``max_repeat_percent`` of them in repeated
    windows, fail outright and don't shape the thresholds. A threshold lies ``fence`` interquartile
    ranges beyond the quartile. A group under ``min_group_size`` documents borrows the merged sketch
    of its language, and a language that small the one of the corpus.
    """

    signals: tuple[QualitySignal, ...] = SIGNALS
    min_words: int = 20
    max_repeat_percent: int = 30
    fence: float = 3.0
    min_group_size: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per row: id, group, the counts, ``base_failed``, the ``outliers`` among signals and ``kept``.

    Null and empty texts count 0 throughout and fail outright. A signal exactly on its threshold
    passes. Repeated rows each count in the sketches and each get the same verdict.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    measured = stored(
        measure(docs).withColumn("base_failed", base_failed), "quality_counts"
    )
    limits = stored(
        compute_thresholds(measured.filter(~F.col("base_failed")), rules),
        "quality_limits",
    )

    def if_outside(signal: QualitySignal) -> Column:
        limit = F.col("limits")[signal.name]
        return F.when(
            (signal.value() < limit.low) | (signal.value() > limit.high), signal.name
        )

    # As a struct, a group with null fields still matches itself.
    group = F.struct("lang", "source").alias("group")
    return (
        measured.select("*", group)
        .join(limits.select(group, "limits"), "group", "left")
        .withColumn(
            "outliers", F.array_compact(F.array(*map(if_outside, rules.signals)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
        .drop("group", "limits")
    )


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that the rules keep, unchanged. An id goes if any of its rows is rejected."""
    rejected = evaluate_quality(docs, rules).filter(~F.col("kept")).select("doc_id")
    return drop_null_ids(docs).join(stored(rejected, "rejected"), "doc_id", "left_anti")


def compute_thresholds(measured: DataFrame, rules: QualityRules) -> DataFrame:
    """Per ``lang`` and ``source``, the ``limits``: a map from signal to ``low`` and ``high``."""
    values = measured.unpivot(
        ["lang", "source"],
        [s.value().alias(s.name) for s in rules.signals],
        "signal",
        "value",
    )
    values = values.withColumn("language", F.struct("lang"))
    by_source = stored(
        sketches.build_sketches(values, ["signal", "language", "source"], "value"),
        "quality_sketches",
    )

    def quartiles(name: str, *keys: str, least: int) -> DataFrame:
        found = sketches.estimate_quantiles(
            sketches.merge_sketches(by_source, keys), keys, {"q1": 0.25, "q3": 0.75}
        )
        if_enough = F.when(F.col("count") >= least, F.struct("q1", "q3"))
        return found.select(*keys, if_enough.alias(name))

    def setting(name: str) -> Column:
        entries = (F.lit(x) for s in rules.signals for x in (s.name, getattr(s, name)))
        return F.create_map(*entries)[F.col("signal")]

    least = rules.min_group_size
    middle = F.coalesce("of_source", "of_language", "of_corpus")
    margin = rules.fence * F.greatest(middle.q3 - middle.q1, setting("least_spread"))
    limit = F.struct(
        F.when(setting("two_sided"), middle.q1 - margin).alias("low"),
        (middle.q3 + margin).alias("high"),
    )
    return (
        quartiles("of_source", "signal", "language", "source", least=least)
        .join(
            quartiles("of_language", "signal", "language", least=least),
            ["signal", "language"],
        )
        .join(quartiles("of_corpus", "signal", least=1), "signal")
        .groupBy(F.col("language.lang").alias("lang"), "source")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", limit))).alias(
                "limits"
            )
        )
    )


def measure(docs: DataFrame) -> DataFrame:
    """The counts behind the signals, each computed within its own row."""
    text = text_or_empty()
    split = drop_null_ids(docs).select(
        "doc_id",
        F.col("lang").cast("string"),
        F.col("source").cast("string"),
        text.alias("text"),
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("words"), _count_repeated_window_words),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_stutters": let(F.col("words"), _count_consecutive_duplicates),
    }
    return split.select(
        "doc_id",
        "lang",
        "source",
        *(n.cast("long").alias(name) for name, n in counts.items())
    )


def _count_consecutive_duplicates(items: Column) -> Column:
    """The number of words that equal the word before them."""
    return F.size(F.filter(items, lambda word, at: word == F.get(items, at - 1)))


def _count_repeated_window_words(items: Column) -> Column:
    """The number of words in windows that occur twice in the text.

    Distinct hashes prove that there are none, as in most texts; only the others sort their windows.
    A window and its start are sorted as two lines of one string, which is faster than as a struct.
    """
    starts = F.sequence(F.lit(1), F.size(items) - REPEAT_WINDOW + 1)
    windows = F.transform(
        starts,
        lambda at: F.concat_ws(
            "\n", F.concat_ws(" ", F.slice(items, at, REPEAT_WINDOW)), at
        ),
    )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            around = window, F.get(ordered, at - 1), F.get(ordered, at + 1)
            own, before, after = (F.substring_index(entry, "\n", 1) for entry in around)
            return (own == before) | (own == after)

        def start_of(window: Column) -> Column:
            return F.substring_index(window, "\n", -1).cast("int")

        return F.sort_array(F.transform(F.filter(ordered, has_twin), start_of))

    def covered(found: Column) -> Column:
        gains = F.transform(
            found,
            lambda start, at: F.least(
                start - F.get(found, at - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    return (
        F.when(F.size(items) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(_hash_windows(items))) == F.size(items), 0)
        .otherwise(let(let(F.sort_array(windows), repeated_starts), covered))
    )


def _hash_windows(items: Column, width: int = REPEAT_WINDOW) -> Column:
    """Per word, a hash of the ``width`` words from it on, made from the hashes of the two halves."""
    if width == 1:
        return items

    def joined(halves: Column) -> Column:
        later = F.slice(halves, 1 + width // 2, F.size(halves))
        return F.zip_with(
            halves, later, lambda first, second: F.xxhash64(first, second)
        )

    return let(_hash_windows(items, (width + 1) // 2), joined)
