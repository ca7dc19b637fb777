"""Rule-based quality filtering: a table of thresholds, compiled into one expression of built-in functions.

The expression reads nothing but the row's text, so the filter needs no shuffle and also works on streams.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from depotwatch.llm.columns import WORD_PATTERN, let, text_or_empty

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"\A\s*[-*•‣◦▪]\s"
ELLIPSIS_LINE_PATTERN = r"(?:\.\.\.|…)\s*\z"

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to a in is that it for was on with as be this by are at from have "
    "der die das und den von zu mit sich des auf für ist im nicht dem ein eine als "
    "de la le et les en un une du que est pour qui dans au sur par pas avec "
    "el y los las se del por con no una para su es al lo".split()
)

# Each ratio is the first count divided by the second, and 0 where the second is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = frozenset(count for pair in RATIOS.values() for count in pair)


@dataclass(frozen=True)
class Threshold:
    """A text passes if the ``measure``, one of ``COUNTS`` or ``RATIOS``, lies within the bounds or on one."""

    measure: str
    minimum: float = 0
    maximum: float = float("inf")

    def __post_init__(self) -> None:
        if self.measure not in COUNTS | RATIOS.keys():
            raise ValueError(f"there is no measure called {self.measure}")


BASE_THRESHOLDS = (
    Threshold("n_words", minimum=50),
    Threshold("repeat_word_ratio", maximum=0.5),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", minimum=3, maximum=10),
    Threshold("symbol_ratio", maximum=0.1),
    Threshold("stop_word_ratio", minimum=0.02),
    Threshold("dup_line_ratio", maximum=0.5),
    Threshold("bullet_line_ratio", maximum=0.9),
    Threshold("ellipsis_line_ratio", maximum=0.5),
)


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the struct ``quality``: all ``COUNTS``, the measures that ``failed``, and ``kept`` if none did.

    Words are runs of anything but ASCII white space, and lines count only if they hold a word. ``n_dup_lines``
    are lines equal to an earlier one, and ``n_repeat_words`` are words within three consecutive words that the text
    holds twice or more. Stop words count in lower case and capitalised. For a null or empty text all measures are 0.
    """
    return docs.withColumn("quality", _quality_struct(thresholds, stop_words))


def filter_by_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, with their columns unchanged."""
    return docs.filter(_quality_struct(thresholds, stop_words)["kept"])


def _quality_struct(
    thresholds: Sequence[Threshold], stop_words: Collection[str]
) -> Column:
    def judged(counts: Column) -> Column:
        broken = [
            when(
                ~_compute_measure(counts, rule.measure).between(
                    rule.minimum, rule.maximum
                ),
                rule.measure,
            )
            for rule in thresholds
        ]
        failed = F.filter(
            array(*broken).cast("array<string>"), lambda name: name.isNotNull()
        )
        return counts.withField("failed", failed).withField("kept", size(failed) == 0)

    text = text_or_empty()
    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        let(
            all_words,
            lambda words: let(
                all_lines, lambda lines: _compute_counts(words, lines, stop_words)
            ),
        ),
        judged,
    )


def _compute_measure(counts: Column, name: str) -> Column:
    if name in COUNTS:
        return counts[name]
    part, whole = RATIOS[name]
    return counts[part] / greatest(counts[whole], lit(1))


def _compute_counts(
    words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    spellings = sorted(
        {spelling for word in stop_words for spelling in (word, word.capitalize())}
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": size(regexp_extract_all(text_or_empty(), lit(SYMBOL_PATTERN), 0)),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
        "n_repeat_words": when(
            size(words) > 3,
            let(_sorted_trigrams(words), _count_words_in_repeated_trigrams),
        ).otherwise(0),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
        ),
    }
    return struct(*[count.cast("bigint").alias(name) for name, count in counts.items()])


def _sorted_trigrams(words: Column) -> Column:
    """All windows of three words with their ``start``, equal ones side by side. The hash only speeds up the sort."""

    def window(start: Column) -> Column:
        three = words[start], words[start + 1], words[start + 2]
        return struct(
            F.hash(*three).alias("hash"),
            concat_ws(" ", *three).alias("words"),
            start.alias("start"),
        )

    return sort_array(transform(sequence(lit(0), size(words) - 3), window))


def _count_words_in_repeated_trigrams(windows: Column) -> Column:
    def covered(place: Column) -> Column:
        return array(
            *[
                windows[twin]["start"] + offset
                for twin in (place - 1, place)
                for offset in range(3)
            ]
        )

    places = sequence(lit(1), size(windows) - 1)
    repeats = F.filter(
        places, lambda place: windows[place]["words"] == windows[place - 1]["words"]
    )
    return size(array_distinct(flatten(transform(repeats, covered))))
