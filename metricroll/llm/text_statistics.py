"""Counts that describe the form of a text. They are worked out within its row, by built-in functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricroll.llm.columns import WORD_PATTERN, bind_once, extract_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


def text_statistics(text: Column) -> Column:
    """A struct of counts for a text that is not null, in O(n log n) of its length.

    - ``n_words``, ``n_distinct_words``, and ``word_chars``, the code points in words;
    - ``n_symbols`` of ``SYMBOL``, ``n_capitals`` of A-Z, ``n_digits``, and ``n_stops`` that may end a sentence;
    - ``n_lines`` that have a word, and ``n_dup_lines`` among them that equal an earlier line;
    - ``n_repeat_words``: words within three in a row that occur twice or more, the first time included.
    """

    def counts(words: Column, lines: Column, marks: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(marks, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(marks, F.lit("[A-Z]")),
            "n_digits": F.regexp_count(marks, F.lit("[0-9]")),
            "n_stops": F.regexp_count(marks, F.lit("[.!?]")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    parts = F.struct(
        extract_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.array_join(extract_words(text, r"[!-Z|]+"), "").alias("marks"),
    )
    return bind_once(
        parts, lambda part: counts(part["words"], part["lines"], part["marks"])
    )


def _count_repeated_words(words: Column) -> Column:
    """Windows are first sorted as numbers, by hash; the few that share one are then compared word for word."""

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(REPEAT_WINDOW)]

    def hashed(start: Column) -> Column:
        return F.shiftleft(F.hash(*window(start)).cast("long"), 32).bitwiseOR(start)

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    suspects = _items_with_duplicate_keys(
        F.transform(starts, hashed), lambda number: F.shiftright(number, 32)
    )
    repeats = _items_with_duplicate_keys(
        F.transform(suspects, spelled), lambda found: found["words"]
    )
    covered = F.transform(
        repeats["start"], lambda start: F.sequence(start, start + REPEAT_WINDOW - 1)
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, F.size(F.array_distinct(F.flatten(covered)))
    ).otherwise(0)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """The items whose key another has too. Sorting the items must bring equal keys together."""

    def with_equal_neighbour(ordered: Column) -> Column:
        def equals(item: Column, place: Column) -> Column:
            return key(item) == key(F.get(ordered, place))

        return F.filter(
            ordered,
            lambda item, place: equals(item, place - 1) | equals(item, place + 1),
        )

    return bind_once(F.sort_array(items), with_equal_neighbour)
