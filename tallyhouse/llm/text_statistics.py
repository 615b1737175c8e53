"""Counts that tell prose from junk, in built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import let

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
WINDOW_WORDS = 8

_LOWERCASE_PATTERN = r"[a-z\p{Ll}\p{Lm}\p{Lo}\p{M}]+"
_UPPERCASE_PATTERN = r"[\p{Lu}\p{Lt}]+"


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the whole text. All are 0 for a null or empty one.

    - `n_words`, and `n_distinct_words`: runs between ASCII white space.
    - `word_chars`: code points in words. Of those, `n_capitals`, `n_non_letters`, and `n_symbols`
      (any of `#*$%&|<>`).
    - `n_lines` that have a word, and `n_dup_lines`, which equal an earlier one.
    - `n_repeat_words`: words in a window of eight that occurs more than once.
    """
    text = F.coalesce(text, F.lit(""))

    def count(words: Column, lines: Column, packed: Column, unusual: Column) -> Column:
        n_non_letters = F.length(F.regexp_replace(unusual, _UPPERCASE_PATTERN, ""))
        counts = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "word_chars": F.length(packed),
            "n_capitals": F.length(unusual) - n_non_letters,
            "n_non_letters": n_non_letters,
            "n_symbols": F.length(unusual)
            - F.length(F.regexp_replace(unusual, f"{SYMBOL}+", "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(words),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    return let(
        lambda: F.regexp_extract_all(text, F.lit(WORD), 0),
        lambda words: F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        lambda words, lines: F.concat_ws("", words),
        lambda words, lines, packed: F.regexp_replace(packed, _LOWERCASE_PATTERN, ""),
        count,
    )


def _sliding_windows(
    items: Column, join: Callable[[Column, Column], Column], width: int = 1
) -> Column:
    """Join each run of `WINDOW_WORDS` items, by doubling. There must be that many items."""
    if width == WINDOW_WORDS:
        return items
    count = F.size(items) - width
    return let(
        lambda: F.zip_with(
            F.slice(items, 1, count), F.slice(items, 1 + width, count), join
        ),
        lambda doubled: _sliding_windows(doubled, join, 2 * width),
    )


def _count_repeat_words(words: Column) -> Column:
    """Hashes show cheaply that most texts repeat no window. The others are compared as text."""
    no_hash_repeats = let(
        lambda: _sliding_windows(words, lambda left, right: F.xxhash64(left, right)),
        lambda hashes: F.size(F.array_distinct(hashes)) == F.size(hashes),
    )
    too_short = F.size(words) <= WINDOW_WORDS
    return (
        F.when(too_short, 0)
        .when(no_hash_repeats, 0)
        .otherwise(_count_covered_words(words))
    )


def _count_covered_words(words: Column) -> Column:
    def by_text() -> Column:
        texts = _sliding_windows(
            words, lambda left, right: F.concat(left, F.lit(" "), right)
        )
        placed = F.transform(
            texts, lambda text, at: F.struct(text.alias("text"), at.alias("at"))
        )
        return F.sort_array(placed)

    def repeated_starts(windows: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window.text.isin(
                F.get(windows, at - 1).text, F.get(windows, at + 1).text
            )

        return F.sort_array(F.filter(windows, has_twin).getField("at"))

    def covered(windows: Column, starts: Column) -> Column:
        def own_words(start: Column, at: Column) -> Column:
            return F.least(F.get(starts, at + 1) - start, F.lit(WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, own_words), F.lit(0), lambda total, n: total + n
        )

    return let(by_text, repeated_starts, covered)
