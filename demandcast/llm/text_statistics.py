"""Per-document word, symbol and repetition counts, computed with column expressions and no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from demandcast.llm import text
from demandcast.llm.frames import (
    with_columns_evaluated_once,
    restore_columns,
    stash_columns,
)

SYMBOLS = "[#*$%&|<>]"
WINDOW = 3

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the following count columns, all 0 for null or empty text:

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (total code points in the words);
    - ``n_marks`` (ASCII punctuation characters) and ``n_symbols`` (the subset matching ``SYMBOLS``);
    - ``n_capitals`` (uppercase letters);
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (the subset duplicating an earlier line);
    - ``n_repeat_words`` (words covered by a trigram that occurs more than once in the text).
    """
    content = text.text_or_empty()
    # Sorting integers is much cheaper than sorting strings, so find candidates by hash and compare only those.
    parsed_df = with_columns_evaluated_once(
        stash_columns(docs, "text"),
        words=text.words(content),
        hashed=sort_array(transform(_window_starts(), _pack_hash_and_position)),
        suspects=sort_array(
            transform(_keep_duplicates("hashed", _unpack_hash), _window_and_position)
        ),
        repeated=sort_array(
            _keep_duplicates("suspects", lambda candidate: candidate.window).place
        ),
        lines=F.filter(text.lines(content), text.has_word),
        marks=array_join(text.words(content, r"\p{Punct}+"), ""),
    )
    newly_covered = transform(
        "repeated", lambda at, i: least(at - get("repeated", i - 1), lit(WINDOW))
    )
    counts = {
        "n_words": size("words"),
        "n_distinct_words": size(array_distinct("words")),
        "word_chars": length(array_join("words", "")),
        "n_marks": length("marks"),
        "n_symbols": regexp_count("marks", lit(SYMBOLS)),
        "n_capitals": regexp_count(content, lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": aggregate(newly_covered, lit(0), lambda acc, x: acc + x),
    }
    return restore_columns(
        parsed_df.withColumns(
            {name: count.cast("long") for name, count in counts.items()}
        ),
        docs,
        *counts
    )


def _window_starts() -> Column:
    n_words = size("words")
    return F.slice(sequence(lit(0), n_words), 1, greatest(n_words - WINDOW + 1, lit(0)))


def _window(at: Column) -> list[Column]:
    return [col("words")[at + offset] for offset in range(WINDOW)]


def _pack_hash_and_position(at: Column) -> Column:
    return shiftleft(xxhash64(*_window(at)), _POSITION_BITS).bitwiseOR(at)


def _unpack_hash(hashed: Column) -> Column:
    return shiftright(hashed, _POSITION_BITS)


def _window_and_position(hashed: Column) -> Column:
    position = hashed.bitwiseAND(_POSITION_MASK).cast("int")
    return struct(
        concat_ws(" ", *_window(position)).alias("window"), position.alias("place")
    )


def _keep_duplicates(sorted_col: str, key: Callable[[Column], Column]) -> Column:
    """Filter a sorted array to the elements that share a key with an adjacent element."""

    def is_duplicate(item: Column, i: Column) -> Column:
        return (key(item) == key(get(sorted_col, i - 1))) | (
            key(item) == key(get(sorted_col, i + 1))
        )

    return F.filter(sorted_col, is_duplicate)
