"""Compression-based language identification: a text compresses best with the dictionary for its own language.

Each language model is a list of the language's most frequent words, used as a Zstandard raw-content dictionary.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    lit,
    lower,
    octet_length,
    reverse,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from demandcast.llm.frames import (
    materialize_lookup_table,
    restore_columns,
    stash_columns,
    with_struct_fields,
)
from demandcast.llm.text import words
from demandcast.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Compress in independent windows, since back-references within a long text would soon outweigh the dictionary.
_WINDOW_BYTES = 2048
# Zstandard stores a block uncompressed unless it shrinks enough. Padding makes savings on short texts measurable.
_PADDING = bytes(64)
# (compression level, minimum match length) for the first pass, and for the second pass run when the margin is low.
_QUICK, _THOROUGH = (5, 4), (16, 3)
_RECHECK_MARGIN = 0.08
# Any non-letter ASCII character delimits words. Defined as a regex for Spark and as a table for ``bytes.translate``.
_WORD = "[a-z\u0080-\U0010ffff]+"
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
_PREDICTION = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


def fit_dictionaries(
    labelled_docs: DataFrame, sample_size: int = 1000, dictionary_bytes: int = 64 << 10
) -> dict[str, bytes]:
    """Fit one dictionary per language from rows with a non-null ``lang`` and a ``text`` containing a letter.

    Each dictionary is trained on up to ``sample_size`` distinct, untruncated texts, selected by lowest hash, so
    invalid rows and duplicates do not count towards the sample. It contains the words with the highest document
    frequency, up to ``dictionary_bytes``. Languages are ordered by descending number of distinct texts. To bound the
    model size, more than ``MAX_LANGUAGES`` languages raises ``ValueError``.
    """
    valid_docs = labelled_docs.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    valid_docs = valid_docs.select("lang", xxhash64("text").alias("draw"), "text")
    hashes = materialize(valid_docs.drop("text").distinct())
    lang_counts = (
        hashes.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    if not lang_counts:
        return {}

    # Pre-filter hashes far above the sample cutoff, so a large language is never shuffled in full to one partition.
    rates = create_map(
        *[
            lit(value)
            for lang, n in lang_counts
            for value in (lang, (2 * sample_size + 100) / n)
        ]
    )
    candidates = hashes.where(col("draw") / 2.0**64 + 0.5 < rates[col("lang")])
    sample_keys = materialize_lookup_table(
        _top_n_per_language(candidates, ["draw"], sample_size).drop("place"),
        row_bytes=64,
    )
    sample = valid_docs.join(sample_keys, ["lang", "draw"], "left_semi").distinct()
    vocabulary = array_distinct(words(lower("text"), _WORD))
    counts = (
        sample.select("lang", explode(vocabulary).alias("word"))
        .groupBy("lang", "word")
        .count()
    )

    # Break remaining ties on the reversed word, so words with a common suffix are adjacent.
    word_bytes = octet_length("word")
    frequency_order = [desc("count"), word_bytes, reverse("word")]
    ranked = _top_n_per_language(
        counts.where(word_bytes < dictionary_bytes),
        frequency_order,
        dictionary_bytes // 2,
    )
    cumulative_bytes = F.sum(word_bytes + 1).over(
        Window.partitionBy("lang").orderBy("place")
    )
    top_words = ranked.withColumn("bytes", cumulative_bytes).where(
        col("bytes") <= dictionary_bytes
    )
    # Put the most frequent words last, where match offsets are shortest.
    sorted_words = sort_array(collect_list(struct("place", "word")), asc=False)
    contents = dict(
        top_words.groupBy("lang")
        .agg(array_join(sorted_words["word"], " ").cast("binary"))
        .collect()
    )
    return {lang: bytes(contents.get(lang, b"")) + b" " for lang, _ in lang_counts}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns, based only on ``text``.

    ``lang_pred`` is the language that compresses the text best, with ties broken by dictionary order. ``score`` is
    the fraction of bytes saved relative to the runner-up, or 1 if there is only one language. A text is ``rejected``
    if its score is below ``min_margin``. If the text is null or has no letters, or there are no dictionaries, the row
    is labelled ``und``, scores 0 and is rejected.

    Texts are never truncated. All rows, including duplicates, and all other columns are preserved. Existing columns
    with the same names as the outputs are overwritten.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    @arrow_udf(from_arrow_type(_PREDICTION))
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor_sets = [
            _build_compressors(broadcast_dicts.value, *preset)
            for preset in (_QUICK, _THOROUGH)
        ]
        for texts in batches:
            yield pa.array(
                [_classify(text.as_py(), *compressor_sets) for text in texts],
                _PREDICTION,
            )

    classified = with_struct_fields(stash_columns(docs, "text"), classify("text"))
    is_rejected = (col("score") < min_margin) | (col("lang_pred") == UNDETERMINED)
    return restore_columns(
        classified.withColumn("rejected", is_rejected),
        docs,
        "lang_pred",
        "score",
        "rejected",
    )


def _top_n_per_language(df: DataFrame, order_by: list, n: int) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def _words(text: str) -> list[bytes]:
    """Split text into lowercase words, dropping ASCII digits and punctuation, which carry little language signal."""
    return text.lower().encode().translate(_LETTERS_ONLY).split()


def _build_compressors(
    dictionaries: Mapping[str, bytes], level: int, min_match: int
) -> dict:
    max_dict_size = max(map(len, dictionaries.values()), default=0)
    settings = zstandard.ZstdCompressionParameters.from_level(
        level,
        source_size=_WINDOW_BYTES,
        dict_size=max_dict_size,
        min_match=min_match,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    compressors = {}
    for lang, content in dictionaries.items():
        dictionary = zstandard.ZstdCompressionDict(
            content.rjust(16), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=settings)
        compressors[lang] = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=settings
        )
    return compressors


def _classify(
    text: str | None, quick_compressors: dict, thorough_compressors: dict
) -> tuple[str, float]:
    if not quick_compressors or text is None or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    if len(quick_compressors) == 1:
        return next(iter(quick_compressors)), 1.0
    normalized = b" ".join([b"", *_words(text), b""])
    windows = [
        normalized[i : i + _WINDOW_BYTES] + _PADDING
        for i in range(0, len(normalized), _WINDOW_BYTES)
    ]
    lang, margin = _best_language_by_compression(windows, quick_compressors)
    return (
        (lang, margin)
        if margin >= _RECHECK_MARGIN
        else _best_language_by_compression(windows, thorough_compressors)
    )


def _best_language_by_compression(
    windows: list[bytes], compressors: dict
) -> tuple[str, float]:
    sizes = {
        lang: sum(map(len, map(compressor.compress, windows)))
        for lang, compressor in compressors.items()
    }
    best, runner_up, *_ = sorted(sizes, key=sizes.get)
    return best, 1 - sizes[best] / sizes[runner_up]
