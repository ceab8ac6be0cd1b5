"""License detection using a positional inverted index of rare words, implemented with column expressions only.

The first pass computes the document frequency of each template word. Each template is then indexed by the rarest
words of its first key phrase, along with their offsets. The second pass looks up each document's words in that index.
Each posting gives a candidate start position for its template, and only positions shared by all of the template's
postings are verified. Key phrases are mandatory, so the index has no false negatives. Document text is never shuffled.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_intersect,
    col,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    greatest,
    lit,
    lower,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from demandcast.llm import text
from demandcast.llm.frames import (
    with_columns_evaluated_once,
    restore_columns,
    stash_columns,
)
from demandcast.llm.license_templates import TEMPLATES, Template

# One or more ASCII digits, lowercase ASCII letters or non-ASCII characters.
LICENSE_WORD = "[a-z0-9\u0080-\U0010ffff]+"

_ANCHORS_PER_TEMPLATE = 2
_POSTINGS = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATE_TABLE_SCHEMA = """array<struct<
    label: string,
    certainty: double,
    words: array<struct<word: string, offset: int, weight: double>>,
    phrases: array<struct<words: array<string>, offset: int, slack: int>>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.6,
    slack: int = 2,
) -> DataFrame:
    """Add ``n_words`` and ``matches``, an array of all template matches ordered by position.

    Each match has the ``position`` (zero-based word index) of its first key phrase, the ``template`` index, its
    ``label``, and a ``score``: the template's certainty times its coverage, the IDF-weighted fraction of its words
    found. Coverage must be at least ``min_coverage``. Words and subsequent key phrases may be shifted by up to
    ``slack`` positions. Case and ASCII punctuation are ignored. Matches may overlap; those at the same position are in
    template order. Null or empty text has no words and no matches.

    All rows, including duplicates, and all other columns are preserved. Existing columns with the same names as the
    outputs are overwritten.
    """
    idf = inverse_document_frequencies(
        docs, {word for template in templates for word in _split_words(template.text)}
    )
    indexes = [
        _build_postings(templates, idf, rank) for rank in range(_ANCHORS_PER_TEMPLATE)
    ]
    anchors = sorted({word for index in indexes for word in index})

    anchor_positions = transform(
        "words", lambda word, pos: when(word.isin(anchors), pos)
    )
    starts = [
        _candidate_starts(_nested_literal(index, _POSTINGS), len(templates))
        for index in indexes
    ]
    table = _nested_literal(
        [_template_to_record(template, idf, slack) for template in templates],
        _TEMPLATE_TABLE_SCHEMA,
    )
    scanned = with_columns_evaluated_once(
        stash_columns(docs, "text"),
        words=license_words(text.text_or_empty()),
        hits=array_compact(anchor_positions),
        verified=transform(
            reduce(array_intersect, starts),
            lambda start: _verify_candidate(start, table, len(templates), slack),
        ),
    )
    accepted = F.filter(
        "verified",
        lambda candidate: candidate.has_phrases & (candidate.coverage >= min_coverage),
    )
    matches = sort_array(
        transform(
            accepted,
            lambda candidate: _build_match(candidate, table[candidate.template]),
        )
    )
    output_columns = {"n_words": size("words").cast("long"), "matches": matches}
    return restore_columns(scanned.withColumns(output_columns), docs, *output_columns)


def license_words(content: Column) -> Column:
    """Tokenize text into lowercase words for template matching."""
    return text.words(lower(content), LICENSE_WORD)


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: set[str]
) -> dict[str, float]:
    """Compute each word's smoothed IDF over the whole corpus. Collects one count per word to the driver."""
    doc_terms = array_intersect(
        license_words(text.text_or_empty()),
        _nested_literal(sorted(vocabulary), "array<string>"),
    )
    # Append an empty-string sentinel to every document to get the corpus size in the same pass.
    counts = dict(
        docs.select(explode(array_append(doc_terms, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def _split_words(content: str) -> list[str]:
    return re.findall(LICENSE_WORD, content.lower())


def _key_phrases(template: Template) -> list[tuple[int, list[str]]]:
    """Return the word offset and the words of each key phrase."""
    matches = re.finditer(r"\{(.*?)\}", template.text)
    phrases = [
        (len(_split_words(template.text[: match.start()])), _split_words(match[1]))
        for match in matches
    ]
    if not phrases or not all(words for _, words in phrases):
        raise ValueError(
            f"a template needs a key phrase in braces, and words in each: {template.text!r}"
        )
    return phrases


def _build_postings(
    templates: Sequence[Template], idf: Mapping[str, float], rank: int
) -> dict[str, list[dict]]:
    """Index each template by the word with the given IDF rank (0 is rarest) in its first key phrase."""
    index = defaultdict(list)
    for template_id, template in enumerate(templates):
        phrase_offset, words = _key_phrases(template)[0]
        words_by_idf = sorted(
            enumerate(words, phrase_offset), key=lambda item: -idf[item[1]]
        )
        offset, word = words_by_idf[min(rank, len(words) - 1)]
        index[word].append({"template": template_id, "offset": offset})
    return index


def _template_to_record(
    template: Template, idf: Mapping[str, float], slack: int
) -> dict:
    words = _split_words(template.text)
    total_idf = sum(idf[word] for word in words)
    return {
        "label": template.label,
        "certainty": template.certainty,
        "words": [
            {"word": word, "offset": pos, "weight": idf[word] / total_idf}
            for pos, word in enumerate(words)
        ],
        "phrases": [
            {"words": phrase, "offset": offset, "slack": slack if i else 0}
            for i, (offset, phrase) in enumerate(_key_phrases(template))
        ],
    }


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal column from JSON. The optimizer parses it only once."""
    return from_json(lit(json.dumps(value)), schema)


def _candidate_starts(index: Column, n_templates: int) -> Column:
    """Encode each hit's postings as ``start * n_templates + template``, as integers allow hash-based intersection."""

    def encode_postings(hit: Column) -> Column:
        postings = try_element_at(index, col("words")[hit])
        position = hit.cast("long")
        return transform(
            postings,
            lambda posting: (position - posting.offset) * n_templates
            + posting.template,
        )

    return flatten(array_compact(transform("hits", encode_postings)))


def _verify_candidate(
    candidate: Column, table: Column, n_templates: int, slack: int
) -> Column:
    template_id = pmod(candidate, lit(n_templates)).cast("int")
    start = ((candidate - template_id) / n_templates).cast("int")
    template = table[template_id]

    def contains_phrase(phrase: Column) -> Column:
        positions = sequence(
            start + phrase.offset - phrase.slack, start + phrase.offset + phrase.slack
        )
        return exists(
            positions,
            lambda pos: _slice_words(pos, pos + size(phrase.words)) == phrase.words,
        )

    def accumulate_coverage(acc: Column, expected: Column) -> Column:
        nearby_words = _slice_words(
            start + expected.offset - slack, start + expected.offset + slack + 1
        )
        return acc + when(
            array_contains(nearby_words, expected.word), expected.weight
        ).otherwise(0.0)

    return struct(
        (start + template.phrases[0].offset).alias("position"),
        template_id.alias("template"),
        forall(template.phrases, contains_phrase).alias("has_phrases"),
        F.round(aggregate(template.words, lit(0.0), accumulate_coverage), 9).alias(
            "coverage"
        ),
    )


def _slice_words(start: Column, end: Column) -> Column:
    """Return the document's words in ``[start, end)``, clamped to the array bounds."""
    start = greatest(start, lit(0))
    return F.slice("words", start + 1, greatest(end - start, lit(0)))


def _build_match(candidate: Column, template: Column) -> Column:
    return struct(
        candidate.position.alias("position"),
        candidate.template.alias("template"),
        template.label.alias("label"),
        (template.certainty * candidate.coverage).alias("score"),
    )
