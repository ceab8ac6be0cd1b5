"""Token counting for SentencePiece BPE models, without generating token ids.

Symbols are stored in a linked list and candidate merges in a heap. The lowest-rank pair is merged until none remain,
and the token count is the number of initial symbols minus the number of merges.
"""

import heapq
import re
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf
from sentencepiece import SentencePieceProcessor

from demandcast.llm.text import text_or_empty
from demandcast.llm.vocabularies import broadcast_file

# SentencePiece's space marker.
SPACE = "\u2581"

_REMEMBERED_WORDS = 500_000
_LONGEST_REMEMBERED = 64


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in ``text`` excluding BOS and EOS.

    The count is 0 for null or empty text. Strings such as ``<s>`` are treated as plain text. Requires a BPE model
    with byte fallback whose pieces do not span words. Texts are never truncated, and no shuffle is needed.
    All rows (including duplicates) and other columns are preserved; an existing ``n_tokens`` is overwritten.
    """
    model = broadcast_file(docs.sparkSession, model_path)

    @pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(model.value)
        for texts in batches:
            yield texts.map(counter.count)

    return docs.withColumn("n_tokens", count(text_or_empty()))


def count_merges(word: str, ranks: Mapping[str, float]) -> int:
    """Count the BPE merges in a word, merging the lowest rank first and breaking ties by leftmost position."""
    size, get_rank = len(word), ranks.get
    # Symbols are indexed by start offset, so the next symbol's start is also this one's end; 0 marks a removed symbol.
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    n_merges = 0
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = next_start[start]
        if not middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, 0, start
        n_merges += 1
        if start and (rank := get_rank(word[prev_start[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_start[start], end))
        if end < size and (rank := get_rank(word[start : next_start[end]])) is not None:
            heapq.heappush(heap, (rank, start, next_start[end]))
    return n_merges


class TokenCounter(dict):
    """Word-by-word token counter. The dict acts as a bounded cache of token counts for short words.

    SentencePiece is used only for the vocabulary and the model's text normalisation.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self._model = SentencePieceProcessor(model_proto=model)
        self._ranks = _merge_ranks(self._model)
        self._alphabet = {piece for piece in self._ranks if len(piece) == 1}
        # Merges never cross the start of a run of spaces, nor a line feed unless some piece contains one.
        delimiters = (
            SPACE if any("\n" in piece for piece in self._ranks) else SPACE + "\n"
        )
        self._words = re.compile(f"{SPACE}*+[^{delimiters}]+|{SPACE}+|\n").findall

    def count(self, text: str) -> int:
        """Return the number of tokens in the text."""
        return sum(map(self.__getitem__, self._words(self._model.normalize(text))))

    def __missing__(self, word: str) -> int:
        n_symbols = len(word)
        if not self._alphabet.issuperset(word):
            # An out-of-vocabulary character falls back to one symbol per byte, none of which can merge.
            n_symbols += sum(
                len(char.encode()) - 1 for char in word if char not in self._alphabet
            )
        n_tokens = n_symbols - count_merges(word, self._ranks)
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        if len(word) <= _LONGEST_REMEMBERED:
            self[word] = n_tokens
        return n_tokens


def _merge_ranks(model: SentencePieceProcessor) -> dict[str, float]:
    ids = list(range(model.get_piece_size()))
    reserved_mask = map(
        any,
        zip(
            model.is_control(ids),
            model.is_unknown(ids),
            model.is_byte(ids),
            model.is_unused(ids),
        ),
    )
    vocab_entries = zip(model.id_to_piece(ids), model.get_score(ids), reserved_mask)
    ranks = {
        piece: -score for piece, score, is_reserved in vocab_entries if not is_reserved
    }
    if not any(model.is_byte(ids)) or any(
        SPACE in piece.lstrip(SPACE) for piece in ranks
    ):
        raise ValueError(
            "the model must have byte fallback, and no piece that spans words"
        )
    return ranks
