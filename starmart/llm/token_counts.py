"""Counting the tokens of every document without producing them.

A unigram tokenizer splits a text into the vocabulary pieces with the highest
total score. An Aho-Corasick automaton lists every piece that ends at each
position, and dynamic programming carries only the best score and its number of
pieces from position to position. Both follow the tokenizer's rules exactly:

* white space is written as ``\\u2581``, one more stands before the text, and no
  piece spans the start of a word, so words can be counted one by one and
  repeated words only once;
* of equal scores the piece that starts first wins;
* a character without a piece costs ``UNKNOWN_PENALTY`` below the lowest score
  and counts as its UTF-8 bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table

UNKNOWN_PENALTY = 10.0
WORD_START = "▁"
# Words whose counts a worker remembers, and the longest word that it remembers.
CACHED_WORDS = 800_000
CACHED_CHARS = 40

_COUNTERS: dict[str, "WordCounter"] = {}


class WordCounter(dict):
    """Number of pieces of a word, by a vocabulary of (piece, score)."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        import ahocorasick

        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece and WORD_START not in piece[1:]:
                self.pieces.add_word(piece, (len(piece), score))
        if len(self.pieces):
            self.pieces.make_automaton()
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY

    def _best(self, word: str) -> int:
        """``word`` with its start sign; matches come by end, the longest first."""
        score, count = [0.0] + [None] * len(word), [0] * (len(word) + 1)
        done = 0

        def close(upto: int, single: bool) -> None:
            """Settle position ``upto``: without a piece of one character the unknown one competes."""
            if not single:
                value = score[upto - 1] + self.unknown
                if score[upto] is None or value > score[upto]:
                    score[upto] = value
                    count[upto] = count[upto - 1] + len(word[upto - 1].encode("utf-8", "replace"))

        single = False
        for last, (length, own) in self.pieces.iter(word) if len(self.pieces) else ():
            end = last + 1
            while done + 1 < end:
                done += 1
                close(done, single)
                single = False
            value = score[end - length] + own
            if score[end] is None or value > score[end]:
                score[end], count[end] = value, count[end - length] + 1
            single |= length == 1
        while done < len(word):
            done += 1
            close(done, single)
            single = False
        return count[-1]

    def __missing__(self, word: str) -> int:
        pieces = self._best(WORD_START + word)
        if len(word) <= CACHED_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = pieces
        return pieces

    def count(self, text: str) -> int:
        words = text.replace(WORD_START, " ").split(" ") if text else []
        return sum(map(self.__getitem__, words[1:] if words and not words[0] else words))


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentence-piece model, without control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def counter(model_file: str) -> WordCounter:
    """The worker's counter for a model file, kept between tasks."""
    if model_file not in _COUNTERS:
        _COUNTERS[model_file] = WordCounter(read_vocabulary(model_file))
    return _COUNTERS[model_file]


def count_tokens(documents: DataFrame, model_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id_column``, n_tokens (long) and n_bytes (long) of every row.

    NULL and empty texts have no tokens; repeated rows are counted each for
    itself. Only the text goes to Python, so nothing is shuffled.
    """

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = counter(model_file).count
        for texts in batches:
            yield pa.array([count(t.as_py() or "") for t in texts], pa.int64())

    text = F.col(f"`{text_column}`")
    return documents.select(
        F.col(f"`{id_column}`"), tokens(text).alias("n_tokens"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the table ``documents`` by the piece vocabulary that TOKENIZER_DIR holds."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), path)
