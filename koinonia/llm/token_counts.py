"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word, and dynamic
programming keeps, for each place, the best score so far and the number of
pieces on the way there. Ties and unknown characters follow the tokenizer:
of equal scores the way whose last piece starts first wins, a character
without a piece of its own costs ten more than the worst piece. Unknown
characters in a row are one token, or as many as their UTF-8 bytes if the
vocabulary has a piece for every byte.

Spaces are part of the pieces, which start with them, so a text falls into
words that can be counted by themselves, and a process counts a word once.

Defined cases: a null or empty text has no tokens; repeated spaces are kept;
very long words take time and memory in proportion to their length.
"""

from __future__ import annotations

import math
import os
import re

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

PIECES_FILE = "piece_bpe_32k.model"
SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED = 300_000


def read_pieces(path: str) -> tuple[dict[str, float], bool]:
    """Pieces of a SentencePiece file with unigram scores, and whether it falls back to bytes.

    The file ranks its pieces. Zipf's law turns ranks into log probabilities,
    in sixteenths so that sums are exact.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    pieces = {model.id_to_piece(i): -round(16 * math.log(rank + 2)) / 16 for rank, i in enumerate(plain)}
    return pieces, any(model.is_byte(i) for i in range(model.get_piece_size()))


class Counter:
    """Counts tokens in one process."""

    def __init__(self, pieces: dict[str, float], bytewise: bool = False):
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces may have spaces only at their start")
        self.pieces, self.bytewise = pieces, bytewise
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.known: dict[str, tuple[int, float]] = {}
        self.automaton = None

    def __getstate__(self) -> tuple[dict[str, float], bool]:
        return self.pieces, self.bytewise

    def __setstate__(self, state: tuple[dict[str, float], bool]) -> None:
        self.__init__(*state)

    def word(self, word: str) -> tuple[int, float]:
        """Number of tokens and score of the best way through a word."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for piece, score in self.pieces.items():
                self.automaton.add_word(piece, (len(piece), score))
            self.automaton.make_automaton()
        scores, counts, strange = [0.0], [0], [False]
        matches = self.automaton.iter(word)
        end, found = next(matches, (len(word), None))
        for place in range(len(word)):
            best, count, odd, single = -math.inf, 0, False, False
            # Matches that end here come longest first, so the earliest start wins a tie.
            while end == place:
                size, score = found
                score += scores[place + 1 - size]
                single = size == 1
                if score > best:
                    best, count, odd = score, counts[place + 1 - size] + 1, False
                end, found = next(matches, (len(word), None))
            if not single and scores[place] + self.unknown > best:
                tokens = len(word[place].encode()) if self.bytewise else not strange[place]
                best, count, odd = scores[place] + self.unknown, counts[place] + tokens, True
            scores.append(best)
            counts.append(count)
            strange.append(odd)
        return counts[-1], scores[-1]

    def text(self, text: str) -> tuple[int, float]:
        if not text:
            return 0, 0.0
        spaced = " " + text.replace(SPACE, " ")
        words = spaced[1:].split(" ") if "  " not in spaced and spaced[-1] != " " else None
        words = [" " + w for w in words] if words else re.findall(" *[^ ]+| +", spaced)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for w in set(words).difference(self.known):
            self.known[w] = self.word(w.replace(" ", SPACE))
        counts, scores = zip(*map(self.known.__getitem__, words))
        return sum(counts), math.fsum(scores)


def load(spark: SparkSession, folder: str | None = None, file: str = PIECES_FILE):
    """Share the vocabulary, about a megabyte, with all executors; TOKENIZER_DIR names its folder by default."""
    return spark.sparkContext.broadcast(Counter(*read_pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], file))))


def count(text: Column, counter) -> Column:
    """(n_tokens, score) of every text."""

    @F.arrow_udf(StructType([StructField("n_tokens", LongType()), StructField("score", DoubleType())]))
    def counted(texts: pa.Array) -> pa.Array:
        rows = [counter.value.text(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([n for n, _ in rows], pa.int64()), pa.array([s for _, s in rows], pa.float64())], ["n_tokens", "score"])

    return counted(text)
