"""Count the tokens of texts under a unigram vocabulary, without building the tokens.

Spaces become a word mark and start a new word, so a text is scored word by
word. In each word an Aho-Corasick automaton lists the vocabulary pieces that
end at each position; dynamic programming keeps the best total score and its
number of tokens. Scores add up in double precision from the left and only a
strictly better path replaces an earlier one, so among equals the longest
last piece wins, as in the usual unigram encoders.
"""

from __future__ import annotations

import os

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm.annotate import add_columns

MARK = "▁"
UNKNOWN_PENALTY = 10.0
KEPT_WORDS = 1_000_000


def read_pieces(path: str | None = None) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder named by the
    environment variable TOKENIZER_DIR.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class WordCounts(dict):
    """Tokens and score of words, worked out on first use."""

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        self.machine = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece and piece not in self.machine:
                self.machine.add_word(piece, (len(piece), score))
        self.machine.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.by_bytes = {f"<0x{b:02X}>" for b in range(256)} <= {piece for piece, _ in pieces}
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> tuple[int, float]:
        if len(self) >= KEPT_WORDS:
            self.clear()
        found = self[word] = self.best(word)
        return found

    def best(self, word: str) -> tuple[int, float]:
        """Number of tokens and total score of the best split of a word.

        A character that no piece covers alone can be unknown: a run of
        unknown ones is one token, or one for each of its bytes where the
        vocabulary has byte pieces.
        """
        size, single = len(word), self.single
        scores: list[float | None] = [0.0] + [None] * size
        counts, unknown = [0] * (size + 1), [False] * (size + 1)
        ends = self.machine.iter(word)
        end, match = next(ends, (size, None))
        for at in range(size):
            best = None
            while end == at:
                length, score = match
                before = scores[at + 1 - length]
                if before is not None and (best is None or score + before > best):
                    best, count, odd = score + before, counts[at + 1 - length] + 1, False
                end, match = next(ends, (size, None))
            if word[at] not in single:
                before = scores[at] + self.unknown
                if best is None or before > best:
                    width = len(word[at].encode("utf-8", "surrogatepass")) if self.by_bytes else int(not unknown[at])
                    best, count, odd = before, counts[at] + width, True
            scores[at + 1], counts[at + 1], unknown[at + 1] = best, count, odd
        return counts[size], scores[size]


def with_token_counts(docs: DataFrame, pieces: list[tuple[str, float]], keep: list[str] | None = None) -> DataFrame:
    """Return ``keep`` (default: every column) of ``docs`` plus ``n_tokens`` and ``token_score``.

    Whole texts are counted; null and empty texts have 0 tokens and score 0.
    Columns with the names of the added ones are replaced. The vocabulary is
    sent to every executor; vocabularies have a bounded size.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def start():
        counts = WordCounts(shared.value)

        def step(texts: list[bytes | None]) -> list[pa.Array]:
            tokens, scores = [], []
            for text in texts:
                total, score = 0, 0.0
                for n, s in map(counts.__getitem__, words(text.decode("utf-8", "replace")) if text else ()):
                    total += n
                    score += s
                tokens.append(total)
                scores.append(score)
            return [pa.array(tokens, pa.int64()), pa.array(scores, pa.float64())]

        return step

    return add_columns(docs, "text", "n_tokens long, token_score double", start, keep)


def words(text: str) -> list[str]:
    """The text with spaces as word marks and one in front, cut before each mark."""
    first, *rest = text.replace(" ", MARK).split(MARK)
    return ([MARK + first] if first else []) + [MARK + word for word in rest]
