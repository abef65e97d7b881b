"""Token counts under a unigram language model, by dynamic programming over a trie.

The model splits a word into the pieces with the highest total probability. The best
score of a prefix serves every word that starts with it, so the words not met before go into
a trie, and each of its nodes is scored once, from the nodes up to a piece's length above it.
Only the number of tokens at each word's last node is kept for later texts.

Piece probabilities are those of the model. Where it lists its pieces by rank instead, as
byte-pair vocabularies do, a piece has the probability that Zipf's law gives its rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcelens.llm.word_tokens import in_chunks, in_worker

MAX_WORDS = 800_000
WORD_START = "▁"
# What a character that no piece covers scores below the rarest piece.
UNKNOWN_PENALTY = 10.0


def token_counts(words: list[str], scores: dict[str, float], longest: int) -> list[int]:
    """The number of tokens in the best split of every word; equal scores go to the longer last piece.

    Characters that no piece covers count one token for each UTF-8 byte.
    """
    unknown = min(scores.values()) - UNKNOWN_PENALTY
    child: dict[tuple[int, str], int] = {}
    score, tokens, ends = [0.0], [0], []
    for word in words:
        path, node = [0], 0
        for depth, letter in enumerate(word, 1):
            step = (node, letter)
            node = child.get(step, -1)
            if node < 0:
                best, count = score[path[-1]] + unknown, tokens[path[-1]] + len(letter.encode())
                for start in range(depth - 1, max(depth - longest, 0) - 1, -1):
                    piece = scores.get(word[start:depth])
                    if piece is not None and score[path[start]] + piece >= best:
                        best, count = score[path[start]] + piece, tokens[path[start]] + 1
                node = child[step] = len(score)
                score.append(best)
                tokens.append(count)
            path.append(node)
        ends.append(tokens[node])
    return ends


def _model(model: bytes) -> tuple[dict[str, float], int, dict[bytes, int]]:
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    ordinary = [i for i in range(pieces.get_piece_size()) if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))]
    scores = {pieces.id_to_piece(i): pieces.get_score(i) for i in ordinary}
    if all(s == int(s) for s in scores.values()):  # ranks, not logarithms
        total = sum(1 / rank for rank in range(1, len(ordinary) + 1))
        scores = {piece: -math.log(rank * total) for rank, piece in enumerate(scores, 1)}
    return scores, max(map(len, scores)), {}


def count_tokens(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with n_words and n_tokens of ``text`` (long, replacing columns of these names).

    ``model`` is a SentencePiece model. Words are separated by ASCII white space, which
    itself is no token. Null and empty texts have 0 of both.
    """

    @F.pandas_udf("n_words long, n_tokens long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores, longest, known = in_worker(_model, model)
        for batch in batches:
            out = []
            for texts in in_chunks(batch):
                split = [t.split() for t in texts]
                if len(known) > MAX_WORDS:
                    known.clear()
                new = sorted(set().union(*split).difference(known))
                known.update(zip(new, token_counts([WORD_START + w.decode("utf-8", "replace") for w in new], scores, longest)))
                out += [(len(words), sum(map(known.__getitem__, words))) for words in split]
            yield pd.DataFrame(out, columns=["n_words", "n_tokens"])

    rows = docs.select(F.struct("*").alias("row"), counted(F.col(text).cast("binary")).alias("count"))
    return rows.select(*(F.col(f"row.`{c}`") for c in docs.columns if c not in ("n_words", "n_tokens")), "count.*")
