"""Encode texts into the pieces of a SentencePiece model, and decode them.

An Aho-Corasick automaton over all pieces reads a text once.  At each position
its output links name the pieces that end there, longest first, and each may
follow the best path to where it begins.

There are two kinds of models.  In one (Unigram), the path whose pieces have the
best sum of scores wins.  The other (BPE) merges pairs of symbols by score, so a
piece may stand after another only if merging would leave the two side by side.
Just one path does that throughout, and every stretch of it is the path of that
stretch.  In both, one piece per position is thus all there is to keep.

Characters without a piece become the pieces of their UTF-8 bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trackfold.llm.storage import read

#: Words and pairs of pieces that a worker remembers.
REMEMBERED, REMEMBERED_PAIRS = 600_000, 1_000_000
#: The model's sign for a blank.
BLANK = "▁"

ENCODED = "doc_id bigint, n_ids int, ids array<int>, restored boolean"


class PieceModel:
    """Pieces, their scores, and how to put a text together from them by merging."""

    def __init__(self, scores: dict[str, float], ids: dict[str, int], byte_ids: list[int]):
        import ahocorasick

        self._scores, self._ids, self._byte_ids = scores, ids, byte_ids
        self._pieces = ahocorasick.Automaton()
        for piece in scores:
            self._pieces.add_word(piece, (piece, len(piece)))
        self._pieces.make_automaton()
        self._beside: dict[tuple[str, str], bool] = {}
        self._known_edges: dict[str, tuple[list, list] | None] = {}
        self._spelt = {i: p.encode() for p, i in ids.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}

    def pieces(self) -> Iterator[str]:
        return iter(self._ids)

    def _edges(self, piece: str) -> tuple[list, list] | None:
        """Symbols at the left and at the right end of a piece while it is merged from its characters.

        Neighbours are merged by the best score, the leftmost first.  A
        symbol's time is the score of its merge, or of a later one it had to
        wait for.  None, if merging does not end in the piece.
        """
        parts = [(c, np.inf, [(c, np.inf)], [(c, np.inf)]) for c in piece]
        while len(parts) > 1:
            scores = [self._scores.get(a[0] + b[0], -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                return None
            i = scores.index(best)
            (a, time_a, left, _), (b, time_b, _, right) = parts[i : i + 2]
            new = (a + b, min(best, time_a, time_b))
            parts[i : i + 2] = [(*new, [*left, new], [*right, new])]
        # each symbol with its time and that of the next, when it is used up
        return tuple([(a, t, end) for (a, t), (_, end) in zip(edge, [*edge[1:], ("", -np.inf)])] for edge in parts[0][2:])

    def _edges_of(self, piece: str) -> tuple[list, list] | None:
        if piece not in self._known_edges:
            self._known_edges[piece] = self._edges(piece)
        return self._known_edges[piece]

    def _may_follow(self, pair: tuple[str, str]) -> bool:
        if len(self._beside) > REMEMBERED_PAIRS:
            self._beside.clear()
        before, after = (self._edges_of(p) if p else ([], []) for p in pair)
        known = self._beside[pair] = after is not None and self._stay_apart(before[1], after[0])
        return known

    def _stay_apart(self, right: list, left: list) -> bool:
        """Whether no two symbols at the border of two pieces merge before they are used up within them."""
        score_of = self._scores.get
        for a, time_a, end_a in right:
            for b, time_b, end_b in left:
                score = score_of(a + b)
                if score is not None:
                    time = min(score, time_a, time_b)
                    if time > end_a and time >= end_b:
                        return False
        return True

    def path(self, text: str) -> list[str]:
        """The pieces of a text; a character that is none stands for itself."""
        last: list[str | None] = [None] * len(text)  # the piece that ends the path to each position
        known = self._beside.get
        for end, (piece, size) in self._pieces.iter(text):
            if last[end] is None:
                start = end - size
                pair = ((last[start] or text[start]) if start >= 0 else "", piece)
                follows = known(pair)
                if follows or (follows is None and self._may_follow(pair)):
                    last[end] = piece
        parts, end = [], len(text) - 1
        while end >= 0:
            parts.append(last[end] or text[end])
            end -= len(parts[-1])
        return parts[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a text in which ``BLANK`` stands for blanks."""
        ids = []
        for piece in self.path(text):
            known = self._ids.get(piece)
            ids += [known] if known is not None else [self._byte_ids[b] for b in piece.encode()]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the blank that stands before every text; broken characters become U+FFFD."""
        text = b"".join(map(self._spelt.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.replace(BLANK, " ").removeprefix(" ")


class BestScoreModel(PieceModel):
    """Pieces of which those with the best sum of scores make up a text."""

    #: How much worse than the worst piece a character without one is.
    PENALTY = 10

    def path(self, text: str) -> list[str]:
        """The pieces of a text; of equal sums the one with the longer last piece wins.  A character that is none stands for itself."""
        single = np.float32  # sums are rounded as the library rounds them
        unknown = single(min(self._scores.values()) - self.PENALTY)
        best, last = [single(0)] + [single(-np.inf)] * len(text), [""] * (len(text) + 1)

        def settle(begin: int, end: int) -> None:
            """Let characters without a piece follow, from one position to another."""
            for i in range(begin, end):
                if text[i] not in self._scores and best[i] + unknown > best[i + 1]:
                    best[i + 1], last[i + 1] = best[i] + unknown, text[i]

        settled = 0
        for end, (piece, size) in self._pieces.iter(text):
            if end > settled:
                settle(settled, end)
                settled = end
            total = best[end + 1 - size] + single(self._scores[piece])
            if total > best[end + 1]:
                best[end + 1], last[end + 1] = total, piece
        settle(settled, len(text))
        parts, end = [], len(text)
        while end:
            parts.append(last[end])
            end -= len(parts[-1])
        return parts[::-1]


def load(file: str) -> PieceModel:
    """The model in a file of the SentencePiece library.

    It must have pieces for single bytes and leave texts as they are but for a
    blank before them; others are refused.
    """
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    model = SentencePieceProcessor(model_file=file)
    about = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
    kinds = {about.trainer_spec.UNIGRAM: BestScoreModel, about.trainer_spec.BPE: PieceModel}
    rules, pieces = about.normalizer_spec, about.pieces
    plain = {p.piece: i for i, p in enumerate(pieces) if p.type == p.NORMAL}
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if about.trainer_spec.model_type not in kinds or any(p.type == p.USER_DEFINED for p in pieces) or not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{file} is no Unigram or BPE model with bytes and without pieces of its user's")
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
        raise ValueError(f"{file} changes texts before it encodes them")
    if any(BLANK in p.lstrip(BLANK) for p in plain):
        raise ValueError(f"{file} has pieces that reach across words")
    return kinds[about.trainer_spec.model_type]({p: pieces[i].score for p, i in plain.items()}, plain, byte_ids)


class WordIds(dict):
    """Ids, as 32-bit integers, of a word with the blanks before it; each word is encoded once."""

    def __init__(self, model: PieceModel):
        self._model = model

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self._model.encode(word.replace(" ", BLANK)), "<i4").tobytes()
        if len(word) <= 100:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes whole texts word by word.

    A text may be cut where no piece of the model reaches across: before a
    blank that follows anything else, and after letters that anything but a
    letter follows.  The latter is left out for models with pieces like "n't".
    """

    def __init__(self, model: PieceModel):
        self.model, self._words = model, WordIds(model)
        # letters (superscript digits, say) that pieces do join with what is no letter
        joined = re.escape("".join(sorted({p[m.start()] for p in model.pieces() for m in re.finditer(r"[^\W\d_](?=[\W\d_])", p)})))
        within = joined and any(re.search(rf"[^\W\d_][{joined}]", p) for p in model.pieces())
        self._cut = re.compile(" *[^ ]*" if within else rf" *(?:[\d_{joined}]|[^\w ])*[^\W\d_{joined}]*")

    def __call__(self, text: str) -> np.ndarray:
        if len(self._words) > REMEMBERED:
            self._words.clear()
        words = self._cut.findall(" " + text.replace(BLANK, " ")) if text else []
        return np.frombuffer(b"".join(map(self._words.__getitem__, words)), "<i4")


@lru_cache(maxsize=1)
def _encoder(file: str) -> TextEncoder:
    return TextEncoder(load(file))


def encoded(docs: DataFrame, tokenizer_dir: str | None = None, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Ids of every whole text, and whether decoding them gives the text back.

    A null or empty text has no ids.  Only texts that hold the sign for a blank
    itself are not restored, as they get blanks in its place.
    The folder of ``model``, ``tokenizer_dir``, is looked up in the environment variable TOKENIZER_DIR of
    the executors by default.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], model))
        for batch in batches:
            for begin in range(0, len(batch), 500):
                rows = batch.slice(begin, 500)
                texts = rows.column("text").fill_null("").to_pylist()
                ids = [encoder(t) for t in texts]
                sizes = [len(i) for i in ids]
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(np.concatenate(ids)))
                restored = pa.array([encoder.model.decode(i) == t for i, t in zip(ids, texts)])
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes, pa.int32()), lists, restored], ["doc_id", "n_ids", "ids", "restored"])

    return docs.select("doc_id", "text").mapInArrow(encode, ENCODED)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of the whole corpus."""
    return encoded(read(spark, base_dir, "documents"))
