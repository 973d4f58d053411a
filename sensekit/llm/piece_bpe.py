"""Exact SentencePiece BPE encoding by backtracking, and decoding.

Merge-type BPE joins, again and again, the adjacent pair whose union has the best score. The result is the one sequence of
pieces in which every adjacent pair survives re-merging: merging the pair's own characters gives the pair back. So a
text can be encoded from left to right: take the longest piece that matches (an Aho-Corasick pass lists the matches),
keep it if it is compatible with the piece before, else try a shorter one, else step back. Positions from which no way
on was found are marked in a bitfield and never tried again.

Pieces hold the word mark only at their start, so words are encoded apart from each other and repeated words once.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections import defaultdict

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .batches import add_computed
from .tokenizer_files import broadcast_file, tokenizer_path

MARK = "▁"  # stands for a space in pieces


class PieceEncoder:
    """Encodes and decodes with the pieces, scores and byte fallback of a SentencePiece BPE model.

    For models without text normalisation that put a space before the text; others are refused.
    """

    CACHED_WORDS = 700_000

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        if sp.normalize(" a  Å　bﬁ ") != f"{MARK}{MARK}a{MARK}{MARK}Å　bﬁ{MARK}":
            raise ValueError("the model normalises text; only models that keep it are supported")
        self.pieces = [sp.id_to_piece(i) for i in range(sp.vocab_size())]
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) for i in range(len(self.pieces))]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        self.scores = {p: sp.get_score(i) for p, i in self.ids.items()}
        self.byte_ids = {int(p[1:-1], 16): i for i, p in enumerate(self.pieces) if sp.is_byte(i)}
        self.bytes_of = [b"" if s else p.replace(MARK, " ").encode() for p, s in zip(self.pieces, special)]
        for value, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([value])
        if any(MARK in p.lstrip(MARK) for p in self.ids) or len(self.byte_ids) != 256:
            raise ValueError("pieces with a space after other characters, or without all bytes, are not supported")
        self.trie = ahocorasick.Automaton()
        for p in self.ids:
            if len(p) > 1 and self.merge(p) == (p,):  # other pieces are never the result of merging
                self.trie.add_word(p, p)
        self.trie.make_automaton()
        self.neighbours = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        # A line feed stands alone unless a piece of two or more characters holds one.
        alone = "" if any("\n" in p for p in self.ids if len(p) > 1) else "\n"
        self.words = re.compile(f"{alone}|{MARK}*[^{MARK}{alone}]+|{MARK}+" if alone else f"{MARK}*[^{MARK}]+|{MARK}+")
        self.end = array("i", [sp.eos_id()]).tobytes()
        self.compatible: defaultdict[str, dict[str, bool]] = defaultdict(dict)  # by left piece: which pieces may follow
        self.cache: dict[str, bytes] = {}

    def merge(self, text: str) -> tuple[str, ...]:
        """Plain merging of a short text: always the best pair, the leftmost of equals."""
        parts = list(text)
        while True:
            best = None
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best[0]):
                    best = (score, i)
            if best is None:
                return tuple(parts)
            parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]

    def split(self, word: str) -> list[str]:
        """The pieces of ``word``; characters without a piece stay single."""
        options = [[c] for c in word]  # matches from each start, shortest first
        for end, piece in self.trie.iter(word):
            options[end - len(piece) + 1].append(piece)
        n, compatible = len(word), self.compatible
        failed = bytearray(n + 1)
        path: list[tuple[int, int]] = []  # the chosen option of each start on the way
        start, left = 0, ""
        choice = len(options[0])
        while start < n:
            known = compatible[left]
            while choice:
                choice -= 1
                piece = options[start][choice]
                if failed[start + len(piece)]:
                    continue
                fits = known.get(piece)
                if fits is None:
                    fits = known[piece] = not left or self.merge(left + piece) == (left, piece)
                if fits:
                    path.append((start, choice))
                    start, left = start + len(piece), piece
                    choice = len(options[start]) if start < n else 0
                    break
            else:
                failed[start] = 1
                start, choice = path.pop()
                left = options[path[-1][0]][path[-1][1]] if path else ""
        return [options[s][c] for s, c in path]

    def _encode_word(self, word: str) -> bytes:
        """Ids of ``word``, cut where two neighbours stand together in no piece: merging never joins them."""
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.neighbours]
        encoded = []
        for start, end in zip([0, *cuts], [*cuts, len(word)]):
            part = word[start:end]
            if part not in self.cache:
                ids: list[int] = []
                for piece in self.split(part):
                    known = self.ids.get(piece)
                    ids += [known] if known is not None else [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]
                encoded.append(array("i", ids).tobytes())
                if len(part) < 64:
                    self._keep(part, encoded[-1])
            else:
                encoded.append(self.cache[part])
        return b"".join(encoded)

    def _keep(self, word: str, ids: bytes) -> None:
        if len(self.cache) >= self.CACHED_WORDS:
            self.cache.clear()
            self.compatible.clear()
        self.cache[word] = ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` and the end id."""
        cache, encoded = self.cache, []
        for word in self.words.findall(MARK + text.replace(" ", MARK)) if text else ():
            ids = cache.get(word)
            if ids is None:
                ids = self._encode_word(word)
                if len(word) < 64:
                    self._keep(word, ids)
            encoded.append(ids)
        encoded.append(self.end)
        return np.frombuffer(b"".join(encoded), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``: control ids are silent, bytes that are no UTF-8 become U+FFFD."""
        text = b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def encode_documents(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` plus the struct ``pieces`` of ids (array of int, with the end id) and decoded (the text they give back).

    A null or empty text has the end id only. An input column named ``pieces`` is replaced.
    """
    model = broadcast_file(docs.sparkSession, model_path)

    def setup():
        encoder = _encoder(model)

        def one(body: str | None) -> tuple:
            ids = encoder.encode(body or "")
            return ids, encoder.decode(ids)

        return one

    return add_computed(docs.drop("pieces"), "pieces", "ids array<int>, decoded string", [text], setup)


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(model) -> PieceEncoder:
    """The encoder of this Python worker; a worker serves many tasks and keeps its word cache."""
    data = model.value
    key = hashlib.sha256(data).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(data)
    return _ENCODERS[key]


def tokenize_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Documents as token ids: all columns but ``text``, plus ids and n_tokens."""
    encoded = encode_documents(docs, model_path or tokenizer_path("piece_bpe_32k.model"))
    kept = [f"`{c}`" for c in docs.columns if c not in ("text", "pieces", "ids", "n_tokens")]
    return encoded.select(*kept, "pieces.ids", F.size("pieces.ids").cast("long").alias("n_tokens"))


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, model_path or tokenizer_path("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("pieces.ids", " "), 256).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
    )
