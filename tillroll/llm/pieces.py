"""SentencePiece-compatible BPE encoding by a table of last tokens.

The BPE encoding of a prefix of a string ends in one certain token.  That token is found from
left to right: an automaton lists the vocabulary pieces that end at a position, and the right
one is the piece that can stand after the last token of what precedes it, a test that needs the
two pieces alone.  The ids are then read backwards from the table, so a string of any length
takes time in proportion to its length.

Pieces never continue over the start of a run of spaces, so texts are cut there and each
distinct chunk is encoded once per worker.

Null and empty texts have only the begin and end ids.  Rows are kept as they come: repeated
rows, null ids and further columns don't matter.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.shingles import pieces_of
from tillroll.sources.tables import table_path

SPACE = "▁"  # how the vocabulary writes a space
CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*")
CACHED_CHUNKS = 200_000  # chunks a worker remembers
CACHED_LENGTH = 64  # longer chunks are rarely met twice


def default_model() -> str:
    """The 32k BPE model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def chunks(text: str) -> list[str]:
    """The parts of ``text``, spaces written as pieces write them, that no piece crosses."""
    return CHUNK.findall(SPACE + text.replace(" ", SPACE)) if text else []


class PieceEncoder:
    """Encodes with the vocabulary and scores of a SentencePiece BPE model."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for i in range(self.library.get_piece_size()):
            if not (self.library.is_control(i) or self.library.is_byte(i)
                    or self.library.is_unknown(i)):
                piece = self.library.id_to_piece(i)
                self.ids[piece], self.scores[piece] = i, self.library.get_score(i)
        for piece in self.ids:
            if self.merged(piece) == [piece]:  # others never appear in an encoding
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.fits = lru_cache(maxsize=500_000)(self._fits)
        self.known: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """BPE by its definition, for strings of two pieces at most: the best pair merges first."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding."""
        return self.merged(left + right) == [left, right]

    def pieces(self, chunk: str) -> list[str]:
        """The pieces of a chunk; characters outside the vocabulary stand for themselves."""
        last = [""] * len(chunk)
        for end, piece in self.automaton.iter(chunk):
            if not last[end]:
                before = end - len(piece)
                if before < 0 or not last[before] or self.fits(last[before], piece):
                    last[end] = piece
        found, end = [], len(chunk) - 1
        while end >= 0:
            found.append(last[end] or chunk[end])
            end -= len(found[-1])
        return found[::-1]

    def chunk_ids(self, chunk: str) -> bytes:
        """The ids of a chunk as little-endian 32-bit integers."""
        out = self.known.get(chunk)
        if out is None:
            ids: list[int] = []
            for piece in self.pieces(chunk):
                i = self.ids.get(piece)
                ids += [i] if i is not None else [self.bytes[b] for b in piece.encode()]
            out = np.array(ids, "<u4").tobytes()
            # The first chunks met, mostly frequent ones, stay.
            if len(chunk) <= CACHED_LENGTH and len(self.known) < CACHED_CHUNKS:
                self.known[chunk] = out
        return out

    def encode(self, text: str) -> bytes:
        """All ids of ``text`` between the begin and end ids, as little-endian integers."""
        ends = np.array([self.library.bos_id(), self.library.eos_id()], "<u4").tobytes()
        return ends[:4] + b"".join(map(self.chunk_ids, chunks(text))) + ends[4:]

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=2)
def encoder(name: str) -> PieceEncoder:
    """The worker's encoder for a model file shipped with the session."""
    with open(SparkFiles.get(name), "rb") as file:
        return PieceEncoder(file.read())


def ship(spark: SparkSession, model: str) -> str:
    """Send a model file to every executor; return the name to open it by."""
    spark.sparkContext.addFile(model)
    return os.path.basename(model)


def encode_documents(docs: DataFrame, model: str, id_column: str = "doc_id",
                     text_column: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Encode and decode each text: id, ids (little-endian 32-bit), decoded text.

    The columns in ``keep`` are passed on.
    """
    name = ship(docs.sparkSession, model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(name)
        for part in (part for batch in batches for part in pieces_of(batch)):
            ids = [own.encode(t or "") for t in part["text"]]
            yield part.drop(columns="text").assign(ids=ids, decoded=[own.decode(i) for i in ids])

    passed = {"id": id_column} | {f"kept_{i}": name for i, name in enumerate(keep)}
    kinds = "".join(f"{new} {docs.schema[old].dataType.simpleString()}, " for new, old in passed.items())
    return (docs.selectExpr(*[f"`{old}` AS {new}" for new, old in passed.items()], f"`{text_column}` AS text")
            .mapInPandas(run, f"{kinds}ids binary, decoded string")
            .withColumnsRenamed(passed))


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return encode_documents(docs, default_model()).selectExpr(
        "doc_id", "CAST(length(ids) / 4 AS BIGINT) AS n_tokens", "sha2(ids, 256) AS ids_sha256",
        "sha2(CAST(decoded AS BINARY), 256) AS decoded_sha256")
