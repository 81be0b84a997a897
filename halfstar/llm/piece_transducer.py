"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The normaliser, the pieces and the byte fallback are compiled into arcs from text to
ids. Composed with an input they give a lattice over its characters, and the encoding is the path of
least total weight (the tropical semiring). In a unigram model an
arc weighs the piece's negative log probability. In a byte-pair model an arc's weight depends on
the piece before it: nothing if merging the two pieces' characters in the model's
order leaves both whole, infinity if not. Exactly one path is then free, and it is
the model's own segmentation, as merges that respect every border between two
pieces respect them all. Pair weights are found when first needed and remembered.
"""

from __future__ import annotations

import functools
import math
import re
import struct
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import read_table, tokenizer_file

SPACE = "▁"
KNOWN_CHUNKS, KNOWN_PAIRS = 250_000, 500_000
UNIGRAM, BPE = 1, 2
# How many last characters tell how long a piece can be.
TAIL = 3
FLOAT = struct.Struct("f")
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6


@functools.lru_cache(maxsize=1)
def character_map(packed: bytes) -> dict[str, str]:
    """What a model's packed normaliser replaces by what.

    It holds a trie of UTF-8 bytes as an array of 32-bit units, after its size, and then the replacements. A unit has the byte that
    leads to it in its low bits, a mark for a replacement, and the offset to what follows.
    """
    if not packed:
        return {}
    size = int.from_bytes(packed[:4], "little")
    units, replacements = np.frombuffer(packed[4 : 4 + size], dtype="<u4"), packed[4 + size :]
    after = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
    values = np.arange(1, 256, dtype=np.uint32)
    table, level = {}, [(b"", int(after(units[0])))]
    while level:
        deeper = []
        for first in range(0, len(level), 4096):
            some = level[first : first + 4096]
            places = np.array([place for _, place in some], dtype=np.uint32)[:, None] ^ values
            found = (places < len(units)) & (units[np.minimum(places, len(units) - 1)] & 0x800000FF == values)
            for node, value in np.argwhere(found).tolist():
                place = int(places[node, value])
                key, unit = some[node][0] + bytes([value + 1]), int(units[place])
                place ^= after(unit)
                deeper.append((key, place))
                if unit & 0x100:
                    start = int(units[place]) & 0x7FFFFFFF
                    table[key.decode()] = replacements[start : replacements.index(b"\0", start)].decode()
        level = deeper
    return table


def in_32_bits(x: float) -> float:
    return FLOAT.unpack(FLOAT.pack(x))[0]


def one_of(characters: set[str]) -> str:
    """A pattern for any of ``characters``, or for nothing."""
    return f"[{re.escape(''.join(sorted(characters)))}]" if characters else "(?!)"


class PieceTransducer:
    """Encodes and decodes with the pieces of a serialised model.

    The ids equal those of the library that reads such models, but for rare ties beside user-defined symbols in unigram models. It sums the weights of unigram paths in 32 bits, which can decide between
    paths of equal weight, so these are summed alike here, over whole texts.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.normaliser, self.kind = proto.normalizer_spec, proto.trainer_spec.model_type
        if self.kind not in (UNIGRAM, BPE) or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only unigram and byte-pair models with spaces before words can be compiled")
        pieces = proto.pieces
        self.scores = [p.score for p in pieces]
        usual = [p.score for p in pieces if p.type == NORMAL]
        self.unknown_weight = 10 - min(usual, default=0.0)
        symbols = {p.piece: i for i, p in enumerate(pieces) if p.type == USER_DEFINED}
        self.ids = {p.piece: i for i, p in enumerate(pieces) if p.type == NORMAL}
        self.symbols, self.symbol = symbols, re.compile("(" + ("|".join(map(re.escape, sorted(symbols, key=len, reverse=True))) or "(?!)") + ")")
        if self.kind == UNIGRAM:
            # Symbols compete with other pieces here, at a weight that nearly always wins. In a byte-pair model nothing merges with them.
            self.ids |= symbols
            for piece, i in symbols.items():
                self.scores[i] = in_32_bits(len(piece.encode()) * max([0.0, *usual]) - 0.1)
        self.map = character_map(self.normaliser.precompiled_charsmap)
        self.longest_key = max(map(len, self.map), default=0)
        self.mapped = re.compile(f"(?s:{one_of({k for k in self.map if len(k) == 1})}|.(?={one_of({k[1] for k in self.map if len(k) > 1})}))")
        self.ranks = {p: -self.scores[i] for p, i in self.ids.items()}
        self.texts = [p.piece for p in pieces]
        if self.kind == BPE:
            # Characters without a piece of their own can still merge into one, so they get ids past the last piece.
            for c in sorted({c for p in self.ids for c in p} - self.ids.keys()):
                self.ids[c] = len(self.texts)
                self.texts.append(c)
        self.unknown = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN)
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(pieces) if p.type == BYTE}
        self.outputs = [p.piece.replace(SPACE, " ").encode() if p.type in (NORMAL, USER_DEFINED) else b"" for p in pieces]
        self.outputs[self.unknown] = " ⁇ ".encode()
        for value, i in self.bytes.items():
            self.outputs[i] = bytes([value])
        self.chunks = self._borders()
        self.reach: dict[str, int] = {}
        for p in self.ids:
            self.reach[p[-TAIL:]] = max(len(p), self.reach.get(p[-TAIL:], 0))
        self.pairs: dict[tuple[int, int], float] = {}
        self.known: dict[str, bytes] = {}

    def _borders(self) -> re.Pattern:
        """Cuts a text where no piece of this vocabulary reaches across, so that no path is lost.

        These are borders before a space mark and between a letter and certain signs. The parts repeat far more often than whole texts do.
        """
        if self.kind == UNIGRAM or any(SPACE in p.lstrip(SPACE) for p in self.ids):
            return re.compile("(?s).+")
        after_letter = {b for p in self.ids for a, b in zip(p, p[1:]) if a.isalpha()}
        signs = re.escape("".join(c for c in "\n,.;:!?|)\"%$*&#" if c not in after_letter))
        ends = f"{SPACE}*[^\\W\\d_]+(?=[{signs}])|" if signs else ""
        return re.compile(f"{ends}{SPACE}*[^{SPACE}]+|{SPACE}+")

    def replaced(self, text: str) -> str:
        """``text`` after the character map, from left to right and the longest first."""
        out, at = [], 0
        for found in self.mapped.finditer(text):
            start = found.start()
            if start < at:
                continue
            for end in range(min(len(text), start + self.longest_key), start, -1):
                if (other := self.map.get(text[start:end])) is not None:
                    out += text[at:start], other
                    at = end
                    break
        return "".join([*out, text[at:]])

    def normalise(self, text: str) -> str:
        if self.map:
            # Every other part is a symbol, which stays as it is.
            parts = self.symbol.split(text) if self.symbols else [text]
            parts[::2] = map(self.replaced, parts[::2])
            given, text = text, "".join(parts)
        else:
            given = text
        spare = self.normaliser.remove_extra_whitespaces
        if spare:
            given = text = re.sub(" +", " ", text.lstrip(" "))
        if given and self.normaliser.add_dummy_prefix:
            text = " " + text
        space = SPACE if self.normaliser.escape_whitespaces else " "
        text = text.replace(" ", space)
        return text.rstrip(space) if spare else text

    def merged(self, text: str) -> list[str]:
        """The characters of ``text`` after all merges, best score and then leftmost first."""
        parts = list(text)
        rank = lambda k: self.ranks.get(parts[k] + parts[k + 1], math.inf)
        ranks = [rank(k) for k in range(len(parts) - 1)]
        while ranks and (best := min(ranks)) < math.inf:
            k = ranks.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del ranks[k]
            for near in range(max(0, k - 1), min(k + 1, len(ranks))):
                ranks[near] = rank(near)
        return parts

    def weight(self, before: int, piece: int) -> float:
        """What the arc of ``piece`` weighs after ``before``, which is -1 at the start and after a character without a piece."""
        if self.kind == UNIGRAM:
            return -self.scores[piece]
        pair = before, piece
        if (known := self.pairs.get(pair)) is None:
            parts = [self.texts[i] for i in pair if i >= 0]
            if len(self.pairs) >= KNOWN_PAIRS:
                self.pairs.clear()
            known = self.pairs[pair] = 0.0 if self.merged("".join(parts)) == parts else math.inf
        return known

    def shortest_path(self, text: str) -> list[int]:
        """The ids on the path of least weight through the lattice of ``text``."""
        ids, reach = self.ids, self.reach
        by_pairs = self.kind == BPE
        pairs, free = (self.pairs, 0.0) if by_pairs else (None, -math.inf)
        total, last, start = [0.0], [-1], [0]
        fallback = self.unknown_weight if self.kind == UNIGRAM else 0.0
        for end in range(1, len(text) + 1):
            best, by, since = math.inf, -1, end - 1
            for at in range(max(0, end - reach.get(text[max(0, end - TAIL) : end], TAIL - 1)), end):
                if (piece := ids.get(text[at:end])) is not None:
                    if pairs is None or (w := pairs.get((last[at], piece))) is None:
                        w = self.weight(last[at], piece)
                    if (w := total[at] + w if by_pairs else in_32_bits(total[at] + w)) < best:
                        best, by, since = w, piece, at
                        if best == free:
                            break
            if text[end - 1] not in ids and (by < 0 or not by_pairs) and (w := in_32_bits(total[end - 1] + fallback)) < best:
                best, by, since = w, -1, end - 1
            total.append(best)
            last.append(by)
            start.append(since)
        out: list[int] = []
        end = len(text)
        while end:
            if 0 <= last[end] < len(self.outputs):
                out.append(last[end])
            else:
                out += [self.bytes[b] for b in reversed(text[end - 1].encode())] if self.bytes else [self.unknown]
            end = start[end]
        return out[::-1]

    def encode(self, text: str) -> np.ndarray:
        text = self.normalise(text)
        if self.symbols and self.kind == BPE:
            parts = self.symbol.split(text)
            found = [array("i", [self.symbols[p]]).tobytes() if i % 2 else self._encode_part(p) for i, p in enumerate(parts)]
        else:
            found = [self._encode_part(text)]
        ids = np.frombuffer(b"".join(found), dtype=np.int32)
        if not self.bytes and (unknown := ids == self.unknown).any():
            # Unknown characters in a row are one unknown piece.
            ids = ids[~(unknown & np.concatenate([[False], unknown[:-1]]))]
        return ids

    def _encode_part(self, text: str) -> bytes:
        found, known = [], self.known
        for chunk in self.chunks.findall(text):
            if (ids := known.get(chunk)) is None:
                if len(known) >= KNOWN_CHUNKS:
                    known.clear()
                ids = array("i", self.shortest_path(chunk)).tobytes()
                if len(chunk) < 100:
                    known[chunk] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding put before it. Bytes that are no UTF-8 become U+FFFD."""
        text = b"".join(map(self.outputs.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.normaliser.add_dummy_prefix and text.startswith(" ") else text


@functools.lru_cache(maxsize=1)
def compiled(model: bytes) -> PieceTransducer:
    """The transducer of a model, kept with all it has learned while a Python worker lives."""
    return PieceTransducer(model)


def encoded(docs: DataFrame, model: bytes, decode: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ids (array), n_tokens and, if asked for, decoded, the text read back from the ids.

    A null or empty text has no ids and decodes to an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        transducer = compiled(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [transducer.encode(t or "") for t in part["text"].to_pylist()]
                sizes = np.fromiter(map(len, found), np.int32, len(found))
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                out = [part["id"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found))), pa.array(sizes)]
                if decode:
                    out.append(pa.array(map(transducer.decode, found), pa.string()))
                yield pa.RecordBatch.from_arrays(out, names=names)

    names = [id_col, "ids", "n_tokens"] + ["decoded"] * decode
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids array<int>, n_tokens int" + ", decoded string" * decode
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def read_model(tokenizers: str | None = None) -> bytes:
    with open(tokenizer_file("piece_bpe_32k.model", tokenizers), "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The piece ids of every document, and the text decoded from them."""
    return encoded(read_table(spark, data_dir, "documents"), read_model(tokenizers), decode=True)
