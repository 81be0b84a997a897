"""Token counts of a document's sections from one encoding of the whole document.

Encoding sections apart from each other changes the tokens at their borders. Here the
document is encoded once, each token is mapped to its place in the text, and a sorted
interval join counts the tokens between a section's borders. A token across a
border goes by an explicit rule: ``first`` gives it to the section that holds its first
byte, ``share`` splits it by bytes. Either way the counts of sections that cover a
text add up to the document's.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import read_table, tokenizer_file

# How the vocabulary's texts are cut before pairs of bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# What the pattern takes for white space, in runs so long that its look-ahead would run out of stack.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_RUN = re.compile(f"(?<![{WHITE}])[{WHITE}]{{1000,}}")


def read_ranks(path: str) -> dict[bytes, int]:
    """A byte-pair vocabulary from lines of a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TokenEncoder:
    """Encodes texts of any kind and length with a byte-pair vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The text's token ids. A run of white space is a piece of its own, but for its last character if a word follows."""
        parts, at = [], 0
        for run in LONG_RUN.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts += [self._ids(self.words, text[at : run.start()]), self._ids(self.whole, text[run.start() : end])]
            at = end
        return np.concatenate([*parts, self._ids(self.words, text[at:])])

    @staticmethod
    def _ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
        return encoding.encode_to_numpy(text, disallowed_special=())


def borders_to_counts(ends: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens lie before each border. ends: where each token ends, ascending."""
    edges = np.concatenate([[0], ends])
    if rule == "share":
        return np.interp(borders, edges, np.arange(len(edges)))
    return np.searchsorted(edges[:-1], borders).astype(float)


def line_starts(text: bytes) -> np.ndarray:
    """Where the lines of a text start; a line feed belongs to the line it ends."""
    after = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 10) + 1
    return np.concatenate([[0], after[after < len(text)]])


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], rule: str = "first", id_col: str = "doc_id", text_col: str = "text", starts_col: str | None = None) -> DataFrame:
    """A row per section: the document's id, section (from 0), start and end in code points, tokens, and doc_tokens.

    Sections start at the ascending code points in the array column
    ``starts_col`` and reach to the next start or the text's end; without that
    column they are lines. Text before the first start is counted in doc_tokens alone,
    and a document with an empty array has no row.
    A null or empty text has one empty section.
    """
    if rule not in ("first", "share"):
        raise ValueError(f"rule is {rule!r}, not 'first' or 'share'")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        encoder = TokenEncoder(shared.value)
        lengths = np.zeros(max(shared.value.values()) + 1, dtype=np.int64)
        lengths[list(shared.value.values())] = list(map(len, shared.value))
        for batch in batches:
            rows, spans, counts, totals = [], [], [], []
            given = batch["starts"].to_pylist()
            for i, text in enumerate(batch["text"].to_pylist()):
                text = text or ""
                raw = text.encode()
                at = np.concatenate([np.flatnonzero((np.frombuffer(raw, dtype=np.uint8) & 0xC0) != 0x80), [len(raw)]])
                borders = np.append(line_starts(raw) if given[i] is None else at[np.clip(np.array(given[i], dtype=np.int64), 0, len(text))], len(raw)).astype(np.int64)
                ends = np.cumsum(lengths[encoder.encode(text)])
                rows.append(np.full(len(borders) - 1, i))
                spans.append(np.searchsorted(at, np.stack([borders[:-1], borders[1:]])))
                counts.append(np.diff(borders_to_counts(ends, borders, rule)))
                totals.append(np.full(len(borders) - 1, len(ends)))
            if rows:
                rows, spans = np.concatenate(rows), np.concatenate(spans, axis=1)
                number = np.arange(len(rows)) - np.searchsorted(rows, rows)
                columns = [number, *spans, np.concatenate(counts), np.concatenate(totals)]
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(rows)), *map(pa.array, columns)], names=[id_col, "section", "start", "end", "tokens", "doc_tokens"])

    starts = F.col(starts_col).cast("array<long>") if starts_col else F.lit(None).cast("array<long>")
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), starts.alias("starts")).mapInArrow(run, f"`{id_col}` {kind}, section long, start long, end long, tokens double, doc_tokens long")


def count_line_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The tokens of every line of every document."""
    return count_tokens(read_table(spark, data_dir, "documents"), read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)))
