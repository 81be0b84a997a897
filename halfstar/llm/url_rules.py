"""Allow and block rules for URLs, looked up in sorted arrays of 64-bit digests.

A rule is a host, with all its subdomains, and the start of a path. The texts of all rules, and of their hosts, are
hashed and sorted into files in the folder that all executors share. A task maps these files into memory, so that
pages of them are read as needed, and lists may be larger than an executor's memory. A batch of URLs is looked up by
binary search over all its candidates at once. Digests may collide, so the stored text decides.

A URL has few candidates however long the list is: the suffixes of its host, and for those that have rules, its path
cut to the lengths that this host's rules have.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.session import shared_dir

ALLOW, BLOCK = "allow", "block"
SEED = 42  # that of Spark's xxhash64
ENTRY = pa.schema([("digest", pa.int64()), ("text", pa.string()), ("lengths", pa.list_(pa.int32())), ("verdict", pa.string())])


def host_of(url: str | Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark, hash sign or the end, in lower case; else empty."""
    return F.translate(_part_of(url, 1), ascii_uppercase, ascii_lowercase)


def path_of(url: str | Column) -> Column:
    """What follows the host, up to a question mark, hash sign or the end."""
    return _part_of(url, 2)


def _part_of(url: str | Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def _entries(rules: DataFrame) -> DataFrame:
    """(text, lengths, verdict): a rule's text has its verdict, a host's text the lengths of its rules' paths."""
    host, path = F.translate("host", ascii_uppercase, ascii_lowercase), F.coalesce("path", F.lit(""))
    of_rule = F.struct(F.concat(host, path).alias("text"), F.lit(None).cast("int").alias("length"), F.col("verdict").alias("verdict"))
    of_host = F.struct(host.alias("text"), F.char_length(path).alias("length"), F.lit(None).cast("string").alias("verdict"))
    both = rules.where("host is not null and verdict is not null").select(F.inline(F.array(of_rule, of_host)))
    return both.groupBy("text").agg(F.array_sort(F.collect_set("length")).alias("lengths"), F.max("verdict").alias("verdict"))


def write_digests(entries: DataFrame, folder: str) -> list[tuple[str, int, int]]:
    """Write (digest, text, lengths, verdict) to files in ``folder``, sorted by digest.

    Returns each file with its first digest and the length of its longest text that has lengths.
    """

    def write(batches: Iterable[pa.RecordBatch]):
        name = f"{folder}/{uuid.uuid4().hex}.arrow"
        first, longest, out = None, 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                store, path = pa.fs.FileSystem.from_uri(name)
                store.create_dir(path.rpartition("/")[0])
                first, out = batch["digest"][0].as_py(), pa.ipc.new_file(sink := store.open_output_stream(path), ENTRY)
            out.write_batch(pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(batch.columns, ENTRY)], schema=ENTRY))
            longest = max([longest, *(len(text) for text, lengths in zip(batch["text"].to_pylist(), batch["lengths"].to_pylist()) if lengths)])
        if out is not None:
            out.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"name": [name], "first": [first], "longest": [longest]})

    ordered = entries.select(*ENTRY.names).repartitionByRange("digest").sortWithinPartitions("digest")
    return sorted(map(tuple, ordered.mapInArrow(write, "name string, first long, longest long").collect()), key=lambda f: f[1])


class DigestArray:
    """Finds texts in the files that ``write_digests`` lists."""

    def __init__(self, files: list[tuple[str, int, int]]):
        self.firsts = np.array([first for _, first, _ in files], dtype=np.int64)
        self.longest = max([0, *(longest for *_, longest in files)])
        self.tables = [self._mapped(name) for name, *_ in files]
        self.digests = [table["digest"].to_numpy() for table in self.tables]

    @staticmethod
    def _mapped(name: str) -> pa.Table:
        store, path = pa.fs.FileSystem.from_uri(name)
        if store.type_name == "local":
            return pa.ipc.open_file(pa.memory_map(path)).read_all()
        return pa.ipc.open_file(store.open_input_file(path)).read_all()

    def find(self, texts: list[str]) -> dict[str, tuple[list[int], str | None]]:
        """The lengths and verdict of each of ``texts`` that is listed."""
        wanted = np.array([xxhash.xxh64_intdigest(t, SEED) for t in texts], dtype=np.uint64).view(np.int64)
        file_of, found = np.searchsorted(self.firsts, wanted, side="right") - 1, {}
        for number in np.unique(file_of[file_of >= 0]):
            table, digests = self.tables[number], self.digests[number]
            left = np.flatnonzero(file_of == number)
            at = np.searchsorted(digests, wanted[left])
            while len(left):
                hit = (at < len(digests)) & (digests[np.minimum(at, len(digests) - 1)] == wanted[left])
                left, at = left[hit], at[hit]
                rows = table.take(pa.array(at))
                # Another text may have the same digest; its neighbours are tried next.
                other = np.ones(len(left), dtype=bool)
                for i, (text, lengths, verdict) in enumerate(zip(*(rows[c].to_pylist() for c in ENTRY.names[1:]))):
                    if text == texts[left[i]]:
                        found[text], other[i] = (lengths, verdict), False
                left, at = left[other], at[other] + 1
        return found


def _suffixes(host: str, longest: int) -> list[str]:
    """The host and the domains above it, longest first, but for those longer than any in the list."""
    starts = [0, *(i + 1 for i in range(max(0, len(host) - longest - 1), len(host)) if host[i] == ".")]
    return [host[i:] for i in starts if len(host) - i <= longest]


def judge_urls(urls: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """(id, url) become (id, host, path, rule, verdict) by the (host, path, verdict) of ``rules``.

    A rule fits its host and all subdomains if the URL's path starts with the rule's. Of several, the longest text of
    host and path decides, then the longest host; of equal rules with both verdicts, the blocking one. URLs that no rule
    fits, and those that are null or have no ``://``, get the verdict ``otherwise`` and a null rule. Rules without a
    host or verdict are left out. Other columns of ``urls`` are ignored, and repeated rows are all judged.
    """
    entries = _entries(rules).withColumn("digest", F.xxhash64("text"))
    files = write_digests(entries, f"{shared_dir(urls.sparkSession)}/halfstar-llm/url-rules-{uuid.uuid4().hex}")

    def judge(batches: Iterable[pa.RecordBatch]):
        listed = DigestArray(files)
        for batch in batches:
            hosts, paths = batch["host"].to_pylist(), batch["path"].to_pylist()
            suffixes = {host: _suffixes(host, listed.longest) for host in set(hosts)}
            lengths = {text: entry[0] for text, entry in listed.find(list({s for some in suffixes.values() for s in some})).items() if entry[0]}
            suffixes = {host: [s for s in some if s in lengths] for host, some in suffixes.items()}
            tried = [[s + path[:n] for s in suffixes[host] for n in lengths[s] if n <= len(path)] for host, path in zip(hosts, paths)]
            verdicts = {text: entry[1] for text, entry in listed.find(list({t for some in tried for t in some})).items() if entry[1]}
            # Candidates with longer hosts come first, and max keeps the first of equally long ones.
            best = [max((t for t in some if t in verdicts), key=len, default=None) for some in tried]
            verdict = [otherwise if rule is None else verdicts[rule] for rule in best]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.string()), pa.array(verdict, pa.string())], names=["id", "host", "path", "rule", "verdict"])

    kind = urls.schema["id"].dataType.simpleString()
    parts = urls.select("id", host_of("url").alias("host"), path_of("url").alias("path"))
    return parts.mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string")
