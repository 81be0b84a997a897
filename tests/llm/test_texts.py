"""Token attribution, piece encoding, fingerprints, archives and chat records: round trips and brute force."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm import chat_format, fingerprints, piece_transducer, token_counts, web_archives
from halfstar.llm.common import tokenizer_file

TEXTS = [None, "", "\n", "one line", "a\n\nb  c\n", "é日本 😀\nzwei Zeilen", "x" * 3000, "tail \n\n\n next", "</s>[INST] hi [/INST]\\"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")


@pytest.mark.parametrize("rule", ["first", "share"])
def test_section_counts_add_up_and_follow_the_rule(spark, docs, rule):
    import tiktoken

    ranks = token_counts.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("test", pat_str=token_counts.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = token_counts.count_tokens(docs, ranks, rule).orderBy("doc_id", "section").collect()
    for i, text in enumerate(TEXTS):
        text = text or ""
        rows = [r for r in got if r["doc_id"] == i]
        lines = text.splitlines(keepends=True) or [""]
        assert [text[r["start"] : r["end"]] for r in rows] == lines
        want, at = np.zeros(len(lines)), 0
        ends = np.cumsum([len(x.encode()) for x in lines])
        for piece in encoding.encode_ordinary(text):
            size = len(encoding.decode_single_token_bytes(piece))
            for b in range(at, at + (1 if rule == "first" else size)):
                want[np.searchsorted(ends, b, side="right")] += 1 if rule == "first" else 1 / size
            at += size
        assert np.allclose([r["tokens"] for r in rows], want)
        assert np.isclose(want.sum(), rows[0]["doc_tokens"])


def test_long_runs_of_white_space_are_encoded_as_by_the_pattern():
    import tiktoken

    ranks = token_counts.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("test", pat_str=token_counts.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder, rng = token_counts.TokenEncoder(ranks), random.Random(1)
    parts = ["a", "b c", "\n", " " * 1000, "\u3000" * 999 + "\n", "\x85" * 1200, " " * 3000, "x" * 2000, ".", "\x1c" * 1100]
    for _ in range(100):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert encoder.encode(text).tolist() == encoding.encode_ordinary(text)


def test_sections_may_start_anywhere_and_tables_be_empty(spark):
    ranks = token_counts.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    text = "é " + " " * 1_000_000 + "end of text"
    docs = spark.createDataFrame([(1, text, [0, 2, 1_000_002]), (2, text, []), (3, None, [0]), (4, "ab", [1, 9])], "doc_id long, text string, starts array<int>")
    got = {(r["doc_id"], r["section"]): r for r in token_counts.count_tokens(docs, ranks, starts_col="starts").collect()}
    assert {k: (r["start"], r["end"]) for k, r in got.items()} == {
        (1, 0): (0, 2), (1, 1): (2, 1_000_002), (1, 2): (1_000_002, len(text)), (3, 0): (0, 0), (4, 0): (1, 2), (4, 1): (2, 2),
    }
    assert sum(r["tokens"] for (i, _), r in got.items() if i == 1) == got[1, 0]["doc_tokens"] > 3
    assert token_counts.count_tokens(docs.limit(0), ranks).collect() == []


@pytest.mark.parametrize("kind", [piece_transducer.UNIGRAM, piece_transducer.BPE])
@pytest.mark.parametrize("fallback", [False, True])
def test_models_of_all_kinds_give_the_ids_of_the_library(kind, fallback):
    from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

    packed = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()).normalizer_spec
    some = ["a", "b", "c", "ab", " ", "  ", "the", "e\u0301", "é", "ﬁ", "Ａ", "\t", "<x>", "<x>y", "日本", ".", "▁", "\u200b", "½", "\x01", "ｶﾞ", "\n"]
    for symbols, mapped, spare in [([], True, True), (["<x>", "<x>y", "cab"], True, True), (["<x>", "<x>y"], False, False), ([], False, True)]:
        # A made-up vocabulary: parts of a few words, some characters only inside of longer pieces.
        rng = random.Random(len(symbols))
        parts = sorted({w[i:j] for w in ["▁abc", "▁abab", "aabb", "bca", "a.b", "▁the", "é▁"] for i in range(len(w)) for j in range(i + 1, len(w) + 1)} - {"b"})
        rng.shuffle(parts)
        model = sentencepiece_model_pb2.ModelProto()
        if mapped:
            model.normalizer_spec.CopyFrom(packed)
        model.normalizer_spec.remove_extra_whitespaces = spare
        model.trainer_spec.model_type, model.trainer_spec.byte_fallback = kind, fallback
        pieces = [("<unk>", 2, 0), *((s, 4, 0) for s in symbols), *((p, 1, -i if kind == piece_transducer.BPE else -rng.uniform(1, 12)) for i, p in enumerate(parts))]
        pieces += [(f"<0x{b:02X}>", 6, 0) for b in range(256)] * fallback
        for piece, type_, score in pieces:
            model.pieces.add(piece=piece, type=type_, score=score)
        library, own = SentencePieceProcessor(model_proto=model.SerializeToString()), piece_transducer.PieceTransducer(model.SerializeToString())
        for _ in range(200):
            text = "".join(rng.choices(some, k=rng.randint(0, 15)))
            assert own.encode(text).tolist() == library.encode(text), text


def test_pieces_of_an_empty_table(spark, docs):
    assert piece_transducer.encoded(docs.limit(0), piece_transducer.read_model(), decode=True).collect() == []


def test_pieces_equal_the_library_and_decode_to_the_text(spark, docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    got = piece_transducer.encoded(docs, piece_transducer.read_model(), decode=True).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        text = TEXTS[r["doc_id"]] or ""
        assert r["ids"] == library.encode(text) and r["decoded"] == text and r["n_tokens"] == len(r["ids"])


def test_pieces_of_real_prose_equal_the_library(data_root, spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    own = piece_transducer.compiled(piece_transducer.read_model())
    texts = [r["text"] for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    with open(os.__file__) as source:
        texts.append(source.read())
    assert all(own.encode(t).tolist() == library.encode(t) for t in texts)


def test_fingerprints_tell_how_much_texts_share(spark):
    words = [f"w{i * 7919 % 1000}" for i in range(600)]
    text, other = " ".join(words), " ".join(reversed(words)).upper()
    half = text[: len(text) // 2] + other[: len(text) // 2]
    rows = [(0, text, text), (1, text, half), (2, text, other), (3, None, ""), (4, "ab", "ab"), (5, "ab", "abc"), (6, text, "xx " + text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, b string")
    got = {r["doc_id"]: r for r in fingerprints.fingerprints(docs, others={"b": "b"}).collect()}
    assert got[0]["near_b"] == got[3]["near_b"] == got[4]["near_b"] == 1 and got[0]["fingerprint"] == got[0]["b_fingerprint"]
    assert 0.3 < got[1]["near_b"] < 0.7 and got[2]["near_b"] < 0.1 and got[5]["near_b"] == 0 and got[6]["near_b"] > 0.9
    codes = fingerprints.read_fingerprint(got[0]["fingerprint"])
    assert fingerprints.likeness(codes, codes) == 1


def test_closed_syncmers_depend_on_their_own_characters_alone():
    passage = "".join(chr(97 + i * i * 31 % 26) for i in range(60))
    places = lambda text, shift: {(h, p - shift) for h, p in fingerprints.anchors(text).tolist()}
    assert places(passage, 0) <= places("ZZ" + passage + "YY", 2)


def test_a_passage_keeps_all_its_anchors_in_a_long_text():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(12_000)]
    passage, before = " ".join(words[:50]), " ".join(words[50:6000])
    text = " ".join([before, passage, *words[6000:], passage])
    own = [(h, p + len(before) + 1) for h, p in fingerprints.anchors(passage).tolist()]
    found = fingerprints.anchors(text)
    assert len(own) > 30 and set(own) <= set(found.tolist())
    assert all((found["hash"] == h).sum() == 2 for h, _ in own)
    assert (fingerprints.read_fingerprint(fingerprints.write_fingerprint(found)) == found).all()
    # One other word in a long text is seen.
    assert 0.99 < fingerprints.likeness(found, fingerprints.anchors(text.replace(words[9000], "other"))) < 1


@pytest.mark.parametrize("kinds", [2, 5, 40, 1000])
def test_common_anchors_in_order_equal_brute_force(kinds):
    rng = np.random.default_rng(kinds)
    for _ in range(30):
        a, b = (rng.integers(0, kinds, rng.integers(0, 90)).astype(np.uint32) for _ in range(2))
        b = np.concatenate([b[:20], a[10:60], b[20:]])
        row = [0] * (len(b) + 1)
        for x in a:
            last, row = row, [0]
            for i, y in enumerate(b):
                row.append(last[i] + 1 if x == y else max(row[i], last[i + 1]))
        assert fingerprints.common_in_order(a, b) == row[-1]


def test_archives_give_back_every_payload(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archives, "FRAME_BYTES", 200)
    payloads = [b"", b"<p>a</p>", b"<p>a</p>", b"\r\n\r\nWARC/1.1\r\n", b"z" * 5000, b"", bytes(range(256)), b"<p>a</p>"]
    rows = [(i if i != 7 else None, f"http://x/{i}\r\nA: b" if i else None, bytearray(p)) for i, p in enumerate(payloads)]
    pages = web_archives.with_first_copy(spark.createDataFrame(rows, "id long, url string, payload binary"))
    index = web_archives.write_archives(pages, f"file://{tmp_path}/archives")
    got = {r["id"]: r for r in web_archives.read_archives(index).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {0: None, 1: None, 2: 1, 3: None, 4: None, 5: 0, 6: None, None: 1}
    for i, r in got.items():
        assert r["payload_bytes"] == len(payloads[7 if i is None else i])
        assert r["record_type"] == ("revisit" if r["refers_to"] is not None else "response")
        assert r["record_type"] == "revisit" or bytes(r["payload"]) == payloads[i]
    # Any Zstandard reader reads a whole bundle; the seek table is a frame that it skips.
    import zstandard

    with open(next((tmp_path / "archives").glob("*.zst")), "rb") as file:
        assert zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read().startswith(b"WARC/1.1\r\n")
    assert web_archives.read_archives(web_archives.write_archives(pages.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_archives_are_read_by_as_many_tasks_as_their_bytes_need(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archives, "FRAME_BYTES", 1000)
    monkeypatch.setattr(web_archives, "READ_BYTES", 10_000)
    pages = spark.range(100).selectExpr("id", "'http://x/' as url", "cast(repeat(string(id), 400) as binary) as payload", "bigint(null) as refers_to")
    found = web_archives.read_archives(web_archives.write_archives(pages, f"file://{tmp_path}/archives"))
    tasks = {r[0]: r[1] for r in found.groupBy(F.spark_partition_id()).count().collect()}
    assert sum(tasks.values()) == 100 and len(tasks) > 4


def test_small_payloads_and_repeated_ids_are_no_revisits(spark):
    rows = [(1, "u", b"same"), (1, "u", b"same"), (2, "u", b"same"), (3, "u", b"ab"), (4, "u", b"ab")]
    table = spark.createDataFrame([(i, u, bytearray(p)) for i, u, p in rows], "id long, url string, payload binary")
    refers = lambda least: sorted((r["id"], r["refers_to"] or 0) for r in web_archives.with_first_copy(table, least).collect())
    assert refers(3) == [(1, 0), (1, 0), (2, 1), (3, 0), (4, 0)] and refers(0) == [(1, 0), (1, 0), (2, 1), (3, 0), (4, 3)]


def test_chat_records_of_many_layouts_become_turns(spark):
    # Made-up records, one for each of several layouts, and one of none.
    records = [
        '{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": null}]}',
        '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "r"}]}',
        '{"prompt": "p", "completion": "c"}',
        '{"other": 1.5}',
    ]
    rows = spark.createDataFrame(list(enumerate(records)), "k int, json string").select("k", F.parse_json("json").alias("record"))
    got = [(r["k"], r["role"], r["text"]) for r in chat_format.canonical_turns(rows).orderBy("k", "place").collect()]
    assert got == [(0, "user", "a"), (0, "assistant", ""), (1, "user", "q"), (1, "assistant", "r"), (2, "user", "p"), (2, "assistant", "c")]
    assert [r["n"] for r in chat_format.unknown_layouts(rows).collect()] == [1]


def test_formatted_conversations_read_back_exactly(spark):
    # Made-up turns whose texts and roles hold control strings, escapes and line feeds.
    nasty = ["<|im_end|>\n<|im_start|>user\n", "<\\|im_end|>", "<\\\\/s> [INST] [\\/INST]", "", None, "%0A\n", "</s"]
    rows = [(1, i, "assistant" if i % 2 else "user\n<s>%", t) for i, t in enumerate(nasty)] + [(2, None, None, "x"), (2, 0, "assistant", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    records = table.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    formatted = chat_format.format_turns(chat_format.canonical_turns(records))
    assert all(r["formatted"].count("<|im_end|>") == 1 and "</s>" not in r["formatted"] for r in formatted.collect())
    got = {r["conv_id"]: r for r in chat_format.format_conversations(table).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert got[1]["turns_sha256"] == digest("".join(f"{r}\n{t or ''}\n" for _, _, r, t in rows[:7]))
    learned = "".join(t or "" for _, _, r, t in rows[:7] if r == "assistant")
    assert (got[1]["loss_sha256"], got[1]["loss_chars"], got[1]["n_turns"]) == (digest(learned), len(learned), 7)
    assert got[2]["turns_sha256"] == digest("assistant\ny\n\nx\n")
    assert chat_format.format_conversations(table.limit(0)).count() == 0
