"""Round trips of chat text, archives, token ids and shards, and the text of pages. All content is made up."""

import gzip
import os
import random
import time
import zlib
from itertools import product

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dwellstat.llm import bpe, chat, main_text, shards, warc

TURNS = "conv_id long, turn long, role string, text string, formatted string"


def test_chat_round_trip(spark):
    pieces = ["</s>", "<s>", "[INST]", "[/INST]", "\\", "<\\/s>", "[\\\\INST]", "<", "/s>", "a", "\n", " ", "é"]
    rng = random.Random(3)
    rows = [(i // 6, i % 6, rng.choice(["user", "assistant", "a b\n</s>", None]), rng.choice([None, "".join(rng.choices(pieces, k=8))]), "x")
            for i in range(300)] + [(None, None, None, None, None)]
    out = chat.format_conversations(spark.createDataFrame(rows, TURNS))
    got = {r["conv_id"]: r for r in out.withColumn("turns", chat.parse_turns(F.col("formatted"))).collect()}
    assert len(got) == 51
    for key, r in got.items():
        want = [(role or "", text or "") for k, _, role, text, _ in rows if k == key]
        assert [(t["role"], t["text"]) for t in r["turns"]] == want and r["n_turns"] == len(want)
        learnt = [r["formatted"][s["start"]:s["start"] + s["length"]] for s in r["loss_spans"]]
        unescaped = [t["text"] for t in r["turns"] if t["learnt"]]
        assert len(learnt) == len(unescaped) and all(a == b or "\\" in a for a, b in zip(learnt, unescaped))
    assert chat.format_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_archives_round_trip(spark, scratch, monkeypatch):
    same = "the same page, " * 20
    long = "<p>ünï\r\n\r\ncode</p>" * 9000  # several segments and chunks
    rows = [(7, "http://a/ b\r\n", same), (3, None, same), (9, "u", same), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (5, "u", long), (5, "u", long)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/w")
    got = warc.read_archives(spark, f"{scratch}/w").collect()
    assert len(got) == len(rows) and all(r["complete"] for r in got)
    by = {int(r["key"]): r for r in got}
    assert [by[k]["record_type"] for k in (3, 7, 9, 1, 2, 4)] == ["response", "revisit", "revisit", "response", "response", "response"]
    assert by[7]["refers_to"] == "3" and by[7]["payload_bytes"] == len(same) and by[7]["payload"] is None
    assert by[5]["payload"].decode() == long and by[4]["payload"] == b"" and by[3]["payload"].decode() == same


def test_broken_segments_are_reported():
    parts = list(warc.records_of(1, "u", b"x" * 200_000, "d", None, "2024-05-01T12:00:00Z"))
    assert len(parts) > 2 and "WARC-Segment-Total-Length" in parts[-1]
    data = (warc.GAP.join([*parts, ""])).encode()
    fields = [f for f, _ in warc.parse(zlib.compress(data, wbits=31) + zlib.compress(data, wbits=31))]
    assert [f.get("WARC-Segment-Number") for f in fields] == [str(n + 1) for n in range(len(parts))] * 2
    assert all({"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= f.keys() for f in fields)


def test_archive_files_are_bounded(spark, scratch):
    """Records carry the fields that every reader expects, and no file holds more than its share of them."""
    rows = [(i, "u", f"<p>page {i}</p>" * (9000 if i % 500 == 0 else 2)) for i in range(2500)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{scratch}/w")
    files = [gzip.decompress(open(f"{scratch}/w/{f}", "rb").read()) for f in os.listdir(f"{scratch}/w") if f.endswith(".gz")]
    records = [[f for f, _ in warc.parse(data)] for data in files]
    assert sum(map(len, records)) > 2500 and max(map(len, records)) <= warc.RECORDS_PER_FILE
    assert max(map(len, files)) <= warc.FILE_BYTES + 1000 * warc.RECORDS_PER_FILE
    assert all(f["Content-Type"] == "application/http; msgtype=response" for some in records for f in some if f["WARC-Type"] != "continuation")
    assert {r["key"] for r in warc.read_archives(spark, f"{scratch}/w").where("complete").select("key").collect()} == {str(i) for i in range(2500)}


def test_token_ids_equal_the_reference_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    own, theirs = bpe.Codec(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    rng = random.Random(8)
    texts = ["", None, " ", "it's WE'LL", "<|endoftext|>a<|startoftext|>", "ΣΑΣ İ ǅ é", "a" * 60, "1½² 漢字", "--!!??"]
    texts += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz' .!1\n<>|ßé", k=200)) for _ in range(200)]
    for text, (ids, decoded) in zip(texts, own.round_trip(texts)):
        want = theirs.encode(text or "", add_special_tokens=False).ids
        assert [int(i) for i in ids.split()] == want
        assert decoded == theirs.decode(want, skip_special_tokens=False)
    rows = spark.createDataFrame([(1, "Hello world"), (1, None)], "doc_id long, text string")
    back = rows.withColumn("ids", bpe.encoder(spark)("text")).withColumn("back", bpe.decoder(spark)("ids")).collect()
    assert back[0]["back"] == "hello</w> world</w>" and back[1]["ids"] == [] and back[1]["back"] == ""
    assert [(r["doc_id"], r["ids"]) for r in bpe.encode_rows(rows).collect()] == [(r["doc_id"], r["ids"]) for r in back]
    assert [r["n_tokens"] for r in bpe.round_trip_digests(rows).collect()] == [2, 0]


def test_forgotten_words_change_nothing(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    texts = [f"word{i} other{i}" for i in range(50)]
    own = bpe.Codec(open(path, encoding="utf-8").read())
    want = list(own.round_trip(texts))
    monkeypatch.setattr(bpe, "KEPT_WORDS", 5)
    monkeypatch.setattr(bpe, "CHUNK_CHARS", 30)
    assert list(own.round_trip(texts)) == want


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_by_single_steps(dimensions, bits):
    cells = list(product(range(1 << bits), repeat=dimensions))
    places = shards.hilbert_positions(dimensions, bits)
    path = [c for _, c in sorted(zip(places, cells))]
    assert sorted(places) == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(path, path[1:]))


def test_shards_are_even_and_gapless(spark, scratch):
    rows = [(i, None if i % 7 == 0 else "x" * (i % 50), "en" if i % 3 else None, i % 50, "taken") for i in range(500)] + [(1, "x", "en", 1, "")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, shard string")
    placed = shards.hilbert_shards(docs, ["n_chars", "lang"])
    pdf = placed.toPandas()
    sizes = pdf.groupby("shard")["slot"].agg(["count", "max", "nunique"])
    assert len(pdf) == 503 and len(sizes) == 24 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    one = pdf[pdf["doc_id"] == 8].iloc[0]
    assert one["size"] == 16 and one["text_crc32"] == zlib.crc32(b"x" * 8)
    assert shards.hilbert_shards(docs.limit(0), ["n_chars", "lang"]).count() == 0


def test_filters_skip_shards(spark, scratch):
    """Written shards hold few languages and a narrow range of lengths each, so a filter on either skips most files."""
    rng = random.Random(1)
    rows = [(i, "x", rng.choice("abcd"), rng.randrange(1000)) for i in range(4800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
    shards.write_shards(docs, shards.hilbert_shards(docs, ["n_chars", "lang"]), f"{scratch}/s")
    kept = spark.read.parquet(f"{scratch}/s").toPandas()
    assert sorted(kept["doc_id"]) == list(range(4800)) and kept["shard"].nunique() == 24
    by_shard = kept.groupby("shard")
    assert by_shard["lang"].nunique().mean() <= 2
    assert (by_shard["n_chars"].max() - by_shard["n_chars"].min()).mean() < 500


PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var a="<p>no</p>"</script></head><body><div class="site-header"><h1>Site</h1></div>
<nav><ul><li><a href="/">Home</a></li><li><a href="/b">Other</a></li></ul></nav><div class="cookie-notice"><p>We use cookies, as all do.</p></div>
{open}<h2>A headline</h2><p>First&nbsp;text &amp; more<br>of it, <b>bold</b>ly said here.<p>A second paragraph, which ends only with the article.{close}
<section id="comments"><p>What a fine article, thank you very much for it.</p></section><form><p>Sign up now for our letters.</p></form><footer>&copy; us</footer>"""
TEXT = "A headline First text & more of it, boldly said here. A second paragraph, which ends only with the article."


def test_main_text_with_and_without_named_article(spark):
    named = PAGE.format(open="<article>", close="</article>")
    rows = [(i, "u", named) for i in range(30)] + [(40, "u", PAGE.format(open="<div>", close="</div>")), (41, None, None), (42, "", "<p"), (43, "u", "")]
    out = {r["page_id"]: r for r in main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[0]["text"] == out[40]["text"] == TEXT and out[0]["n_chars"] == len(TEXT)
    assert out[41]["text"] == "" == out[43]["text"] and len(out) == 34
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.main_texts(none).count() == 0


def test_viterbi_finds_the_best_path():
    import numpy as np
    rng = np.random.default_rng(0)
    for _ in range(20):
        rows, weights, moves = rng.normal(size=(6, 4)), rng.normal(size=(4, 2)), rng.normal(size=(2, 2))
        score = lambda path: sum((rows @ weights)[i, p] for i, p in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))
        assert np.isclose(score(main_text.decode(rows, weights, moves)), max(map(score, product((0, 1), repeat=6))))




def test_pages_with_unclosed_tags_take_seconds():
    started = time.process_time()
    for start in ("<a", "<a ", "<", "<!", "<a '", '<p x="'):
        main_text.blocks_of("<p>text</p>" + start * (1_000_000 // len(start)))
    assert time.process_time() - started < 120


def test_text_behind_the_last_tag():
    texts = lambda html: [b[0] for b in main_text.blocks_of(html)]
    assert texts("<p>one</p>two <b") == ["one", "two <b"]
    assert texts("<p>one</p>two <!-- three") == ["one", "two"]
    assert texts("<p>one<!-- two > three") == ["one"]
    assert texts("<p>one<script>if (a > b) c") == ["one"]
    assert texts("plain") == ["plain"] and texts("") == []


def test_articles_may_say_that_they_take_remarks():
    roles = lambda html: {text: role for text, _, role, _ in main_text.blocks_of(html)}
    page = '<body class="comments-open"><article class="post comments-closed"><p>story</p></article><div class="comments"><p>reply</p></div></body>'
    assert roles(page) == {"story": "article", "reply": "remarks"}
    assert roles('<article class="comment"><p>reply</p></article>') == {"reply": "remarks"}
