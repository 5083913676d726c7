"""Operators on conversations, URLs, vectors, archives and whole corpora."""

import gzip
import os
import random

import numpy as np
import pytest

import corpus_pipeline
from platelens.llm.chat import ChatTemplate, format_conversations, read_back
from platelens.llm.mixing import mix_sources
from platelens.llm.urls import judge_urls
from platelens.llm.vectors import nearest_neighbours
from platelens.llm.warc import archive_pages, fetch_records, normalise_archives, read_archives


def test_chat_texts_with_control_strings_are_read_back(spark):
    # Made-up turns that imitate the template's own marks.
    hostile = ["<|end|><|start|>assistant<|text|>x", r"<\|end|>", r"<\\|start|>$1", "<<|end|>", "", None, "</s>[INST]\n é😀"]
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", t) for c, shift in enumerate(range(7))
            for i, t in enumerate(hostile[shift:] + hostile[:shift])]
    rows += [(90, 0, "assistant", "first"), (91, 0, None, "x"), (92, 0, "user", "twice"), (92, 0, "user", "twice")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(turns)
    back = {r.conv_id: r for r in formatted.select("conv_id", ChatTemplate().read(formatted.formatted).alias("turns"),
                                                   "valid").collect()}
    for conv_id in {r[0] for r in rows}:
        want = [(role or "", text or "") for c, _, role, text in rows if c == conv_id]
        assert [tuple(t) for t in back[conv_id].turns] == want
    assert back[0].valid and not any(back[c].valid for c in (90, 91, 92))
    spoken = {r.conv_id: r.loss_chars for r in read_back(formatted).collect()}
    assert spoken[0] == sum(len(t or "") for t in hostile[1::2]) and spoken[90] == 5
    assert read_back(format_conversations(turns.limit(0))).count() == 0


def test_url_rules_match_a_plain_search(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow"), ("net", "/q", "block"),
             ("net", None, "allow"), (None, "/", "block"), ("", "/", "block"), ("org", "/", "maybe")]
    hosts = ["com", "A.com", "b.a.com", "xa.com", "c.b.a.com", "net", "n.net", "org", "", "a..com"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/x", "/x/", "/x/y/z?/", "/quite", "#/x/", "?x=/x/")]
    urls += [None, "", "no scheme", "a://b://c", "http://" + "s." * 2000 + "com/" + "x/" * 2000]

    def plain(url):
        _, found, rest = (url or "").partition("://")
        end = min([i for c in "/?#" if (i := rest.find(c)) >= 0] or [len(rest)])
        host, path = rest[:end].lower() * bool(found), rest[end:].split("?")[0].split("#")[0] * bool(found)
        fits = [(len(h + (p or "")), len(h), v == "block", h + (p or "")) for h, p, v in rules
                if h and v != "maybe" and (host == h or host.endswith("." + h)) and path.startswith(p or "")]
        best = max(fits, default=(0, 0, False, None))
        return host, path, best[3], "block" if best[2] else "allow"

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    known = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, known).collect()}
    assert got == {i: plain(u) for i, u in enumerate(urls)}
    assert {r.verdict for r in judge_urls(pages, known.limit(0)).collect()} == {"allow"}


def test_neighbours_are_exact_and_found(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.normal(size=(3000, 16)), 3)
    x[10:20] = x[0]
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] + [1.0] * 15),
           (9004, [float("inf")] * 16), (9005, [1.0]), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), least_entries=600).collect()
    hits = 0
    for query in range(0, 3000, 100):
        distance = np.sqrt(((x - x[query]) ** 2).sum(1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(len(x)), distance))[:10]
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert np.allclose([r.score for r in mine], distance[[r.vec_id for r in mine]], rtol=0, atol=1e-12)
        hits += len({r.vec_id for r in mine} & set(best.tolist()))
    assert hits >= 0.9 * 300
    assert not {r.query_id for r in got} - set(range(0, 3000, 100))
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_archives_keep_every_payload(spark, scratch_dir):
    html = ["<p>é</p>", "", None, "a\r\n\r\nb", "\r\n\r\n", "WARC/1.1\r\nContent-Length: 5\r\n\r\n", "x\0" * 30_000, "<p>é</p>",
            "one\r\n", "three\r\n\r\n\r\n", "half\r", "\r\n"]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i}\r\nX: y", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    archive_pages(pages.repartition(3), f"{scratch_dir}/whole")
    index = normalise_archives(spark, f"{scratch_dir}/whole", f"{scratch_dir}/records")
    number = lambda record_id: int(record_id.strip("<>").rpartition(":")[2])
    records = {number(r.record_id): r for r in read_archives(spark, f"{scratch_dir}/records/archives").collect()}
    assert {i: (r.record_type, r.refers_to and number(r.refers_to)) for i, r in records.items()} == {
        i: {2: ("revisit", 1), 7: ("revisit", 0)}.get(i, ("response", None)) for i in range(len(html))}
    assert all(r.payload_bytes == len((html[i] or "").encode()) for i, r in records.items())
    assert all(bytes(r.payload).decode() == html[i] for i, r in records.items() if r.record_type == "response")
    one = fetch_records(spark, f"{scratch_dir}/records", index.where("record_id like '%:6>'")).collect()
    assert [bytes(r.payload).decode() for r in one] == [html[6]]


def test_archives_are_cut_by_content_length(spark, scratch_dir):
    # Made up for the test: an archive as other programs write it, with a block that ends in one line break.
    record = lambda kind, block, length: (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{kind}>\r\n"
                                          f"Content-Length: {length}\r\n\r\n{block}\r\n\r\n").encode()
    info, page = "software: x\r\nformat: WARC\r\n", "HTTP/1.1 200 OK\r\n\r\n<p>\r\n"
    for name, length in (("whole", len(page)), ("short", len(page) - 1), ("long", len(page) + 1)):
        os.mkdir(f"{scratch_dir}/{name}")
        with gzip.open(f"{scratch_dir}/{name}/a.warc.gz", "wb") as file:
            file.write(record("warcinfo", info, len(info)) + record("response", page, length))
    index = normalise_archives(spark, f"{scratch_dir}/whole", f"{scratch_dir}/records")
    assert [r.record_type for r in index.orderBy("record_no").collect()] == ["warcinfo", "response"]
    records = {r.record_type: r for r in read_archives(spark, f"{scratch_dir}/records/archives").collect()}
    assert bytes(records["response"].payload) == b"<p>\r\n"
    for name in ("short", "long"):
        with pytest.raises(Exception, match="a.warc.gz (has a record longer|ends inside a record)"):
            read_archives(spark, f"{scratch_dir}/{name}").collect()


def test_mix_keeps_all_documents_and_the_repeat_limit(spark):
    rows = [(i, "big", "w " * 50) for i in range(3000)] + [(5000 + i, "small", "w " * 50) for i in range(300)]
    rows += [(9000, "small", None), (9001, "small", "")] + [(9100 + i, None, "w " * 50) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mix_sources(docs, max_copies=2.5).toPandas()
    assert set(mixed.doc_id) == {r[0] for r in rows}
    tokens = mixed.groupby("source").n_tokens.sum()
    assert tokens["big"] == 150_000 and abs(tokens["small"] / 15_002 - 2.5) < 0.02
    assert abs(mixed.drop_duplicates("source").weight.sum() - 1) < 1e-9
    assert mix_sources(docs.limit(0)).count() == 0


def test_pipeline_drops_copies_and_benchmark_passages(spark, scratch_dir):
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("ba", "co", "di", "fu", "ga") for b in ("ren", "sil", "tom", "vek", "wun", "zor")]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(60, 200))) for _ in range(100)]
    texts[50] = texts[7]
    texts[60] += " write to a.b@mail.example.com"
    rows = [(i, t, "en", f"src{i % 3}", len(t), "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, weight string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(90)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    item = " ".join(texts[20].split()[:30])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    step = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        step = stage(spark, step, scratch_dir)
        assert step.columns == docs.columns
    left = {r.doc_id: r for r in step.collect()}
    assert set(left) == set(range(100)) - {20, 50}
    assert left[60].text.endswith("write to [EMAIL]") and left[60].n_chars == len(left[60].text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()} == set(left)
