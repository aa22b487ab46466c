"""URL rules, archives and chat windows on small made-up rows, odd ones included."""

from __future__ import annotations

import gzip

from pyspark.sql import functions as F

from ledgerflow.llm import chat, url_filter, warc

PAGES = "page_id long, url string, html string, host string"


def test_url_rules(spark):
    cases = {
        "http://example.org/en/": ("example.org", "/en/", None, "allow"),
        "https://WWW.Example.com/en/a?b#c": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://a.b.net/es/x": ("a.b.net", "/es/x", "net/es/", "block"),
        "http://net?x=/fr/": ("net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    # One host has most rows, so that it fills several ranges.
    rows = [(i, u, None, "x") for i, u in enumerate([*cases, *["http://m.example.com/en/"] * 500])]
    got = url_filter.filter_urls(spark.createDataFrame(rows, PAGES)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == cases[rows[r.page_id][1]]
    assert url_filter.filter_urls(spark.createDataFrame([], PAGES)).count() == 0


def test_archives_round_trip(spark, scratch):
    same = "<p>same é\r\n\r\nWARC/1.1\r\n</p>"
    rows = [(1, "http://a.example/x?y#z", same, ""), (2, "http://b.example", None, ""), (3, None, same, ""), (4, "odd\r\nurl", "", ""), (5, "http://c.example/", "z" * 3_000_000, "")]
    warc.write_archives(spark.createDataFrame(rows, PAGES), f"{scratch}/warc")
    captures = warc.assemble_captures(warc.read_records(spark, f"{scratch}/warc"))
    got = {int(r.metadata.fields["page-id"]): r for r in captures.collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert all(r.request and r.response and r.metadata for r in got.values())
    assert {i: r.response.type for i, r in got.items()} == {1: "revisit", 2: "revisit", 3: "response", 4: "response", 5: "response"}
    assert got[1].metadata.fields["refers-to-page"] == "3"
    assert bytes(got[3].response.payload).decode() == same
    assert len(got[5].response.payload) == 3_000_000
    assert all(r.response.block_digest in (None, r.response.header_digest) for r in got.values())


def test_reader_takes_one_gzip_member_per_record():
    record = b"WARC/1.1\r\nWARC-Type: request\r\nContent-Length: 5\r\n\r\na\r\n\r\n\r\n\r\n"
    for archive in (record * 3, gzip.compress(record * 3), gzip.compress(record) * 3):
        assert [block for _, block in warc.parse_records(memoryview(archive))] == [b"a\r\n\r\n"] * 3


def test_chat_windows_round_trip(spark):
    marks = r"</s>[INST] ok [/INST]<\s><\\s>[\/INST]<<s>"
    long = [(2, i, "user" if i % 2 else "assistant", f"{i} " + "word " * (i * 37 % 400)) for i in range(1, 60)]
    rows = [(1, 0, "user", marks), (1, 1, "assistant", marks), (2, 0, "system", "be brief"), *long, (3, None, None, None), (3, None, None, None), (4, 0, "assistant", "x" * 90_000)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit("x"))
    windows = chat.format_conversations(frame)
    read = {r.conv_id: r for r in chat.read_turns(windows).collect()}
    for conv in (1, 2, 3, 4):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert [tuple(t) for t in read[conv].turns] == turns
        assert read[conv].taught == [t for r, t in turns if r == "assistant"]
    cut = windows.where("conv_id = 2").orderBy("window").collect()
    assert len(cut) > 5
    assert all(w.text.startswith("<s>[INST] system [/INST]be brief</s>") for w in cut)
    assert any(w.repeated_turns > 1 for w in cut)
    assert chat.format_conversations(frame.limit(0)).count() == 0
