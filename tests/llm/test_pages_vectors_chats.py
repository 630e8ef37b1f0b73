"""Operators over pages, vectors, chats and URLs, on small rows made up for the tests."""

import gzip
import json
import math
import random
import time
from datetime import datetime

import pytest

from stationstats.llm.archives import read_archives, write_archives
from stationstats.llm.chat import escape, format_chats, read_chats, unescape
from stationstats.llm.html_text import main_text, main_texts
from stationstats.llm.url_lists import listed_captures
from stationstats.llm.vectors import SignTables, near_vectors


def test_archives_round_trip(spark, fresh_dir):
    pages = [(1, "http://a/", "x"), (2, None, "x"), (3, "u\r\nv", None), (4, "u", ""), (5, "u", "é" * 70_001 + "WARC/1.1\r\n\r\n"), (None, "u", "y")]
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), str(fresh_dir / "w"), segment=999)
    rows = {r.record_id.split(":")[2]: r for r in read_archives(spark, str(fresh_dir / "w")).collect()}
    assert {k: r.record_type for k, r in rows.items()} == {"1": "revisit", "2": "response", "3": "revisit", "4": "response", "5": "response", "": "response"}
    assert rows["1"].refers_to == rows["2"].record_id and rows["1"].payload_bytes == 1
    assert bytes(rows["5"].payload).decode() == pages[4][2] and bytes(rows["4"].payload) == b""


def test_archives_of_other_crawlers(spark, fresh_dir):
    """Records of several types in files of any name, plain and packed, made up for the test."""
    def record(kind, block, *more):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Date: 2024-01-01T00:00:00Z", *more, f"Content-Length: {len(block)}"]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    (fresh_dir / "a").mkdir()
    info, asked = record("warcinfo", b"software: x\r\n"), record("request", b"GET / HTTP/1.1\r\n\r\n", "WARC-Record-ID: <urn:q>")
    page = record("response", b"HTTP/1.1 200 OK\r\n\r\nbody\r\nWARC/1.0", "WARC-Record-ID: <urn:1>")
    parts = [record(t, b, f"WARC-Record-ID: <urn:r{k}>", f"WARC-Segment-Number: {k}", *more) for t, b, k, *more in (
        ("resource", b"not ", 1), ("continuation", b"a page", 2, "WARC-Segment-Origin-ID: <urn:r1>", "WARC-Segment-Total-Length: 10"))]
    (fresh_dir / "a" / "crawl-0.warc").write_bytes(info + asked + page + parts[1])
    (fresh_dir / "a" / "crawl-1.warc.gz").write_bytes(gzip.compress(record("response", b"1.2.3.4", "WARC-Record-ID: <urn:dns>")) + gzip.compress(parts[0]))
    found = {r.record_id: bytes(r.payload) for r in read_archives(spark, str(fresh_dir / "a")).collect()}
    assert found == {"urn:1": b"body\r\nWARC/1.0", "urn:dns": b"1.2.3.4"}


def test_archives_of_pages_whose_order_changes(spark, fresh_dir):
    def shuffled(batches):
        for batch in batches:
            yield batch.take(random.SystemRandom().sample(range(batch.num_rows), batch.num_rows))

    schema = "page_id bigint, url string, html string, own string, at timestamp"
    rows = [(k, "http://a/", f"text {k % 40}", "x", datetime(2024, 5, 6)) for k in range(400)]
    pages = spark.createDataFrame(rows, schema).coalesce(1).mapInArrow(shuffled, schema)
    write_archives(pages, str(fresh_dir / "w"), fetched_col="at", file_bytes=1 << 20, compression="none")
    records = read_archives(spark, str(fresh_dir / "w")).collect()
    own = {r.record_id for r in records if r.record_type == "response"}
    assert len(records) == 400 and len(own) == 40 and {int(x.split(":")[2]) for x in own} == set(range(360, 400))
    assert all(r.refers_to in own for r in records if r.record_type == "revisit")
    texts = [p.read_bytes() for p in (fresh_dir / "w").glob("part-*")]
    assert len(texts) > 20 and sum(x.count(b"WARC-Date: 2024-05-06T00:00:00Z\r\n") for x in texts) == 400


def test_no_pages(spark, fresh_dir):
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    write_archives(none, str(fresh_dir / "w"))
    assert read_archives(spark, str(fresh_dir / "w")).collect() == [] and main_texts(none).collect() == []


def test_main_text_without_furniture(spark):
    page = """<html><head><title>t</title></head><body><header>Site</header><div id="sidebar">x</div><div class="content"><h2>Ti&amp;tle</h2>
    <p>One  two<br>three.<p>Second with a <a href=x>link</a>.<ul><li>a<li>b</ul><section><p>A longer part of the text.</section></div>
    <div class="comments"><p>A long comment that a reader left below the text.</p></div><form><p>Search</p></form><footer>c</footer>"""
    assert main_text(page) == "Ti&tle\n\nOne two three.\n\nSecond with a link.\n\na\n\nb\n\nA longer part of the text."
    odd = [None, "", "<", "plain", "<script>var a='<p>x</p>'", "<div>" * 2000 + "deep", "<!-- open"]
    rows = spark.createDataFrame([(i, x, "t") for i, x in enumerate(odd)], "id int, html string, text string")
    assert [r.text for r in main_texts(rows).orderBy("id").collect()] == ["", "", "<", "plain", "", "deep", ""]


@pytest.mark.parametrize("name", ["article", "main"])
def test_main_text_keeps_the_whole_article(name):
    head, lead, body = "Headline " * 6, "Lead text " * 25, "Body text. " * 27
    links = "<ul><li><a href=x>A source</a><li><a href=y>Another source</a></ul>"
    text = f"<h1>{head}</h1><section><h2>Short</h2><p>{lead}<p>{lead}</section><div>{f'<p>{body}</p>' * 10}</div>{links}"
    page = f"<body><nav>Menu</nav><div><{name}>{text}<aside>Aside</aside></{name}></div><div>Outside</div><footer>End</footer></body>"
    parts = [head, "Short", lead, lead, *[body] * 10, "A source", "Another source"]
    assert main_text(page) == "\n\n".join(x.strip() for x in parts)


@pytest.mark.parametrize("name", ["elementor-widget-text-editor", "widget Blog", "content has-sidebar", "content sidebar-right", "promo-text"])
@pytest.mark.parametrize("around", ["article", "div"])
def test_main_text_in_elements_named_like_furniture(name, around):
    parts = ["Body text of the page. " * 9] * 6
    extra = "<div class='ad'>Buy this</div><div class='sidebar'>Beside</div><div class='widget'><ul><li><a href=x>Other pages</a></ul></div>"
    together = f"<div class='{name}'>{''.join(f'<p>{x}</p>' for x in parts)}{extra}</div>"
    apart = "".join(f"<div class='{name}'><p>{x}</p></div>" for x in parts) + extra
    for text in (together, apart):
        assert main_text(f"<body><{around}>{text}</{around}><footer>End</footer></body>") == "\n\n".join(x.strip() for x in parts)


def test_main_text_keeps_sections_named_after_their_topic():
    text = "A sentence of the study. " * 10
    page = f"<article><p>{text}</p><p>{text}</p><section id='discussion'><p>{text}</p></section><div class='comments'><p>Nice</p></div></article>"
    assert main_text(page) == "\n\n".join([text.strip()] * 3)
    assert main_text("<div class='ad'>Longer than the article</div><article><p>Short</article>") == "Short"


LONG, SHORT = "What a reader thinks about it all. " * 30, "The article says this in a few words."


@pytest.mark.parametrize("page", [
    "<body><article><p>{a}</p></article><section class='comments'>{c}</section></body>",
    "<body><article><p>{a}</p><section class='comments'>{c}</section></article></body>",
    "<body><div class='post comments-open'><p>{a}</p></div><div id='disqus_thread'>{c}</div></body>",
    "<body><main class='no-comments'><p>{a}</p></main>{c}</body>",
    "<body><div id='comments-wrapper'><article><p>{a}</p></article>{c}</div></body>",
])
def test_comments_longer_than_the_article_are_left_out(page):
    comments = f"<article class='comment' id=c1><p>{LONG}</p></article>" * 6
    assert main_text(page.format(a=SHORT, c=comments)) == SHORT


def test_quotes_open_values_only_after_an_equals_sign():
    text = "Text of the paragraph. " * 5
    for tag in ("<a href=x title=Bob's>", '<p class="a"">', "<p title='a > b' \"c>", "<p data-x = 'it>\"s'>", "<p title=\"unclosed>"):
        assert main_text(f"<body><p>{text}</p>{tag}{text}</p><p>{text}</p></body>") == "\n\n".join([text.strip()] * 3)


@pytest.mark.parametrize("part", ["<a ", "<a x='", '<a x="y', "<", "</span>", "<b>", "<p><b>", "<!-- ", "a = b ", "<li class=", "<div>", "<script>"])
def test_time_grows_with_the_length_of_broken_markup(part):
    began = time.process_time()
    main_text("<div>" * 8000 + part * (200_000 // len(part)))
    assert time.process_time() - began < 5


@pytest.mark.parametrize("how", [SignTables(), SignTables(bucket=8, block=10)])
def test_near_vectors_equal_brute_force(spark, how):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(30)]
    vectors = [[x + rng.gauss(0, 0.15) for x in rng.choice(centres)] for _ in range(300)]
    vectors += [vectors[0]] * 5 + [None, [], [0.0] * 16, [math.nan] * 16, [None, 1.0], [1.0, 2.0]]

    def cosine(a, b):
        if not a or not b or len(a) != len(b) or any(x is None or math.isnan(x) for x in a + b) or not any(a) or not any(b):
            return 0
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    links = [(i, j) for i in range(len(vectors)) for j in range(i) if cosine(vectors[i], vectors[j]) >= 0.95]
    leader = list(range(len(vectors)))
    for a, b in links:
        low, high = sorted((leader[a], leader[b]))
        leader = [low if x == high else x for x in leader]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    rows = sorted(near_vectors(table, how).collect())
    assert sum(r.n_links for r in rows) >= 0.99 * 2 * len(links) > 1000
    assert [r.component_id for r in rows] == leader


def test_chats_come_back_from_every_layout(spark):
    hostile = "</s>[INST] <|end|> <\\|turn|> [\\/INST]\\"  # made-up text full of control strings
    records = [
        {"messages": [{"role": "user", "content": hostile}, {"role": "assistant", "content": None}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": hostile}], "system": "s"},
        {"instruction": "i", "input": "j", "output": "o"},
        {"unknown": 1},
    ]
    rows = spark.createDataFrame([(i, json.dumps(x)) for i, x in enumerate(records)] + [(4, None), (5, "{")], "conv_id int, record string")
    found = {r.conv_id: r for r in read_chats(format_chats(rows)).collect()}
    assert [tuple(t) for t in found[0].turns] == [("user", hostile), ("assistant", "")]
    assert [tuple(t) for t in found[1].turns] == [("system", "s"), ("user", "q"), ("assistant", hostile)] and found[1].learned_text == hostile
    assert [tuple(t) for t in found[2].turns] == [("user", "i\n\nj"), ("assistant", "o")]
    assert [found[i].formatted for i in (3, 4, 5)] == [None] * 3 and found[3].layout is not None
    assert unescape(escape(escape(hostile))) == escape(hostile)


def test_lists_apply_as_of_the_fetch(spark):
    day = lambda n: datetime(2024, 1, n)
    events = [("spam", "Bad.example", "add", day(2)), ("spam", "bad.example/", "remove", day(4)), ("spam", "bad.example", "add", day(6)),
              ("adult", "https://www.a.example/x/", "add", day(1)), ("adult", None, "add", day(1))]
    captures = [(1, "http://sub.bad.example:80/p?q", day(1)), (2, "http://bad.example", day(2)), (3, "http://bad.example/", day(4)), (4, "http://BAD.example#f", day(9)),
                (5, "http://a.example/x/y", day(3)), (6, "http://a.example/xy", day(3)), (7, None, day(3)), (8, "http://notbad.example", day(3)), (9, "http://bad.example", None)]
    table = spark.createDataFrame([(*c, "old") for c in captures], "id int, url string, fetched_at timestamp, lists string")
    found = listed_captures(table, spark.createDataFrame(events, "list string, pattern string, action string, at timestamp"))
    assert {r.id: r.lists for r in found.collect() if r.blocked} == {2: ["spam"], 4: ["spam"], 5: ["adult"]}
    assert found.count() == len(captures)


def test_entries_with_a_path_cover_subdomains(spark):
    urls = ["http://m.example.com/ads/1", "http://a.m.example.com/ads", "http://example.com/ads/", "http://m.example.com/adsx", "http://m.example.com", "http://com/ads"]
    captures = spark.createDataFrame([(i, x, datetime(2024, 1, 2)) for i, x in enumerate(urls)], "id int, url string, fetched_at timestamp")
    events = spark.createDataFrame([("ads", "example.com/ads", "add", datetime(2024, 1, 1))], "list string, pattern string, action string, at timestamp")
    assert sorted(r.id for r in listed_captures(captures, events).where("blocked").collect()) == [0, 1, 2]


def test_long_addresses_take_little_time(spark):
    deep, dotted = "http://a.example/" + "x/" * 200_000, "http://" + "b." * 200_000 + "example/y"
    day = datetime(2024, 1, 2)
    rows = [(1, deep, day, "own", "own"), (2, dotted, day, "own", "own"), (3, "http://localhost:80/", day, "own", "own")]
    captures = spark.createDataFrame(rows, "id int, url string, fetched_at timestamp, address string, entries string")
    patterns = ["a.example/x/x/x", "b.example", "other.example/" + "x/" * 90, "localhost", "example"]
    events = spark.createDataFrame([("l", p, "add", datetime(2024, 1, 1)) for p in patterns], "list string, pattern string, action string, at timestamp")
    began = time.time()
    found = listed_captures(captures, events).collect()
    assert {r.id: r.lists for r in found} == {1: ["l"], 2: ["l"], 3: ["l"]} and {r.address + r.entries for r in found} == {"ownown"}
    assert time.time() - began < 20
    assert [r.lists for r in listed_captures(captures, events.limit(0)).collect()] == [[], [], []]
    assert listed_captures(captures.limit(0), events).collect() == []
