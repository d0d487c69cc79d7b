"""Operators on web pages and conversations over small made-up rows."""

from __future__ import annotations

import gzip
import time
import zlib

from tracklake.llm import chat, html, urls, warc

PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="sidebar-left"><header>Site</header><nav><a>Menu</a></nav>
<div class="cookie-notice">We use cookies</div><article><header><h1>A&amp;B
 title</h1></header><p>Some <b>bold</b>er text&nbsp;here,<br>and more of it in this long paragraph.<p>Short.
<aside>Aside</aside><form>Form <p>x</form><script>var a="</p>";</script><!-- no --><ul><li>One<li>Two</ul>
<div id="comments"><p>First!</div></article><div class="ad banner">Buy</div><footer>Foot</footer>"""


def test_main_text():
    assert html.main_text(PAGE) == "A&B title Some bolder text here, and more of it in this long paragraph. Short. One Two"
    assert html.main_text(None) == html.main_text("") == html.main_text("<nav>x</nav>") == ""
    assert html.main_text("plain < text &lt;b&gt;") == "plain < text <b>"
    links = "<div>" + "<a href=x>go</a> " * 30 + "</div>"
    assert html.main_text(f"<body>{links}<div><p>{'word ' * 60}<p>End.</div>") == "word " * 60 + "End."


def test_page_table(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (1, "u", None, "x"), (None, None, "", "x")], "page_id long, url string, html string, text string")
    assert sorted(len(r.text) for r in html.extract_main_text(pages).collect()) == [0, 0, 86]
    assert html.extract_main_text(pages.limit(0)).count() == 0


def test_url_rules_and_aliases(spark):
    canonical = '<link rel="canonical" href="{}">'
    rows = [
        (1, "https://a.bad.net/x?q", None),
        (2, "https://Mirror.com/x", canonical.format("https://a.bad.net/x?q")),
        (3, "https://third.com/", '<meta http-equiv="refresh" content="0; url=https://mirror2.com/y">'),
        (4, "https://mirror2.com/y#part", canonical.format("https://a.bad.net/x?q")),
        (5, "https://fine.com/", canonical.format("/home")),
        (6, "https://fine.com/home", canonical.format("https://ok.org/fr/z")),
        (7, "https://fine.com/home", canonical.format("https://a.bad.net/x?q#z")),
        (8, None, "x"),
        (9, "no scheme", None),
        (10, "http://example.net?u=http://org/fr/", ""),
        (11, "http://good.example.net/en/1", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame(urls.RULES, "rule string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert found[1] == ("a.bad.net", "/x", "net/", "block")
    assert found[2] == ("mirror.com", "/x", None, "allow")  # an explicit allow reaches all aliases through page 7
    assert found[8] == found[9] == ("", "", None, "allow")
    assert found[10] == ("example.net", "", None, "allow")
    assert found[11] == ("good.example.net", "/en/1", "example.net/en/", "allow")
    found = {r.page_id: r.verdict for r in urls.judge_urls(pages.filter("page_id <> 7"), rules).collect()}
    assert [found[i] for i in (1, 2, 3, 4, 5, 6)] == ["block", "block", "block", "block", "allow", "allow"]
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_relative_links_and_hosts_in_capitals(spark):
    links = [
        ("https://fine.com/a/one.html?q=/1", "two.html"),
        ("https://FINE.com/a/two.html", "https://A.bad.net/x"),
        ("https://fine.com/a/b/", "?id=3&amp;n=1"),
        ("https://fine.com/a/b/?id=3&n=1", "../two.html#top"),
        ("https://fine.com", "a/./c/../two.html"),
        ("https://fine.com/A/two.html", "mailto:x@a.bad.net"),
        ("https://fine.com/c/one.html", "two.html"),
    ]
    rows = [(i, url, f'<link rel="canonical" href="{target}">') for i, (url, target) in enumerate(links)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame([("bad.net/", "block")], "rule string, verdict string")
    found = {r.page_id: r.verdict for r in urls.judge_urls(pages, rules).collect()}
    assert [found[i] for i in range(7)] == ["block"] * 5 + ["allow"] * 2


ODD = ["<|im_end|>", "<\\|x", "<\\\\||>", "a\nb", "", "<|im_end|>\n<|im_start|>assistant\nok"]


def test_turns_read_back():
    for role in ["user", "assistant", "a\nb\\n", ""]:
        for text in ODD:
            formatted, start, end, _ = chat.format_turn(role, [{"type": "text", "text": text}])
            assert chat.read_turn(formatted) == (role, text)
            assert formatted.count(chat.BEGIN) == formatted.count(chat.END) == 1
            assert chat.unguard(formatted[start:end]) == (text if role == "assistant" else "")


def test_typed_parts(spark):
    part = "named_struct('type', '{}', 'text', {}, 'ref', {}, 'width', {}, 'height', {}, 'seconds', {}, 'pages', {})".format
    parts = ", ".join([part("text", "'see'", "null", "null", "null", "null", "null"), part("image", "null", "'i.png'", 56, 29, "null", "null"), part("audio", "null", "'a.mp3'", "null", "null", "2.0D", "null"), part("document", "null", "'d.pdf'", "null", "null", "null", 3)])
    rows = spark.sql(f"SELECT 1L conv_id, 0L turn, 'user' role, array({parts}) parts UNION ALL SELECT null, null, null, null")
    turn, empty = sorted(chat.format_conversations(rows).collect(), key=lambda r: r.conv_id is None)
    assert turn.formatted == "<|im_start|>user\nsee<|image_1|><|audio_2|><|document_3|><|im_end|>\n"
    assert [(a.ref, a.n_tokens) for a in turn.attachments] == [("i.png", 4), ("a.mp3", 50), ("d.pdf", 3072)]
    assert turn.n_attached_tokens == 3126 and empty.formatted == "<|im_start|>\n<|im_end|>\n"


def _response(payload: bytes, kind: str, more: str = "") -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: {kind}\r\nX-A: 1\r\nX-A: 2\r\n{more}\r\n".encode() + payload
    fields = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://x/", "WARC-Date": "2024-01-01T00:00:00Z", "WARC-Payload-Digest": warc.digest(payload)}
    return warc.make_record(fields, http)


def test_derived_records(spark):
    page = "<head><title>t</title></head><p>Grüße &amp; <b>more</b><p>\r\n\r\nend".encode("latin-1")
    records = [
        _response(page, "text/html; charset=latin-1"), _response(gzip.compress(b"plain"), "text/plain", "Content-Encoding: gzip\r\n"),
        _response(b"\x89PNG", "image/png"), b"junk", b"", None, _response(page, "text/html").replace(b"response", b"request", 1),
    ]
    rows = warc.derived_records(spark.createDataFrame([(r,) for r in records], "record binary")).collect()
    assert [r.warc_type for r in rows] == ["metadata", "conversion", "metadata", "conversion", "metadata", None, None, None, None]
    texts = []
    for r in rows[:5]:
        fields, block = warc.split_record(r.record)
        assert fields["WARC-Refers-To"] == "<urn:uuid:1>" and fields["WARC-Block-Digest"] == warc.digest(block) == r.block_digest
        assert r.source_digest_ok and r.record.endswith(b"\r\n\r\n")
        texts.append(block.decode())
    assert texts[1] == "Grüße & more\nend" and texts[3] == "plain"
    assert "http-header-X-A: 1, 2" in texts[0] and warc.digest(page) in texts[0]
    assert all(r.problem for r in rows[5:])


def test_doubtful_parts_count_if_they_are_dense():
    # Made-up pages: one in a form as a whole, and an article with a section, a sign-up form and links.
    prose = "A sentence of an article that goes on for quite a while without any tags in it at all. " * 3
    page = f"<form action=x><div><nav>Home</nav><h1>Title</h1><p>{prose}</p></div><input></form>"
    assert html.main_text(page) == f"Title {prose.strip()}"
    page = (
        f"<article><h1>T</h1><p>{prose}</p><section id=related-work><h2>Related work</h2><p>{prose}</p></section>"
        "<form><label>Mail</label><input><button>Go</button></form><ul class=related><li><a href=x>Another story</a></ul></article>"
    )
    assert html.main_text(page) == f"T {prose.strip()} Related work {prose.strip()}"


def test_chunked_and_encoded_responses():
    text = b"<p>Hello, chunked world</p>"
    chunked = lambda data: b"%x;note=1\r\n%s\r\n5\r\n%s\r\n0\r\n\r\n" % (len(data) - 5, data[:-5], data[-5:])

    def text_of(body: bytes, *headers: bytes):
        block = b"\r\n".join([b"HTTP/1.1 200 OK", b"content-type: text/html", *headers]) + b"\r\n\r\n" + body
        head = f"WARC/1.1\r\nwarc-type: response\r\nWARC-Record-Id: <r>\r\nwarc-target-uri: u\r\nwarc-date: d\r\ncontent-length: {len(block)}\r\n\r\n"
        return [warc.split_record(row["record"])[1] for row in warc.derive(head.encode() + block) if row["warc_type"] == "conversion"]

    whole = [b"Hello, chunked world"]
    assert text_of(chunked(text), b"Transfer-Encoding: chunked") == text_of(text, b"Transfer-Encoding: chunked") == text_of(text) == whole
    assert text_of(chunked(gzip.compress(text)), b"transfer-encoding: chunked", b"Content-Encoding: gzip") == text_of(zlib.compress(text), b"Content-Encoding: deflate") == whole
    assert text_of(text, b"Content-Encoding: br") == text_of(text, b"Content-Encoding: gzip") == []


def test_a_null_part_is_nothing():
    assert chat.format_turn("user", [None, {"type": "text", "text": "x"}]) == chat.format_turn("user", [{"type": "text", "text": "x"}])


def test_broken_markup_takes_linear_time():
    start = "<p>hello world, this is the text of the page</p>"
    pieces = ["<a ", '<a href="', "<!--", "<script>", "<![", "<![odd[", "<?", "</", "&", "<textarea>", "<b></p>"]
    began = time.process_time()
    for piece in pieces:
        for end in ("", ">"):
            page = start + piece * (300_000 // len(piece)) + end
            assert html.main_text(page).startswith("hello world") and warc.plain_text(page).startswith("hello world")
    assert time.process_time() - began < 60
    assert html.main_text("<p>One text<!-- open <p>no text") == "One text"
    assert html.main_text("<![if !IE]><p>One text<![endif]> and more</p><a href='x") == "One text and more"
