"""Token ids against the tokenizer itself, archives as round trips, page texts."""

import gzip
import os
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from duescope.llm import bpe, html_extraction, warc

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("common_words", [5, 250_000])
def test_ids_and_text_equal_the_tokenizers(spark, odd_docs, no_docs, common_words):
    special = spark.createDataFrame([(77, "It's x<|endoftext|>y <|startoftext|> e\u0301 \u00a0 a\u2003b 'S 12ab!?")],
                                    "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(special)
    tokenizer = Tokenizer.from_file(WORD_BPE)
    expected = []
    for r in docs.collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        expected.append(repr((r["doc_id"], ids, tokenizer.decode(ids, skip_special_tokens=False))))
    got = [repr(tuple(r)) for r in bpe.encode_and_decode(docs, WORD_BPE, common_words).collect()]
    assert sorted(got) == sorted(expected)
    assert bpe.encode_and_decode(no_docs, WORD_BPE).collect() == []


def test_archive_round_trip_is_deterministic(spark, scratch):
    page = "<p>" + "equal " * 40
    rows = [(5, "http://a/5", page), (3, "http://a/3", page), (9, None, page), (9, None, page), (4, "http://a b/\n", "short"),
            (6, "u", "short"), (7, "u", None), (None, "u", page), (8, "ü", "é😀" * 50), (50_000, "u", "x" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = []
    for n in (1, 2):
        folder = f"{scratch}/{n}"
        manifest = warc.write_warc(pages.repartition(n * 2), folder, file_bytes=1000, shard_bytes=100_000)
        files.append({r["file"]: r["sha256"] for r in manifest.collect()})
        for name, digest in files[-1].items():
            with open(f"{folder}/{name}", "rb") as file:
                data = file.read()
            assert sha256(data).hexdigest() == digest and gzip.decompress(data).startswith(b"WARC/1.1\r\n")
    assert files[0] == files[1] and len(files[0]) > 2
    found = warc.read_warc(spark, folder).collect()
    assert sorted(map(repr, ((r["page_id"], r["payload_bytes"], r["payload_digest"]) for r in found))) == sorted(
        map(repr, ((i, len((h or "").encode()), sha256((h or "").encode()).hexdigest()) for i, _, h in rows)))
    assert sorted((r["page_id"], r["refers_to"]) for r in found if r["record_type"] == "revisit") == [(5, 3), (9, 3), (9, 3)]
    assert all((r["payload"] is None) == (r["record_type"] == "revisit") for r in found)
    empty = f"{scratch}/empty"
    assert warc.write_warc(pages.where("false"), empty).collect() == [] == warc.read_warc(spark, empty).collect()


def test_shards_are_even_whatever_the_page_numbers(spark, scratch):
    """Made-up pages numbered like hashes, or in a row with one outlier; the folder has no scheme."""
    ids = {"hashes": [(i * 0x9E3779B97F4A7C15) % (1 << 64) - (1 << 63) for i in range(400)], "outlier": [*range(399), 10 ** 15]}
    for name, numbers in ids.items():
        pages = spark.createDataFrame([(i, "u", f"{i} " + "x" * 1_000) for i in numbers], "page_id long, url string, html string")
        files = warc.write_warc(pages, f"{scratch}/{name}", shard_bytes=50_000).collect()
        assert len(files) == 9 and max(f["records"] for f in files) <= 50
        assert sorted(r["page_id"] for r in warc.read_warc(spark, f"{scratch}/{name}").collect()) == sorted(numbers)


ARTICLE = "<article><h1>A &amp; B</h1><p>First <b>bold</b>ly put.<br>Next\n line<p>{}</article>"
AROUND = ("<html><head><title>T</title><style>p{{}}</style></head><body class='has-sidebar'><header><h1>Site</h1></header>"
          "<nav><ul><li><a href='/'>Home</a><li>About</ul></nav><div class='cookie-notice'>We use cookies here</div>{}"
          "<aside>Read this too</aside><form>Name <input></form><section id='comments'><p>I liked it a lot, thanks"
          "</section><footer>&copy; us</footer><script>var a = '</p>';</script>")


@pytest.fixture(scope="module")
def scores(spark):
    pages = [(i, AROUND.format(ARTICLE.format("word " * 30))) for i in range(60)] + [(None, None), (99, "")]
    return html_extraction.learn_content(spark.createDataFrame(pages, "page_id long, html string"))


def test_article_without_what_surrounds_it(scores):
    inner = "Last one.<div class='ad'>Buy " + "now " * 80 + "</div><p>The end"
    whole = "A & B First boldly put. Next line Last one. The end"
    assert html_extraction.main_text(AROUND.format(ARTICLE.format(inner)), scores) == whole
    plain = AROUND.format("<div class='content'><h2>Title</h2><div>Some words of text in a plain page</div></div>")
    assert html_extraction.main_text(plain, scores) == "Title Some words of text in a plain page"


BODY = "<h1>Title</h1><p>" + "some words " * 20 + "</p><p>The end</p>"
BODY_TEXT = "Title " + "some words " * 20 + "The end"


@pytest.mark.parametrize("start, end", [
    ("<form id='aspnetForm'>", "</form>"), ("<div class='has-sidebar'>", "</div>"),
    ("<div class='elementor-widget'>", "</div>"), ("<div class='widget'><article>", "</article></div>"),
    ("<form><main>", "</main></form>"), ("<main><div class='sidebar'><article>", "</article></div></main>")])
def test_what_wraps_the_content_is_no_boilerplate(scores, start, end):
    menu, notice = "<nav>Home About</nav>", "<div class='cookie-notice'>We use cookies</div>"
    page = f"<body>{menu}{start}{menu}{BODY}{notice}{end}<footer>Us</footer>"
    assert html_extraction.main_text(page, scores) == BODY_TEXT


def test_content_in_several_wrappers_of_a_kind(scores):
    page = "".join(f"<div class='elementor-widget'><p>{'word ' * 9}{i}</p></div>" for i in range(4))
    assert html_extraction.main_text(page, scores).split() == [w for i in range(4) for w in ["word"] * 9 + [str(i)]]


@pytest.mark.parametrize("odd, text", [
    ("<svg viewBox='0 0 1 1'/>", ""), ("<svg><title>Icon</title><text>label</text></svg>", ""), ("<button>Menu", ""),
    ("<button><div>Menu</div></button>", ""), ("<select><option>A<option>B", ""), ("<textarea>", ""),
    ("<object data='a'>", ""), ("<iframe src='a'/>", ""), ("<button-group>Kept</button-group>", "Kept "),
    ("<math><msup><mi>x</mi><mn>2</mn></msup><mo>=</mo><mn>4</mn></math>", "x2=4 ")])
def test_skipped_elements_end_where_they_should(scores, odd, text):
    page = f"<article>{odd}{BODY}<button>Send</button><svg></svg><iframe></iframe></article>"
    assert html_extraction.main_text(page, scores) == text + BODY_TEXT


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("just  text", "just text"), ("<nav>menu only</nav>", ""), ("<p>cut <b", "cut"), ("<!-- open", ""),
    ("<p>a < b &lt; c &#233;&nbsp;d", "a < b < c é d"), ("<script>never closed", ""), ("<p title='>'>q</p></div></p>", "q")])
def test_odd_pages(scores, html, text):
    assert html_extraction.main_text(html, scores) == text


def test_every_page_gets_a_row(spark, scores):
    pages = spark.createDataFrame([(1, None, None, 5), (1, None, None, 5), (None, "u", "<p>" + "x " * 200_000, 5)],
                                  "page_id long, url string, html string, text int")
    rows = html_extraction.extract_text(pages, scores).collect()
    assert sorted(r["n_chars"] for r in rows) == [0, 0, 399_999]
    assert html_extraction.extract_text(pages.where("false"), scores).collect() == []


SECTIONED = "<html><body><nav>menu here</nav><article><h1>Title</h1><p>" + "some words of text " * 20 + "</p>{}</article></body></html>"


@pytest.mark.parametrize("part, kept", [
    ("<section id='related-work'>", True), ("<section id='cookies'>", True), ("<div class='share-price'>", True),
    ("<section class='search-algorithms'>", True), ("<table class='menu-prices'>", True), ("<section title='A hidden gem'>", True),
    ("<div class='flex hidden lg:block'>", True), ("<div class='share-buttons'>", False), ("<div id=comments>", False),
    ("<aside>", False), ("<div hidden>", False)])
def test_parts_of_an_article_are_judged_by_what_they_are_for(part, kept):
    page = SECTIONED.format(f"{part}<p>this part</p></{part[1:].split()[0].strip('>')}>")
    assert ("this part" in html_extraction.main_text(page, html_extraction.ContentScores())) == kept
