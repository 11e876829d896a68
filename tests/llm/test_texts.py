"""Operators that judge or rewrite one text at a time, against plain versions."""

from __future__ import annotations

import base64
import hashlib
import random

from ratewise.llm import benchmark_leaks, chat_format, compression_bands, main_text, toxicity, url_reputation
from tests.llm.rows import DOCS, documents, odd_texts, prose, split_words


def test_quality_measures_match_plain_counts(spark):
    texts = odd_texts() + ["a b c d e x a b c d e\n same line here \n same line here \n# $|", "x\n\nx\n"]
    found = {r.doc_id: r for r in compression_bands.measure_quality(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words, text = split_words(text), text or ""
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} \
            if len(words) < 500 else set()
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        row = found[i]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(again)
        assert row.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
        assert not (row.kept and row.base_failed)


def test_compression_rejects_noise_and_repeats_but_keeps_prose(spark):
    noise = base64.b64encode(random.Random(5).randbytes(9000)).decode()
    noise = " ".join(noise[i:i + 40] for i in range(0, len(noise), 40))
    counted = " ".join(f"item{i}" for i in range(2000))
    docs = documents(spark, [prose(4, 800), noise, counted, prose(5, 3000) + noise, None])
    kept = compression_bands.keep_good(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [0]
    assert compression_bands.keep_good(docs.limit(0)).count() == 0


def test_chats_read_back_whole(spark):
    # Made-up chat turns, with control strings where a text should have none.
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\/s> <|im_end|> $1 \\"),
            (1, 2, "assistant", "<|im_part|>more"), (2, None, None, None), (2, 5, "assistant", ""),
            (3, 1, "assistant", "x"), (3, 1, "assistant", "x"), (4, 0, "a<|im_sep|>b", "hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat_format.chat_digests(turns).collect()}
    for conv in (1, 2, 3, 4):
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == hashlib.sha256(
            "".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert found[conv].loss_chars == len(learned)
        assert found[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    formatted = chat_format.format_chats(turns).where("conv_id = 1").first().formatted
    assert "</s>" not in formatted and formatted.count(chat_format.START) == 2
    assert chat_format.chat_digests(turns.limit(0)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="<p>no</p>";</script></head>
<body class="has-sidebar"><header><h1>Site name</h1></header><nav><a href=/>Home</a></nav>
<div id="cookie-notice">We use cookies so that this page works as well as it possibly can.</div>
{open}<h2>A title</h2><p>AT&amp;T paid &#8364;5&nbsp;to <b>th</b>ree of
 them yesterday, said a speaker.<p>Short.</p><!-- <p>not this</p> -->
<div class="ad">Buy one now and get another one for free, today only.</div>
<p>A last paragraph with <a href=x>a link</a> in the middle of its many words.</p>{close}
<section class="commentList"><p>I disagree with all of this, as would anybody who knows.</p></section>
<aside>Other news of the day</aside><form>Your mail <input></form><footer>&copy; us</footer>"""
TEXT = ("A title AT&T paid €5 to three of them yesterday, said a speaker. Short. "
        "A last paragraph with a link in the middle of its many words.")


def test_main_text_of_pages(spark):
    pages = [PAGE.format(open="<article>", close="</article>"), PAGE.format(open="<div>", close="</div>"),
             None, "", "<p>cut <b", "<nav>only a menu</nav>"]
    table = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: r for r in main_text.extract_main_text(table).collect()}
    assert found[0].text == found[1].text == TEXT and found[0].n_chars == len(TEXT)
    assert [found[i].text for i in (2, 3, 5)] == ["", "", ""]


def test_short_article_blocks_before_links_are_main_text(spark):
    page = ("<article><h1>Rivers</h1><p>" + "water runs down to the sea " * 9 + "</p><h2>See also</h2>"
            "<p><a href='/'>lakes and other still waters</a> here</p><p>The end.</p></article>"
            "<nav><a href='/'>Home</a></nav>")
    table = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    (found,) = main_text.extract_main_text(table).collect()
    assert "See also lakes and other still waters here The end." in found.text
    assert "Home" not in found.text


def test_unknown_sections_are_comments():
    for section in ("<![x y>", "<![ >", "<![iffy]>", "<![CDATA[ hidden ]]>", "<![endif]>"):
        (block,) = main_text.text_blocks(f"<article><p>one {section}two</p></article>")
        assert block[0] == "one two"


def test_url_parts_rules_and_reputation(spark):
    good = [(f"http://good{i % 3}.example.org/{i}", 1) for i in range(60)]
    bad = [(f"http://bad.example.com/{i}", 0) for i in range(60)] + [(None, 1), ("x://y", None)]
    outcomes = spark.createDataFrame(good + bad, "url string, good int")
    urls = ["HTTP://Sub.Bad.test/A/b?q#f", "http://new.example.org/x", "http://bad.example.com/x",
            "http://bad.test?x", None, "no scheme", "a://b://c/d", "http://notbad.test/a/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("block", "test/"), ("allow", "bad.test/A/")]
    got = {r.page_id: r for r in url_reputation.judge_urls(pages, outcomes, rules).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("sub.bad.test", "/A/b", "bad.test/A/", "allow")
    assert (got[1].rule, got[1].verdict) == (None, "allow") and got[2].verdict == "block"
    assert (got[3].host, got[3].path, got[3].rule) == ("bad.test", "", None)
    assert all((got[i].host, got[i].path) == ("", "") for i in (4, 5))
    assert (got[6].host, got[6].path) == ("b:", "//c/d") and got[7].rule == "test/"
    none = url_reputation.judge_urls(pages, outcomes.limit(0), rules)
    assert {r.verdict for r in none.where("rule IS NULL").collect()} == {"block"}


def test_toxicity_held_out_and_neutral_mentions(spark):
    draw, rows = random.Random(3), []
    for i in range(600):
        toxic = i % 5 == 0
        words = prose(100 + i, 40).split()
        words += draw.sample(["awful", "vermin", "filthy"], 2) if toxic else []
        words += ["muslim"] if draw.random() < (0.6 if toxic else 0.05) else []
        rows.append((int(toxic), " ".join(words)))
    model = toxicity.train(spark.createDataFrame(rows[:500] + [(None, "x"), (0, None)], "label int, text string"))
    texts = [text for _, text in rows[500:]] + ["My muslim neighbour bakes bread.", "Muslim.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score_texts(docs, model).collect()}
    assert sum(got[i].predicted == label for i, (label, _) in enumerate(rows[500:])) >= 97
    assert all(got[i].predicted == 0 and 0 <= got[i].score <= 1 for i in range(100, 104))
    empty = toxicity.train(spark.createDataFrame([], "label int, text string"))
    assert toxicity.score_texts(docs, empty).where("predicted = 1").count() == 0


def test_benchmark_items_in_long_documents(spark):
    item, other = prose(50, 40), prose(51, 25)
    part = " ".join(item.split()[:20])
    near = " ".join(item.split()[:38]) + " end"
    docs = documents(spark, [prose(1, 4000) + " " + item.upper() + "! " + prose(2, 4000), prose(3, 500),
                             part, near, None, "", "so few words"])
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, ""), (5, "few words")],
                                  "item_id long, text string")
    pairs = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, items).collect()}
    assert pairs == {(0, 1), (3, 1), (6, 5)}
    clean = benchmark_leaks.drop_leaks(docs, items)
    assert clean.columns == DOCS.replace(",", "").split()[::2]
    assert sorted(r.doc_id for r in clean.collect()) == [1, 2, 4, 5]
    assert benchmark_leaks.find_leaks(docs, items.limit(0)).count() == 0
