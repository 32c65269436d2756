"""Articles, address rules and chat formatting on small pages and conversations."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from ledgerline.llm import chat_tree, main_text, url_rules
from ledgerline.llm.queries import table

# Made-up page in the manner of a news site.
PAGE = """<html><head><title>Ferry late</title><script>var a = "<p>no</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav><div class="ad">Buy a boat now, really cheap boats</div>
<article><h1>Ferry &amp; fog</h1><p>The <b>ferry</b> left
late.<p>Nobody   minded.<br>Much.</p><div class="comments"><p>First!</p></div></article><footer>&copy; the island paper</footer></body></html>"""


def test_article_of_a_page(spark):
    rows = [(i, f"http://x.org/{i}", PAGE.replace("late", f"late {i}")) for i in range(5)]
    odd = [(9, None, None), (10, "u", ""), (11, "u", "<div>"), (12, "u", "a < b"), (0, "http://x.org/0", rows[0][2])]
    pages = spark.createDataFrame(rows + odd, "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()}
    want = "Ferry & fog\n\nThe ferry left late 3.\n\nNobody minded. Much."
    assert got[3] == (want, len(want)) and got[9] == got[10] == got[11] == ("", 0) and got[12][0] == "a < b"
    assert main_text.extract_main_text(pages.limit(0)).isEmpty()


def test_classes_are_read_as_a_whole():
    # Made-up page: a class that merely begins like an aside, and comments under the second of two classes.
    page = PAGE.replace('"comments"', '"block comments"').replace("<b>ferry", '<span class="share-price">cheap</span> <b>ferry')
    weights = main_text.Weights(*main_text.marked_counts(page))
    want = "Ferry & fog\n\nThe cheap ferry left late.\n\nNobody minded. Much."
    assert main_text.main_text(page, weights) == want
    # A label that marked pages only have outside of the article is left out on a page without a mark.
    weights = main_text.Weights(*main_text.marked_counts(page.replace("</nav>", '</nav><p class="teaser">More boats</p>')))
    bare = page.replace("article>", "div>").replace("<p>Nobody", '<p class="teaser">More boats</p><p>Nobody')
    assert main_text.main_text(bare, weights) == want


def test_weights_come_from_marked_pages(spark):
    rows = [(i, "http://x.org/", PAGE if i % 50 == 0 else "<p>no mark</p>") for i in range(500)]
    weights = main_text.learn_weights(spark.createDataFrame(rows, "page_id long, url string, html string"), 10)
    assert weights.inside["article"] == 0 and weights.outside["article"] == 10


def test_best_stretch():
    assert main_text.best_stretch([1, -2, 3, -1, 2, -5, 4]) == (2, 5) and main_text.best_stretch([-1, -2]) == (0, 0)


def test_longest_site_rule_decides(spark):
    cases = {
        "http://Example.ORG/es/": ("example.org", "/es/", "example.org/es/", "block"),
        "https://a.example.org/en/12?x": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "x://notorg/": ("notorg", "/", None, "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "a://b.com/FR/": ("b.com", "/FR/", None, "allow"),
        "a://b.com/fr/x\ny#q": ("b.com", "/fr/x\ny", "com/fr/", "allow"),
        "http://x.org?a=/es/": ("x.org", "", None, "allow"),
        "http://x.net/Casino/1": ("x.net", "/Casino/1", None, "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(cases)], "page_id long, url string, rule string")
    got = [tuple(r)[1:] for r in sorted(url_rules.judge_urls(pages).collect())]
    assert got == list(cases.values())
    assert url_rules.judge_urls(pages.limit(0)).isEmpty()


def test_each_of_many_rules_is_found(spark):
    rules = tuple(url_rules.site_rule("block", f"site{i}.org", "/a/") for i in range(3000))
    pages = spark.range(0, 6000, 7).selectExpr("id as page_id", "concat('http://site', id, '.org/a/b') as url")
    got = {r.page_id: r.rule for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {i: f"site{i}.org/a/" if i < 3000 else None for i in range(0, 6000, 7)}
    assert {r.verdict for r in url_rules.judge_urls(pages, ()).collect()} == {"allow"}


def test_rules_agree_with_trying_each(spark, data_root):
    pages = table(spark, f"{data_root}/sf0.1", "pages")
    for r in url_rules.judge_urls(pages).collect():
        fits = [
            rule for rule in url_rules.SITE_RULES
            if ("." + r.host).endswith("." + rule.name.partition("/")[0]) and r.path.startswith("/" + rule.name.partition("/")[2])
        ]
        best = max(fits, key=lambda rule: len(rule.name), default=None)
        assert r.rule == (best and best.name) and (best is None or r.verdict == best.verdict)


parts = st.lists(st.sampled_from(["\\", "###", "#", "</turn>", "<", ":", ": ", "\n", "a", "é"]), max_size=12).map("".join)


@given(turns=st.lists(st.tuples(parts, parts), max_size=4))
def test_turns_read_back(turns):
    escaped = (f"### {chat_tree.escape(r, chat_tree.ROLE_CONTROL)}: {chat_tree.escape(t)}</turn>\n" for r, t in turns)
    assert chat_tree.read_turns("".join(escaped)) == turns


def test_shared_turns_are_written_once(spark):
    # Made-up conversations: all begin alike, two are equal, and one has null and repeated turns.
    rows = []
    for c in range(40):
        rows += [(c, 0, "system", "Be brief."), (c, 1, "user", f"Question {c % 4}?"), (c, 2, "assistant", f"Answer {c // 2}.")]
    rows += [(99, 1, None, None), (99, 1, "assistant", ""), (99, None, "assistant", "\\### x: </turn>")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    packs = chat_tree.pack_conversations(chat_tree.conversation_paths(df).coalesce(1)).collect()
    assert sum(p.text.count("Be brief.") for p in packs) == len([p for p in packs if "Be brief." in p.text])
    for pack in packs:
        for s in pack.segments:
            assert s.position == sum(x.end - x.start for x in s.attends) and all(x.end <= s.start for x in s.attends)
    for size in (100, 1 << 17):
        got = {r.conv_id: r for r in chat_tree.formatted_digests(df, size).collect()}
        assert len(got) == 41
        for c in (0, 7, 99):
            own = sorted(((-1 if t is None else t, role or "", text or "") for i, t, role, text in rows if i == c))
            told, loss = "".join(f"{r}\n{t}\n" for _, r, t in own), "".join(t for _, r, t in own if r == "assistant")
            want = (len(own), hashlib.sha256(told.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
            assert (got[c].n_turns, got[c].turns_sha256, got[c].loss_chars, got[c].loss_sha256) == want
    assert chat_tree.formatted_digests(df.limit(0)).isEmpty()
