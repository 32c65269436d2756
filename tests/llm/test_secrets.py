"""Secret scans: known patterns by a plain search, and formats that are learnt."""

from __future__ import annotations

import hashlib
import random
import re

from ledgerline.llm import secret_scan as S
from ledgerline.llm.queries import run_secret_scan, table

# All credentials here are drawn at random for these tests.
DRAW = random.Random(7)


def key(symbols: str, length: int) -> str:
    return "".join(DRAW.choice(symbols) for _ in range(length))


def plain_spans(text):
    """The patterns' matches, found one after another from the left."""
    out = []
    words = re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
    for rank, (kind, pattern, least) in enumerate((("assign", words, 6), ("access", re.compile("(AKIA[A-Z0-9]+)"), 20), ("hex", re.compile("([0-9a-f]+)"), 24))):
        at = 0
        while m := pattern.search(text, at):
            at = m.end()
            if len(m[1]) >= least:
                out.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return [told for _, _, told in sorted(out)]


def test_patterns_equal_a_plain_search(spark, data_root, documents):
    odd = ["token token: token = abcdefgh secret:ab", 'é😀 "API_KEY" : \'' + key("xyz", 6), "AKIA" + key("AB1", 16) + " AKIA1 " + key("0f", 24), "paſſword=abcdef toKen=abcdef"]
    for df in (documents(), documents(odd), table(spark, f"{data_root}/sf0.01", "documents"), table(spark, f"{data_root}/odd", "documents")):
        rows = S.secret_report(S.find_secrets(df, S.learn_formats(df))).collect()
        got = sorted((str(r.doc_id), r.base_sha256, r.n_assign + r.n_access + r.n_hex) for r in rows)
        plain = [(str(r.doc_id), plain_spans(r.text or "")) for r in df.collect()]
        assert got == sorted((i, hashlib.sha256(",".join(spans).encode()).hexdigest(), len(spans)) for i, spans in plain)


def test_the_query_adds_nothing_to_clean_documents(spark, data_root):
    rows = run_secret_scan(spark, f"{data_root}/sf0.01").collect()
    assert sum(r.n_hex for r in rows) > 0 and not any(S.LEARNT in r.spans for r in rows if not r.n_hex + r.n_assign + r.n_access)


def test_bare_keys_are_found_by_their_learnt_format(documents):
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    shapes = [lambda: "sk-" + key("ABCDEFGH" + digits, 24), lambda: key(letters, 4) + "-" + key(digits, 12)]
    labelled = [f"api_key = {shapes[0]()} and order {shapes[1]()}" for _ in range(300)]
    bare, order = shapes[0](), shapes[1]()
    texts = [*labelled, f"use {bare} here", f"see {order} here", "internationalization2021report of the year"]
    df = documents(texts)
    found = {r.doc_id: r.secrets for r in S.find_secrets(df, S.learn_formats(df)).collect()}
    assert [(s.kind, s.start, s.end) for s in found[300]] == [(S.LEARNT, 4, 4 + len(bare))]
    assert found[301] == found[302] == [] and all([s.kind for s in found[i]] == ["assign"] for i in range(300))


def test_an_automaton_joins_what_goes_on_alike():
    # Pairs of letters and digits, of any number: two states describe them.
    strings = ["".join(key("ab", 1) + key("12", 1) for _ in range(DRAW.choice([1, 2, 3, 4]))) for _ in range(3000)]
    states = S.infer_automaton(strings)
    assert len(states) <= 12 and sum(s.ended for s in states) == 3000
    fits = S.Format(strings)
    assert fits.score("a1b2") > fits.score("ab12") + 5
    assert len(S.infer_automaton([])) == 1


def test_no_documents(documents):
    df = documents([])
    assert S.find_secrets(df, S.learn_formats(df)).isEmpty()
