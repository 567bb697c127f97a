"""Personal data, secrets, main text, licences and languages on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import re
from urllib.parse import quote

import pytest

from reelhouse.llm import languages, licences, main_text, personal_data, secrets

# All names, numbers and credentials below are made up for these tests.
ODD = [(1, None, "x"), (2, "", "x"), (None, "Plain words.", "y"), (2, "", "x")]
ODD_SCHEMA = "doc_id long, text string, found string"


def test_secrets_show_through_nested_layers():
    secret = 'token = "abcdefgh12345678"'
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    for wrapped in (quote(secret), base64.b64encode(secret.encode()).decode(), packed, quote(quote(secret)),
                    base64.b64encode(quote(packed).encode()).decode(), "".join(f"\\u{ord(c):04x}" for c in secret)):
        text = f"before {wrapped} after"
        found = secrets.hidden_spans(text)
        assert found, wrapped
        assert all(7 <= a < b <= 7 + len(wrapped) for a, _, b in found)
        assert "abcdefgh12345678" not in secrets.redacted(text) and secrets.redacted(text).endswith(" after")


def test_secrets_show_in_wrapped_odd_and_long_layers(monkeypatch):
    secret = 'token = "abcdefgh12345678"'
    filler = " ".join(str(i * 7919) for i in range(400))
    coded = lambda data: base64.b64encode(data).decode()
    wrapped = base64.encodebytes((filler[:40] + secret + filler[:90]).encode()).decode()
    members = gzip.compress(filler.encode()) + gzip.compress(secret.encode())
    odd = [coded(f"{c}{secret}".encode()) for c in ("\u00a0", "\u200d", "\ufeff", "\0")] + [coded(b"\xff" + secret.encode())]
    for text in (wrapped, base64.encodebytes(gzip.compress((filler + secret).encode())).decode(), coded(members), *odd):
        assert "[secret]" in secrets.redacted(f"-----BEGIN CERTIFICATE-----\n{text}\n-----END"), text
        places = secrets.hidden_spans(f"before\n{text}\nafter")
        assert any(text[a - 7 : b - 7].strip() for a, _, b in places)
    monkeypatch.setattr(secrets, "PIECE", 1000)
    monkeypatch.setattr(secrets, "OVERLAP", 100)
    monkeypatch.setattr(secrets, "STEP", 90)
    assert secrets.hidden_spans(coded(gzip.compress(("é" * 2001 + secret + "é" * 999).encode())))


def test_plain_secrets_follow_their_forms():
    text = "PassWd: short1 api-key=abcdefgh1 AKIA" + "B" * 12 + " " + "0a" * 16 + " " + "f" * 31 + " ſecret=abcdefgh"
    assert [text[a:b] for a, _, b in secrets.plain_spans(text)] == ["AKIA" + "B" * 12, "0a" * 16]


def test_find_secrets_keeps_odd_rows(spark):
    rows = secrets.find_secrets(spark.createDataFrame(ODD, ODD_SCHEMA)).collect()
    assert len(rows) == 4 and all(r["plain"] == [] and r["hidden"] == [] for r in rows)
    assert secrets.find_secrets(spark.createDataFrame([], ODD_SCHEMA)).count() == 0


def brute_emails(text: str) -> list[tuple[int, int, int]]:
    return [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]


@pytest.mark.parametrize("text", ["a@b.c@d.e", "@b.c@d.e x.y@z", "a@b.c@d.e@f.g", "me.you@mail.example.com, + 1", "a@b@c.d"])
def test_emails_equal_the_plain_expression(text):
    assert [s for s in personal_data.usual_spans(text) if s[0] == 0] == brute_emails(text)


def test_contexts_reveal_unusual_numbers(spark):
    rows = [(i, f"Please call us: +1 (555) 010-{1000 + i} today", "") for i in range(8)]
    rows += [(100, "Please call us: 555 010 7777 today", ""), (101, "Order has 555 010 8888 parts", ""), *ODD]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, ODD_SCHEMA)).collect() if r["doc_id"]}
    assert [tuple(s) for s in found[100]["all_spans"]] == [(3, 16, 28)] and not found[100]["usual"]
    assert found[101]["all_spans"] == [] and found[1]["all_spans"] == []


def test_main_text_leaves_boilerplate():
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class="cookie notice">We use cookies on
    this site to make a lot of things work as you would expect.</div><article><h1>Head</h1><p>First &amp; long   paragraph with
    quite a few words in it.<p>Second<br>one.</p><aside>Buy now</aside><script>var a="</p>";</script><p>Third.</p></article>
    <section id="comments"><p>Reader says that this text is great and very long indeed.</p></section><footer>&copy; 2020</footer>"""
    assert main_text.main_text(page) == "Head\n\nFirst & long paragraph with quite a few words in it.\n\nSecond one.\n\nThird."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p></p>") == ""


def test_minimum_cut_is_the_cheapest_labelling():
    leans, edges = [3.0, -1.0, 2.0, -4.0], {(0, 1): 1.0, (1, 2): 1.5, (2, 3): 1.0}
    price = lambda kept: sum(max(x, 0) if not k else max(-x, 0) for x, k in zip(leans, kept, strict=True)) + sum(
        w for (i, j), w in edges.items() if kept[i] != kept[j])
    every = [[bool(n >> i & 1) for i in range(4)] for n in range(16)]
    assert price(main_text.minimum_cut(leans, edges)) == min(map(price, every))


def test_licences_follow_ordered_rules(spark):
    grant, keep = licences.SENTENCES["mit-grant"][0], licences.SENTENCES["mit-keep"][0]
    rows = [(1, f"{grant}\n\n{keep}", ""), (2, f"{keep}\n\n{grant}", ""), (3, "some words\nLICENSED!! UNDER the Apache License, version 2.0.", ""), (4, None, "")]
    found = {r["doc_id"]: r["licences"] for r in licences.find_licences(spark.createDataFrame(rows, ODD_SCHEMA)).collect()}
    assert found == {1: "MIT", 2: "", 3: "Apache-2.0", 4: ""}


def test_languages_label_spans_and_held_out_texts(spark):
    english = "the thing that was there with this other weather and then they went to the north"
    german = "der die das und nicht eine schule ist auch ein guter weg zu dem schönen haus"
    labelled = spark.createDataFrame([(i, t, lang) for i in range(5) for t, lang in ((english, "en"), (german, "de"))], "doc_id long, text string, lang string")
    model = languages.train(labelled, "text", "lang")
    rows = [(1, "they went there with the other thing"), (2, "eine schule und ein haus"), (3, None), (4, "12 !"), (5, f"{english}. {german}, {german}")]
    found = {r["doc_id"]: r["language"] for r in languages.predict(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 6)] == ["en", "de", "und", "und", "de"]
    assert re.sub(r":\d+:\d+", "", found[5]["spans"]) == "en,de"
