"""Word search, source comparison and URL rules against plain Python over small made-up rows."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from solvency.llm import jobs, lexical_search, source_terms, url_rules

SCHEMA = "doc_id long, text string, lang string, source string, rank int, value string, term string, digest int"
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_rows() -> list[tuple]:
    """Missing, empty and very long texts, repeated rows, ties, and groups without words."""
    draw = random.Random(8)
    words = ["The", "ÉTÉ", "x1", "2024", "it's", "a-b", "🙂", "über", "#"] + [f"w{i}" for i in range(40)] + [chr(97 + i) * 3 for i in range(20)]
    rows = [(i, " ".join(draw.choice(words) for _ in range(draw.randint(0, 40))), draw.choice(["en", "de", None]),
             draw.choice(["s1", "s2", "Ä", None]), 1, "v", "t", 2) for i in range(150)]
    rows += [(150, None, "en", "s1", *rows[0][4:]), (151, "", "fr", "only", *rows[0][4:]), (152, "rare", "fr", "other", *rows[0][4:]),
             (153, "The w1 aaa " * 4000, "en", "s2", *rows[0][4:]), (154, rows[3][1], *rows[3][2:]), (155, rows[3][1], *rows[3][2:])]
    return rows


ROWS = made_up_rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5).cache()


def found_terms(text, pattern):
    return [t.translate(CAPITALS) for t in re.findall(pattern, text or "")]


def best_documents(query: str, count: int) -> list[tuple[int, int]]:
    word = "[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    held = {r[0]: collections.Counter(found_terms(r[1], word)) for r in ROWS}
    held = {k: c for k, c in held.items() if c}
    total, scores = sum(c.total() for c in held.values()), []
    for doc, counts in held.items():
        m = 100 - 75 + 75 * counts.total() * len(held) // total
        score = 0
        for term in found_terms(query, word):
            holders = sum(term in c for c in held.values())
            weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders + 1)))
            score += weight * (1000000000 * counts[term] // (1000 * counts[term] + 8 * m))
        if score > 0:
            scores.append((-score, doc))
    return [(doc, -score) for score, doc in sorted(scores)[:count]]


@pytest.mark.parametrize("cells, per_pass", [(1 << 18, 500), (7, 2)])
def test_search_matches_scoring_every_document(spark, docs, monkeypatch, cells, per_pass):
    """Also where cells are so few that words share them, and queries take several passes."""
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "QUERIES", per_pass)
    queries = {0: "the w1 W2 w2 été", 1: "rare", 2: None, 3: "nowhere", 4: "aaa bbb ccc 2024 x1 🙂", 5: ROWS[3][1], 6: ""}
    asked = spark.createDataFrame([(k, t, 7) for k, t in [*queries.items(), (1, "rare")]], "item_id long, text string, doc_id int")
    got = collections.defaultdict(list)
    for r in sorted(lexical_search.search(docs, asked).collect(), key=lambda r: r["rank"]):
        got[r.item_id].append((r.doc_id, r.score))
        assert r["rank"] == len(got[r.item_id])
    assert got == {k: best for k, t in queries.items() if (best := best_documents(t or "", 10))}


def test_search_of_odd_rows(spark, docs):
    queries = spark.createDataFrame([(1, "w1 w2")], "item_id long, text string")
    odd = docs.select("doc_id", "text").union(spark.createDataFrame([(None, "w1 w2"), (3, ROWS[3][1])], "doc_id long, text string"))
    found = [r.doc_id for r in lexical_search.search(odd, queries).collect()]
    assert len(found) == len(set(found)) == 10 and None not in found
    assert lexical_search.search(docs.limit(0), queries).count() == 0
    assert lexical_search.search(docs, queries.limit(0)).count() == 0


def plain_audit(rows, best):
    counts, langs, holders = collections.defaultdict(collections.Counter), collections.defaultdict(set), collections.defaultdict(collections.Counter)
    for row in rows:
        text, lang, source = (v or "" for v in row[1:4])
        own = found_terms(text, "[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
        langs[lang].add(source)
        counts[lang, source].update(own)
        holders[lang].update(set(own))
    result = set()
    for lang, sources in langs.items():
        kept = sorted(t for t, n in holders[lang].items() if n >= 3)
        everything = sum((counts[lang, s] for s in sources), collections.Counter())

        def shares(own):
            return {t: 1 + 1000000000 * (own[t] + 1) // (sum(own[k] for k in kept) + len(kept)) for t in kept}

        whole, by_source = shares(everything), {s: shares(counts[lang, s]) for s in sources}
        for source, p in by_source.items():
            pairs = [(s, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for s, q in by_source.items() if s != source]
            marks = [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", marks, best)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                result |= {(lang, source, part, item, value, at) for at, (item, value) in enumerate(items[:most], 1)}
    return result


@pytest.mark.parametrize("held, best", [(1_000_000, 200), (50, 3)])
def test_audit_matches_plain_counts(spark, docs, monkeypatch, held, best):
    monkeypatch.setattr(source_terms, "HELD_WORDS", held)
    got = [tuple(r) for r in source_terms.audit(docs, best).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_audit(ROWS, best)
    assert source_terms.audit(docs.limit(0)).count() == 0


def test_words_that_share_a_digest_are_counted_apart(docs, monkeypatch):
    """With digests of two bits, nearly all words share one."""
    wide = source_terms.F.xxhash64
    monkeypatch.setattr(source_terms.F, "xxhash64", lambda *c: source_terms.F.pmod(wide(*c), source_terms.F.lit(4)))
    assert {tuple(r) for r in source_terms.audit(docs).collect()} == plain_audit(ROWS, 200)


def plain_verdict(url, rules):
    after = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", after)[0]
    path, host = re.match("[^?#]*", after[len(host):])[0], host.translate(CAPITALS)
    fitting = [(len(rule), rule, verdict) for verdict, rule in rules
               for site, start in [rule[2:].split("/", 1)] if ("." + host).endswith("." + site) and path.startswith("/" + start)]
    return host, path, max(fitting)[1:] if fitting else None


URLS = ["http://a.net/", "http://a.net", "HTTP://WWW.Example.NET/en/1?x=/de/#y", "https://example.net/en", "https://example.net/EN/",
        "https://notexample.com/de/", "https://example.com/de/x.html", "x.example.org/fr/", "ftp://b.org/fr/?q=://c.net/", "://net/", None, "",
        "http://a.org/login", "http://a.org/login/x", "http://a.org/loginx", "http://a.org/my_login", "http://a.org/x?replytocom=3",
        "http://a.net:80/", "http://a.com/x?page=2&ref=y", "http://a.com/\n/cart", "http://é.net/é", "http://a.net/", "http://net.com/en/fr/"]


def test_site_rules_match_every_rule_tried(spark):
    pages = spark.createDataFrame([(i, u, "p", 3) for i, u in enumerate(URLS)], "page_id long, url string, pattern string, word int")
    rules = url_rules.rule_table(spark, jobs.SITE_RULES + url_rules.PAGE_PATTERNS)
    got = {r.page_id: r for r in url_rules.judge(pages, rules).collect()}
    assert sorted(got) == list(range(len(URLS)))
    for key, url in enumerate(URLS):
        host, path, decided = plain_verdict(url, jobs.SITE_RULES)
        assert (got[key].host, got[key].path, got[key].word) == (host, path, 3)
        if decided:
            assert (got[key].pattern, got[key].verdict) == decided
        else:
            assert not (got[key].pattern or "").startswith("||")
    blocked = {u for i, u in enumerate(URLS) if got[i].verdict == "block" and not got[i].pattern.startswith("||")}
    assert blocked == {"http://a.org/login", "http://a.org/login/x", "http://a.org/x?replytocom=3", "http://a.com/x?page=2&ref=y", "http://a.com/\n/cart"}
    assert url_rules.judge(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge(pages, rules.limit(0)).collect()} == {"allow"}


def test_patterns_are_filed_under_their_rarest_word(spark):
    addresses = spark.createDataFrame([(f"//www.example.com/shop/{i}",) for i in range(5)] + [("//example.com/sale",)], "address string")
    rules = url_rules.rule_table(spark, [("block", "||example.com/shop/"), ("block", "/sale^"), ("block", "shop*sale"), ("block", "www.example.com")])
    for few in (200_000, 0):
        url_rules.BROADCAST_PATTERNS, before = few, url_rules.BROADCAST_PATTERNS
        words = {r.pattern: r.word for r in url_rules.indexed(rules, addresses).collect()}
        url_rules.BROADCAST_PATTERNS = before
        assert words == {"||example.com/shop/": "shop", "/sale^": "sale", "shop*sale": "", "www.example.com": "example"}
