"""The audit of sources against exact arithmetic in plain Python."""

import random
import re
from collections import Counter, defaultdict

from viralytics.llm.source_audit import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, lang string, source string, text string, term string, value int"


def lower_ascii(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain_audit(rows, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text, *_ in rows:
        terms = TERM.findall(lower_ascii(text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = []
    for lang in {lang for lang, _ in counts}:
        kept = [term for term, n in docs[lang].items() if n >= 3]
        sources = {source: n for (of, source), n in counts.items() if of == lang}

        def shares(n):
            total = sum(n[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (n[term] + 1) // total for term in kept}

        def distance(p, q):
            return (p - q) ** 2 // q

        of_source = {source: shares(n) for source, n in sources.items()}
        of_lang = shares(sum(sources.values(), Counter()))
        for source, p in of_source.items():
            pairs = [(-sum(distance(p[t], q[t]) for t in kept), other.encode(), other)
                     for other, q in of_source.items() if other != source]
            terms = [(-distance(p[t], of_lang[t]), t.encode(), t)
                     for t in kept if sources[source][t] and p[t] > of_lang[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    return sorted(found)


def test_audit_of_copies_and_odd_rows(spark):
    pick = random.Random(3)
    words = ["Zug", "zug", "Éa", "éa", "don't", "x1y", "日本", "of", "the", "The"] + [f"w{c}" for c in "abcdefgh"]
    texts = [" ".join(pick.choices(words, k=pick.randrange(12))) for _ in range(60)]
    rows = [(i, pick.choice(["en", "de", None]), pick.choice(["a", "b", "c", None, "Ä"]), pick.choice(texts), "t", 1)
            for i in range(300)]
    rows += [(1, "en", "a", "the same old text", "t", 1)] * 150
    rows += [(2, "en", "silent", None, "t", 1), (3, "xx", "a", "once", "t", 1), (4, "xx", "b", "", "t", 1)]
    found = audit_sources(spark.createDataFrame(rows, SCHEMA), top_terms=4)
    assert sorted(map(tuple, found.collect())) == plain_audit(rows, 4)


def test_audit_of_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
