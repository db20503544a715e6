"""Source divergence against a version that compares all terms of all sources one by one."""

import random
import re
from collections import Counter, defaultdict

from tracelens.llm.source_divergence import source_divergence

COLUMNS = "doc_id long, lang string, source string, text string, term string, n long"


def _expected(rows, least_docs):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text, *_ in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = {}
    for (lang, source), mine in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        peers = {s: c for (other, s), c in counts.items() if other == lang}

        def shares(counter):
            total = sum(counter[t] for t in kept)
            return {t: 1 + 10**9 * (counter[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def distance(p, q):
            return (p - q) ** 2 // (p + q)

        p, whole = shares(mine), shares(sum(peers.values(), Counter()))
        pairs = []
        for peer, theirs in peers.items():
            if peer != source:
                q = shares(theirs)
                pairs.append((-sum(distance(p[t], q[t]) for t in kept), peer.encode(), peer))
        terms = [(-distance(p[t], whole[t]), t.encode(), t) for t in kept if mine[t] and p[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
            for rank, (value, _, item) in enumerate(found, 1):
                out[lang, source, part, rank] = (item, -value)
    return out


def _found(df):
    rows = df.collect()
    out = {(r["lang"], r["source"], r["part"], r["rank"]): (r["item"], r["value"]) for r in rows}
    assert len(out) == len(rows)
    return out


def _rows():
    chance = random.Random(3)
    vocabulary = ["Ab", "ab", "é", "É", "xÜ", "the", "zz", "q", "ｚ", "𝒳y", *(f"w{chr(97 + i)}{chr(97 + j)}" for i in range(6) for j in range(9))]
    rows = []
    for i in range(400):
        source = "hot" if i % 3 else f"s{chance.randrange(12)}"
        words = chance.choices(vocabulary[chance.randrange(20) :], k=chance.randrange(40))
        rows.append((i, chance.choice(["en", "de", None]), source, chance.choice([" ", "7", "-\n"]).join(words)))
    rows += [(500, "en", None, "the the"), (501, "en", "silent", None), (502, "xx", "a", "rare"), (503, "xx", "b", ""), (504, "yy", "alone", "x"), rows[0]]
    return [(*r, "clash", 1) for r in rows]


def test_equals_comparison_term_by_term(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, COLUMNS).repartition(5)
    assert _found(source_divergence(df)) == _expected(rows, 10)
    assert _found(source_divergence(df, least_docs=1, block_rows=50)) == _expected(rows, 1)


def test_very_long_text(spark):
    rows = [(i, "en", f"s{i % 2}", "alpha beta gamma " * 600_000 if i == 0 else "beta delta", "", 0) for i in range(12)]
    assert _found(source_divergence(spark.createDataFrame(rows, COLUMNS))) == _expected(rows, 10)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], COLUMNS)).count() == 0
