"""Manifests, spelling variants and page articles against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
import re

import pytest
from pyspark.sql import functions as F

from ledgerfeed.llm import articles, manifest, spelling

DOCS = "doc_id bigint, source string, lang string, n_chars bigint, text string, key string, pos bigint"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text, *_) -> str:
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return digest(*values)


def reduced(nodes: list[str], proofs: list[list[str]], members: list[list[int]]) -> str:
    """The last node above ``nodes``; the siblings met are added to the proofs of each node's members."""
    while len(nodes) > 1:
        above, covered = [], []
        for i in range(0, len(nodes), 16):
            run = nodes[i : i + 16]
            for j in range(len(run)):
                for member in members[i + j]:
                    proofs[member] += run[:j] + run[j + 1 :]
            above.append(digest(*run))
            covered.append([m for group in members[i : i + 16] for m in group])
        nodes, members = above, covered
    return nodes[0]


def test_manifest_equals_brute_force(spark, tmp_path):
    # a large source, a lone document, a missing source, negative and spread ids, missing values
    rows = [(i * 3 - 60, "big", "en", i, f"Text {i} É", "clash", 1) for i in range(300)]
    rows += [(5, "lone", None, None, None, None, None), (1 << 40, None, "de", 0, "", "x", 2), (8, None, "de", 1, "A", "x", 2)]
    rows += [(10_000 + i * 70_000, f"s{i:02d}", "en", 3, "abc", "y", 3) for i in range(20)]
    rows += [(127, "edge", "en", 3, "abc", "y", 3), (128, "edge", "en", 3, "abc", "y", 3), (191, "edge", "en", 3, "abc", "y", 3)]
    spark.createDataFrame(rows, DOCS).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in manifest.manifest_proofs(spark, str(tmp_path)).collect()}

    proofs = [[] for _ in rows]
    by_source: dict = {}
    for i in sorted(range(len(rows)), key=lambda i: rows[i][0]):
        by_source.setdefault(rows[i][1], []).append(i)
    groups = [by_source[s] for s in sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))]
    subroots = [reduced([leaf(*rows[i]) for i in g], proofs, [[i] for i in g]) for g in groups]
    root = reduced(subroots, proofs, groups)
    assert len(found) == len(rows)
    for i, row in enumerate(rows):
        r = found[row[0]]
        changed = zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] != (row[4] and row[4].encode().lower().decode())
        subroot = subroots[next(g for g, group in enumerate(groups) if i in group)]
        assert (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) == (leaf(*row), subroot, root, digest(*proofs[i]))
        assert r["verified"] == (not changed) == (r["folded_root"] == root)


def test_manifest_of_odd_tables(spark):
    leaves = "source string, doc_id bigint, leaf string, subroot_hint string"
    empty = manifest.build_manifest(spark.createDataFrame([], leaves))
    assert empty.root is None
    strangers = spark.createDataFrame([("s", 1, "aa", "kept")], leaves)
    assert [(r["verified"], r["subroot_hint"]) for r in manifest.prove(strangers, empty).collect()] == [(False, "kept")]
    # a repeated id has one place, held by the least digest; a missing id has none
    made = manifest.build_manifest(spark.createDataFrame([("s", 1, "bb", ""), ("s", 1, "aa", ""), ("s", None, "cc", "")], leaves))
    assert made.root == "aa"
    rows = manifest.prove(spark.createDataFrame([("s", 1, "bb", ""), ("s", 1, "aa", ""), ("s", None, "aa", "")], leaves), made)
    assert sorted((r["leaf"], r["verified"]) for r in rows.collect()) == [("aa", False), ("aa", True), ("bb", False)]


def within_one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def test_spelling_variants_equal_brute_force(spark, tmp_path):
    words = {"harbour": 60, "harbor": 9, "habour": 5, "harbours": 7, "harbourss": 5, "aaaaaa": 30, "aaaaaaa": 6, "aaaaaaaa": 5, "garden": 25,
             "gardén": 5, "jarden": 5, "gaarden": 5, "bgarden": 5, "gardeny": 5, "gardne": 9, "straße": 5, "strasse": 40, "zzzzzz": 5, "øresund": 5,
             "oresund": 5, "rareword": 4, "short": 90, "letter": 25, "better": 25, "setter": 5}
    texts = [f"{w.replace('h', 'H')}-{w};" * (n // 2) + w * (n % 2) for w, n in words.items()]
    rows = [(i, t, "en") for i, t in enumerate([*texts, None, "", "x" * 70_000, "x" * 70_000, "12 ×÷×÷×÷ 3"] * 2)]
    spark.createDataFrame(rows, "doc_id bigint, text string, word string").repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    n: Counter = Counter()
    for i, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.encode().lower().decode()
            h = zlib.crc32(f"{i}:{run}".encode())
            n[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 199 == 0 else run] += 1
    n = Counter({w: c for w, c in n.items() if len(w) >= 6 and c >= 5})
    near = {w: [v for v in n if within_one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 5 * n[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    found = {tuple(r) for r in spelling.document_spellings(spark, str(tmp_path)).collect()}
    assert found == {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}
    assert sum(v is not None for v in form.values()) > 5


def test_long_chains_of_forms_and_empty_tables(spark):
    # each word is five times as frequent as the one before, and one letter longer
    words = spark.createDataFrame([("abcdef" + "g" * i, 5 ** (i + 1)) for i in range(12)], "word string, n bigint")
    assert {r["root"] for r in spelling.spelling_variants(words).collect()} == {"abcdef" + "g" * 11}
    assert spelling.spelling_variants(words.where("n < 0")).count() == 0


LONG = "The harbour lies between two hills, and boats come in with the evening tide. " * 3


@pytest.mark.parametrize("page, text", [
    ("", ""),
    ("<nav><a href=/>Home</a></nav>", ""),
    (f"<body><nav><li><a>Home</a><li>News</nav><article><h1>A  title</h1><p><b>One<br>two &amp; three<p>Short.<script>x('</p>')</script>"
     "<div class='ad'>Buy!</div><p>End</article><footer>&copy; site", "A title\nOne two & three\nShort.\nEnd"),
    (f"<div id=menu><a>Home</a> more</div><div class=content><h2>Title of the day</h2><p>{LONG}<div class=comments><p>{LONG}</div></div>"
     "<div class='site-footer'>All rights</div>", f"Title of the day\n{LONG.strip()}"),
    (f"<table><tr><td><a>Home</a><td><a>News</a></table><ul><li><a>x</a><li><a>y</a></ul><p>{LONG}<p>It was so.<p>{LONG}<ul><li><a>x</a></ul><a>Next</a>",
     f"{LONG.strip()}\nIt was so.\n{LONG.strip()}"),
    ("<main><article class=teaser>Other news</article><article><header><h1>T</h1></header><ul><li>a<ul><li>b</ul><li>c</ul>" + LONG
     + "<aside>see also</aside></article></main>", f"T\na\nb\nc\n{LONG.strip()}"),
    ("<p title=\"a > b\">kept</p><!-- never <p>ended", "kept"),
])
def test_main_text(page, text):
    assert articles.main_text(page) == text


def test_page_rows(spark):
    pages = spark.createDataFrame([(1, None, "old", 7), (2, "<article>é中</article>", "old", 7)], "page_id bigint, html string, text string, other int")
    found = articles.article_texts(pages, pages.columns).drop("html").orderBy("page_id").collect()
    assert [r.asDict() for r in found] == [
        {"page_id": 1, "other": 7, "text": "", "n_chars": 0}, {"page_id": 2, "other": 7, "text": "é中", "n_chars": 2}]
    assert articles.article_texts(pages.where(F.lit(False)), ["page_id"]).count() == 0
