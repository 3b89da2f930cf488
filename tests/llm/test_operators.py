"""Each operator against a brute-force version, an exact round trip or held-out rows; all rows are made up here."""

from __future__ import annotations

import hashlib
import pickle
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from geoconcord.llm import (decontamination, html_text, jaccard_join, language_id, mixing, nearest_vectors, queries,
                            repeats, sharding, url_reputation, warc)
from geoconcord.llm.wordhash import shingle_set

DOC = "doc_id long, text string, source string, lang string, size int"


def _words(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Fresh texts, exact and near copies of some, chains of slow change, and odd rows."""
    rng = random.Random(4)
    out = [_words(rng, rng.choice([3, 8, 15, 40, 120, 400])) for _ in range(60)]
    for base in out[:25]:
        words = base.split()
        for _ in range(4):
            words = list(words)
            words[rng.randrange(len(words))] = _words(rng, 1)
            out.append(" ".join(words))
    return out + out[:10] + [None, "", " \t ", "one", "ONE", "Ünï cödé", out[30] * 20]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, (None, "b", "a", "c")[i % 4], None, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC).repartition(3)


def _groups(texts, width, percent):
    lower = lambda t: (t or "").encode().translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256)))
    sets = []
    for t in texts:
        w = re.findall(rb"[^\x20\x09-\x0D]+", lower(t))
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (1, 60)])
def test_jaccard_groups_equal_brute_force(docs, texts, width, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_groups(docs, width=width, percent=percent).collect()}
    assert [got[i] for i in range(len(texts))] == _groups(texts, width, percent)


def test_jaccard_groups_find_sets_that_the_index_may_miss(docs, texts, monkeypatch):
    whole = jaccard_join.index_entries
    monkeypatch.setattr(jaccard_join, "index_entries", lambda s, m: (whole(s, m)[0], len(s) < 20))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_groups(docs, width=4, percent=85).collect()}
    assert [got[i] for i in range(len(texts))] == _groups(texts, 4, 85)


def test_similar_sets_meet_in_the_index():
    rng, similarity = np.random.default_rng(1), jaccard_join.Similarity(85)
    for size in [6, 7, 12, 13, 20, 40, 90, 300, 2000] * 20:
        a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        gone = similarity.most_differences(len(a)) // 2
        b = np.unique(np.concatenate([a[gone:], rng.integers(0, 1 << 63, gone // 2).astype(np.uint64)]))
        if similarity.holds(a, b):
            (x, short_a), (y, short_b) = (jaccard_join.index_entries(s, similarity) for s in (a, b))
            assert short_a or short_b or np.intersect1d(x, y).size


def test_profiles_never_rule_out_a_similar_set():
    rng, similarity = np.random.default_rng(3), jaccard_join.Similarity(80)
    for size in [1, 2, 9, 127, 128, 129, 600, 5000] * 25:
        a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        gone, new = rng.integers(0, len(a) // 4 + 1, 2)
        b = np.unique(np.concatenate([a[gone:], rng.integers(0, 1 << 63, new).astype(np.uint64)]))
        one, other = (np.frombuffer(jaccard_join.profile(x), np.uint64) for x in (a, b))
        least, true = int(jaccard_join.differences(one, other)), len(np.setxor1d(a, b))
        assert 0.8 * true - 4 <= least <= true
        assert similarity.possible(len(a) + len(b), least) or not similarity.holds(a, b)


def test_large_index_entries_are_compared_in_blocks(docs, texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SETS_PER_BLOCK", 2)
    monkeypatch.setattr(jaccard_join, "NEAREST_TURNS", 0)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_groups(docs, width=4, percent=85).collect()}
    assert [got[i] for i in range(len(texts))] == _groups(texts, 4, 85)


def test_percentages_that_the_index_cannot_serve_are_refused(docs):
    with pytest.raises(ValueError):
        jaccard_join.jaccard_groups(docs, percent=50)


@pytest.mark.parametrize("length", [40, 60])
def test_repeats_equal_brute_force(docs, texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in raw for i in range(len(b) - length + 1))
    got = {r.doc_id: r for r in repeats.remove_repeats(docs, length=length).collect()}
    for i, b in enumerate(raw):
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - length + 1):
            if seen[b[k:k + length]] > 1:
                gone[k:k + length] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        kept = bytes(x for x, g in zip(b, gone) if not g)
        assert (got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (sum(gone), spans, hashlib.sha256(kept).hexdigest())


def test_merge_of_front_coded_runs_is_sorted():
    rng = random.Random(2)
    runs = [sorted(bytes(rng.choices(b"ab\0", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 40))) for _ in range(7)]
    out = [s for _, s, _ in repeats.merged([repeats.decoded(*repeats.front_coded(r)) for r in runs])]
    assert out == sorted(s for r in runs for s in r)


def test_leaks_are_found_and_clean_documents_kept(spark):
    rng = random.Random(8)
    items = [(i, _words(rng, 20), _words(rng, 6)) for i in range(40)] + [(98, None, None), (99, "too short", "")]
    item = lambda i: f"{items[i][1]} {items[i][2]}"
    texts = [f"{_words(rng, 300)} {item(3).upper()} {_words(rng, 90)}", item(5), _words(rng, 500), items[7][1], None, "",
             f"{item(1)} {_words(rng, 9)} {item(2)}", " ".join(sorted(item(4).split()))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, question string, answer string")
    for per_index in (700, 1 << 20):
        found = decontamination.find_leaks(docs, table, chars_per_index=per_index).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 3), (1, 5), (6, 1), (6, 2)]
        assert sorted(r.doc_id for r in decontamination.drop_leaked(docs, table, chars_per_index=per_index).collect()) == [2, 3, 4, 5, 7]


def test_leaks_with_a_changed_word_in_a_short_answer_are_found():
    rng = random.Random(12)
    question, answer, other = _words(rng, 40), _words(rng, 7), _words(rng, 200)
    index = decontamination.ItemIndex.build([(1, question, answer)], 8)
    leaked = lambda text: [leak[0] for leak in index.leaks(text, 0.5, 0.8, 5)]
    words = answer.split()
    for changed in ([*words[:3], "changed", *words[4:]], words[:3] + words[4:], [*words[:3], "added", *words[3:]]):
        assert leaked(f"{other} {question} {' '.join(changed)} {other}") == [1]
    assert leaked(f"{other} {question} {other}") == leaked(f"{question} {' '.join(reversed(words))}") == []
    assert leaked(f"{question} {' zz zz zz '.join(words)}") == []


def test_short_items_leak_by_their_whole_word_sequence():
    rows = [(1, "Who wrote it?", "Ann Lee"), (2, "Why?", ""), (3, None, ""), (4, "who wrote", "it")]
    for more in ([], [(5, "one two three four five six seven", "eight nine")]):
        index = decontamination.ItemIndex.build(rows + more, 8)
        leaked = lambda text: sorted(leak[0] for leak in index.leaks(text, 0.5, 0.8, 5))
        assert leaked("So: who wrote it? Ann Lee!") == [1, 4] and leaked("Who wrote it? Lee Ann") == [4]
        assert leaked("why") == [2] and leaked("wrote it") == leaked("...") == leaked("") == []


def test_block_bounds_miss_no_item():
    rng = random.Random(3)
    vocabulary = _words(rng, 60).split()
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(8, 30))), "") for i in range(120)]
    index = decontamination.ItemIndex.build(rows, 8)
    hits = 0
    for unit in range(40):
        own = [t for t in range(len(index.terms)) if unit in index.postings(t)[0]]
        terms = np.unique(rng.sample(own, len(own) * 5 // 8) + rng.choices(range(len(index.terms)), k=25))
        total = defaultdict(float)
        for t in terms:
            for other, weight in zip(*index.postings(t)):
                total[other] += weight
        expected = sorted(u for u, s in total.items() if s >= 0.5)
        assert sorted(index.search(terms, 0.5)) == expected
        hits += len(expected)
    assert hits >= 20


def test_index_grows_with_the_words_of_its_items():
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(3000)])
    held = lambda n: len(pickle.dumps(decontamination.ItemIndex.build(
        [(i, " ".join(rng.choice(words, 480)), "") for i in range(n)], 8)))
    small, large = held(100), held(800)
    assert large < 9 * small and large < 60 * 800 * 480


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_archives_keep_every_payload_once(spark, scratch, broadcast_bytes):
    long = "<p>" + "x\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(3, "http://a/ b\n", long), (1, "http://c", long), (2, None, long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "é" * 60)]
    pages = spark.createDataFrame(rows, "record_id long, uri string, payload string")
    warc.write_archives(warc.resolve_revisits(pages, broadcast_bytes=broadcast_bytes), f"{scratch}/w", "2024-01-01T00:00:00Z")
    records = warc.read_archives(spark, f"{scratch}/w")
    got = {int(r.record_id): r for r in warc.restore_payloads(records).collect()}
    assert {i: r.payload for i, r in got.items()} == {i: p or "" for i, _, p in rows}
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {2: "1", 3: "1"}
    assert all(r.payload_bytes == len(r.payload.encode()) and r.payload_digest == hashlib.sha256(r.payload.encode()).hexdigest()
               for r in got.values())


def test_every_record_can_be_unpacked_alone(spark, scratch):
    texts = ["", "one", "more than 16 MB " * 1_100_000, "é" * 400]
    pages = spark.createDataFrame(list(enumerate(texts)), "record_id long, payload string").selectExpr("*", "'u' uri")
    warc.write_archives(warc.resolve_revisits(pages.coalesce(1)), f"{scratch}/w", "2024-01-01T00:00:00Z")
    content = b"".join(path.read_bytes() for path in Path(f"{scratch}/w").glob("part-*"))
    members = []
    while content:
        unpack = zlib.decompressobj(wbits=31)
        members.append(unpack.decompress(content))
        assert unpack.eof
        content = unpack.unused_data
    assert sum(m.startswith(b"WARC/1.1") for m in members) == len(texts) < len(members)
    assert {r.payload for r in warc.read_archives(spark, f"{scratch}/w").collect()} == set(texts)


def test_url_parts_rules_and_reputation(spark):
    rows = [(0, "HTTP://A.Example.NET/en/x?q"), (1, "http://example.net/de"), (2, "x://b.org/fr/"), (3, None), (4, "none"), (5, "x://net")]
    rows += [(10 + i, f"http://bad.example.com/{i}") for i in range(60)] + [(100 + i, f"http://good{i % 9}.fine.com/") for i in range(90)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    outcomes = spark.createDataFrame([(i, i < 100) for i, _ in rows if i >= 10 and i % 2], "page_id long, bad boolean")
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    got = {r.page_id: r for r in url_reputation.judge_urls(pages, outcomes, rules).collect()}
    assert len(got) == len(rows)
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(3)] == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"), ("example.net", "/de", "net/", "block"), ("b.org", "/fr/", "org/fr/", "allow")]
    assert (got[3].host, got[4].host, got[5].rule) == ("", "", None)
    assert {got[i].verdict for i in range(10, 70)} == {"block"} and {got[i].verdict for i in range(100, 190)} == {"allow"}


def test_domains_are_registered_under_the_longest_listed_suffix(spark):
    expected = {"a.b.c.uk": ("uk", "c.uk"), "a.b.co.uk:80": ("co.uk", "b.co.uk"), "x.y.city.co.uk": ("city.co.uk", "y.city.co.uk"),
                "co.uk": ("co.uk", "co.uk"), "host": ("host", "host"), "": ("", "")}
    outcomes = spark.createDataFrame([(h, None) for h in expected], "host string, bad boolean")
    got = url_reputation.host_reputation(outcomes, suffixes=["co.uk", "city.co.uk"]).collect()
    assert {r.host: (r.suffix, r.domain) for r in got} == expected


def test_pages_are_judged_by_the_labels_of_their_own_texts(spark, scratch):
    rng = random.Random(9)
    texts = [_words(rng, 40) for _ in range(80)]
    host = lambda i: "bad" if i < 40 else "good"
    # Page 79 - i carries text i, so equal numbers belong to different hosts.
    pages = [(79 - i, f"http://{host(i)}.{host(i)}s.com/{i}", f"<article><h1>{t[:9]}</h1><p>{t[:90]} <p>{t[90:]}</article>")
             for i, t in enumerate(texts)] + [(90, "http://good.goods.com/", "<p>"), (91, None, None)]
    documents = [*enumerate(texts), (100, texts[50]), (101, texts[50]), (102, " "), (103, None)]
    labels = [(i, int(i >= 40), 0) for i, _ in documents[:80]] + [(100, 1, 1), (101, 1, 0), (102, 0, 1), (103, 0, 1)]
    for name, rows, kind in (("pages", pages, "page_id long, url string, html string"), ("documents", documents, "doc_id long, text string"),
                             ("labels", labels, "doc_id long, quality int, toxic int")):
        spark.createDataFrame(rows, kind).write.parquet(f"{scratch}/{name}.parquet")
    got = queries.page_verdicts(spark, scratch).collect()
    assert len(got) == len(pages)
    assert {(r.host, r.verdict) for r in got} == {("bad.bads.com", "block"), ("good.goods.com", "allow"), ("", "allow")}


def test_nearest_vectors_reach_recall_and_break_ties_by_id(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((400, 16)).round(2)
    x[50:120] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [None] + [1.0] * 15)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    assert sorted(got) == list(range(0, 400, 20)) and got[0] == list(range(50, 70))
    best = {q: [int(i) for i in np.lexsort((np.arange(400), -sum(x[q, d] * x[:, d] for d in range(16)))) if i != q][:20] for q in got}
    assert np.mean([len(set(best[q]) & set(got[q])) / 20 for q in got]) >= 0.9


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    taken, target = Counter(), {}
    for r in rows:
        assert r.size == size[r.doc_id] and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(rows) == len(texts) and all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    again = {r.doc_id: r.taken for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.taken for r in rows}
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_shards_are_a_permutation(docs, texts):
    rows = sharding.shard_rows(docs).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(rows) == len(texts)
    for n in (1, 2, 5, 1000):
        places = sharding.permute(np.arange(n), n, 7)
        assert sorted(places) == list(range(n)) and (sharding.permute(places, n, 7, inverse=True) == np.arange(n)).all()


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    letters = {"aa": "abcde", "bb": "cdefg", "cc": "vwxyz", "dd": "aeiou", "ee": "klmno", "ff": "pqrst"}
    rows = [(_words(rng, 40, s), k) for k, s in letters.items() for _ in range(60)] + [(None, "aa"), ("x", None)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    fresh = [(_words(rng, 30, s), k) for k, s in letters.items() for _ in range(10)] + [(None, "und"), ("12 .", "und"), ("", "und")]
    from pyspark.sql import functions as F
    got = spark.createDataFrame(fresh, "text string, lang string").select("lang", language_id.identify_language(model, F.col("text")).alias("f")).collect()
    assert np.mean([r.lang == r.f.lang for r in got]) > 0.95 and all(r.f.lang == "und" for r in got[-3:])


def test_languages_are_learned_from_distinct_texts(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(t, k) for k, s in (("aa", "abcde"), ("bb", "vwxyz")) for t in [_words(rng, 20, s) for _ in range(400)] for _ in range(10)]
    sizes, bincount = [], np.bincount
    monkeypatch.setattr(language_id.np, "bincount", lambda x, **kw: sizes.append(len(x)) or bincount(x, **kw))
    language_id.fit_language_model(spark.createDataFrame(rows, "text string, lang string"), max_rows=1000)
    assert sizes == [800]


def test_main_text_of_deep_pages():
    def page(depth, inner):
        return "<div class=comments>" * depth + inner + "</div>" * depth

    article = lambda word: f"<article>{f'{word} ' * 60}</article>"
    # The only article of a page counts however many left-out elements hold it, read in time that grows with the page.
    start = time.monotonic()
    assert html_text.main_text(page(10_000, article("deep"))) == ("deep " * 60).strip()
    assert html_text.main_text("<div>" * 10_000 + article("deep") + "</section>" * 10_000) == ("deep " * 60).strip()
    assert time.monotonic() - start < 5
    # Of several, those within the fewest such elements; none within a form or a menu.
    text = html_text.main_text(page(1, article("near") + page(2, article("far"))))
    assert "near" in text and "far" not in text
    assert "form" not in html_text.main_text(page(1, f"<form>{article('form')}</form>" + page(1, article("far"))))


def test_main_text():
    page = """<html><head><title>t</title><style>p{}</style></head><body class="no-sidebar"><header>Site</header>
      <nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie notice">We use cookies</div>
      <article><h1>Head &amp; line</h1><p>First  <b>bold</b>\n text<br>goes on<p>Second &lt;b&gt;</p>
      <div class="comments"><p>Reader says</p></div></article><aside>Side</aside><form>Mail <input></form>
      <footer>&copy; x</footer><script>var a = "</p>";</script></body></html>"""
    assert html_text.main_text(page) == "Head & line\n\nFirst bold text goes on\n\nSecond <b>"
    plain = "<div><a href=x>a</a> <a href=y>b</a></div><div>" + "".join(f"<p>{'long text ' * 30}{i}</p>" for i in range(5)) + "</div>"
    assert html_text.main_text(plain).count("\n\n") == 4 and not html_text.main_text(plain).startswith("a")
    assert [html_text.main_text(x) for x in (None, "", "<p>", "<")] == ["", "", "", "<"]


def test_names_of_elements_do_not_cost_the_article():
    text = "long text " * 30
    for page in ("<article class='post comments-open'>{}</article>", "<div class='content has-sidebar'><p>{}</div>",
                 "<article class='promoted'>{}</article>", "<div class='widget'><div id='social'><article>{}</article></div></div>"):
        assert html_text.main_text(page.format(text)) == text.strip()
    comments = f"<div id='comments'><article>{text}too</article></div>"
    assert html_text.main_text(f"<article>{text}</article>{comments}") == text.strip()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOC)
    assert jaccard_join.jaccard_groups(docs).count() == repeats.remove_repeats(docs).count() == 0
    assert mixing.mix_sources(docs).count() == mixing.mixed_documents(docs).count() == sharding.shard_rows(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors.nearest_vectors(vectors, vectors).count() == 0
    items = spark.createDataFrame([], "item_id long, question string, answer string")
    assert decontamination.find_leaks(docs, items).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_reputation.judge_urls(pages, spark.createDataFrame([], "page_id long, bad boolean"), {}).count() == 0
    assert language_id.fit_language_model(docs).languages == []


def test_shingles_of_short_and_spaced_texts():
    assert len(shingle_set(b"", 4)) == 0 and len(shingle_set(b"a b", 4)) == 1
    assert (shingle_set(b"A  b\tc d e", 4) == shingle_set(b"a b c D E", 4)).all() and len(shingle_set(b"a b c d e", 4)) == 2


def test_language_fit_holds_few_copies_of_its_features(spark):
    # Texts made up for the test.
    docs = spark.range(4000).selectExpr("sha2(string(id), 256) AS text", "if(id % 2 = 0, 'a', 'b') AS lang")
    tracemalloc.start()
    try:
        language_id.fit_language_model(docs)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 3.5 * 4000 * language_id.BUCKETS * 4
