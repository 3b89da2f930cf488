"""The whole corpus pipeline on the smallest tables: what each stage must drop, and what it must keep."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import corpus_pipeline


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _similar(sets, a, b):
    return 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])


def test_every_stage_drops_what_it_should_and_no_more(spark, small_tables, scratch, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "work_root", lambda _: scratch)
    columns = spark.read.parquet(f"{small_tables}/documents.parquet").columns
    result = corpus_pipeline.run(spark, small_tables)
    assert result.columns == [*columns, "shard", "slot"]
    docs = {r.doc_id: r for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    language, distinct, clean, mix, final = (
        [r.doc_id for r in spark.read.parquet(f"{scratch}/{n}").select("doc_id").collect()] for n in range(5))

    assert len(set(language)) == len(language)
    assert all(re.search(r"[^\W\d_]", docs[i].text) for i in language)
    prose = [i for i, r in docs.items() if r.lang and len((r.text or "").split()) >= 50]
    assert len(set(prose) & set(language)) >= 0.98 * len(prose)

    sets, kept = {i: _shingles(docs[i].text) for i in language}, set(distinct)
    assert not any(_similar(sets, a, b) for a in distinct for b in distinct if a < b)
    assert all(any(_similar(sets, i, other) for other in language if other != i) for i in set(language) - kept)

    plain = lambda text: " ".join(re.findall(r"\w+", (text or "").lower()))
    items = [plain(r.text) for r in spark.read.parquet(f"{small_tables}/benchmark.parquet").collect()]
    leaked = {i for i in distinct if any(item and item in plain(docs[i].text) for item in items)}
    assert leaked and set(clean) == kept - leaked

    assert set(mix) <= set(clean) and Counter(mix) == Counter(final)
    slots = defaultdict(list)
    for r in result.collect():
        slots[r.shard].append(r.slot)
        assert r.text == docs[r.doc_id].text
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
