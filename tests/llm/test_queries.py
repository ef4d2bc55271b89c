"""The text queries and the pipeline on a small folder of made-up tables, against brute force."""

import hashlib
import math
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from foldwise.llm import mixing, queries, sharding

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LINE = "this line is in so many documents that it has to go from most"


def _texts():
    rng = random.Random(12)
    words = [f"w{i}" for i in range(500)] + ["Été", "日本", "x" * 40]
    base = [" ".join(rng.choices(words, k=rng.choice([1, 4, 12, 80, 300]))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=70))
    copies = [base[5], base[5].upper(), f"{base[7]} {passage}", f"{passage} {base[9]}", f"a\n {LINE}\t\nb"]
    return [*base, *copies, *[f"{i}\n{LINE.upper()}\n{i}" for i in range(7)], None, "", " \n\t", "\n\n", "one"]


def _write(spark, path, docs):
    spark.createDataFrame(docs, DOCUMENTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(d[0], d[0] % 2, 0) for d in docs]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [("b1", " ".join((docs[3][1] or "").split()[:12])), ("b2", "one"), ("b3", None), ("b4", "")] if docs else []
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def docs():
    return [(i, t, "en", None if i % 7 == 0 else f"s{i % 4}", len(t or "")) for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, docs):
    return _write(spark, tmp_path_factory.mktemp("texts"), docs)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("none"), [])


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _split(text):
    return [w.decode() for w in (text or "").encode().split()]


def _lower(text):
    return (text or "").encode().lower().decode()


def _rows(query, spark, folder):
    return {r.doc_id: r for r in query(spark, folder).collect()}


def test_source_mixture(spark, folder, docs, empty):
    size = {d[0]: len(_split(d[1])) for d in docs}
    whole = defaultdict(int)
    for d in docs:
        whole[d[3]] += size[d[0]]
    weight = dict(zip(sorted(whole, key=lambda s: (s is None, s)), [3, 1, 2] * 9))
    target, rest, left = {}, dict(weight), 1.5 * sum(whole.values())
    while full := [s for s in rest if left * rest[s] / sum(rest.values()) > 2 * whole[s]]:
        for s in full:
            target[s] = 2.0 * whole[s]
        left = 1.5 * sum(whole.values()) - sum(target.values())
        rest = {s: w for s, w in rest.items() if s not in target}
    target |= {s: left * w / sum(rest.values()) for s, w in rest.items()}
    rows, taken = _rows(queries.source_mixture, spark, folder), defaultdict(int)
    for d in docs:
        r = rows[d[0]]
        assert (r["size"], r.source_size) == (size[d[0]], whole[d[3]]) and math.isclose(r.target, target[d[3]], rel_tol=1e-9)
        assert r.taken <= 2 * r["size"]
        taken[d[3]] += r.taken
    assert all(target[s] - 320 <= taken[s] <= target[s] + 1 for s in whole)  # less than a longest document short
    assert queries.source_mixture(spark, empty).count() == 0


def test_edit_fingerprints(spark, folder, docs, empty):
    rows, texts = _rows(queries.edit_fingerprints, spark, folder), [d[1] or "" for d in docs]
    for i, t in enumerate(texts):
        k, after = len(t) // 4, texts[(i + 1) % len(texts)]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(t), _sha(t[:len(t) - k] + after[:k]))
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
        assert all(rows[i].fingerprint == rows[j].fingerprint for j in range(i) if texts[j] == t)
    assert queries.edit_fingerprints(spark, empty).count() == 0


def test_near_duplicates(spark, folder, docs, empty):
    rows = _rows(queries.near_duplicates, spark, folder)
    for i, t, *_ in docs:
        w = _split(_lower(t))
        assert rows[i].n_shingles == (len({tuple(w[a:a + 5]) for a in range(max(1, len(w) - 4))}) if w else 0)
    assert rows[60].component_id == rows[61].component_id == 5 and rows[73].component_id == 73
    assert queries.near_duplicates(spark, empty).count() == 0


def test_benchmark_contamination(spark, folder, docs, empty):
    rows, item = _rows(queries.benchmark_contamination, spark, folder), _split(_lower(docs[3][1]))[:12]
    hit = [i for i, t, *_ in docs if _lower(t).split() == ["one"]]
    assert len(item) == 12 and hit and all((rows[i].n_hit, rows[i].items_sha256) == (1, _sha("b2")) for i in hit)
    assert rows[3].n_hit == 12 and rows[3].items_sha256 == _sha("b1") and not rows[4].contaminated and rows[4].items_sha256 == _sha("")
    assert queries.benchmark_contamination(spark, empty).count() == 0


def test_repeated_lines(spark, folder, docs, empty):
    keys, holders = {}, defaultdict(set)
    for i, t, *_ in docs:
        keys[i] = [_lower(x).strip(" \t\n\x0b\x0c\r") for x in (t or "").split("\n")]
        for k in keys[i]:
            holders[k].add(i)
    rows = _rows(queries.repeated_lines, spark, folder)
    for i, t, *_ in docs:
        kept = [x for x, k in zip((t or "").split("\n"), keys[i]) if len(k) < 40 or len(holders[k]) < 5 or max(holders[k]) == i]
        assert (rows[i].n_lines, rows[i].n_dropped, rows[i].kept_sha256) == (len(keys[i]), len(keys[i]) - len(kept), _sha("\n".join(kept)))
    assert sum(r.n_dropped for r in rows.values()) == 7 and queries.repeated_lines(spark, empty).count() == 0


def test_balanced_shards(spark, folder, docs, empty):
    rows, load = _rows(queries.balanced_shards, spark, folder), defaultdict(list)
    for i, t, *_ in docs:
        r, raw = rows[i], (t or "").encode()
        assert (r["size"], r.text_crc32, r.grown_shard) == (len(raw) + 1, zlib.crc32(raw), None)
        load[r.shard].append(r)
    mean, largest = sum(r["size"] for r in rows.values()) / 16, max(r["size"] for r in rows.values())
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in load.values())
    assert max(sum(r["size"] for r in own) for own in load.values()) <= mean + largest
    assert queries.balanced_shards(spark, empty).count() == 0


def test_document_quality_returns_every_document(spark, folder, docs, empty):
    rows = _rows(queries.document_quality, spark, folder)
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and r.predicted == (r.score >= 0.7) for i, r in rows.items())
    assert len(rows) == len(docs) and queries.document_quality(spark, empty).count() == 0


def test_columns_keep_their_values_whatever_their_names(spark, docs):
    names = ["_key", "_shard", "_place", "_start", "unit", "row", "order", "bucket", "rank", "start", "own"]
    rows = spark.createDataFrame(docs, DOCUMENTS).select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    for out in (mixing.mix(rows, queries.mixing_weights(rows)), sharding.with_slot(sharding.with_shard(rows))):
        assert out.columns[:len(rows.columns)] == rows.columns
        assert all(r[n] == f"{n}{r.doc_id}" for r in out.collect() for n in names)


def test_pipeline(spark, folder, docs, empty):
    source = {d[0]: d for d in docs}
    result = corpus_pipeline.run(spark, folder)
    rows = result.collect()
    assert result.columns == [*[c.split()[0] for c in DOCUMENTS.split(", ")], "shard"]
    assert all(tuple(r)[:-1] == source[r.doc_id] and 0 <= r.shard < 16 for r in rows)
    assert corpus_pipeline.run(spark, empty).count() == 0
    # Stage by stage: what a stage drops is what its operator finds.
    table = queries.read_table(spark, folder, "documents")
    kept = {r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, table, folder).collect()}
    groups = _rows(queries.near_duplicates, spark, folder)
    assert kept == {i for i, r in groups.items() if r.component_id == i}
    clean = {r.doc_id for r in corpus_pipeline.drop_benchmark_passages(spark, table, folder).collect()}
    assert clean == {i for i, r in _rows(queries.benchmark_contamination, spark, folder).items() if not r.contaminated}
