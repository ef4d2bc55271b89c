"""SimHash groups, clusters and codes of vectors against brute force, on small rows made up here."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from foldwise.llm import queries
from foldwise.llm.centroid_clusters import candidates, hilbert_place
from foldwise.llm.simhash import near_fingerprints
from foldwise.llm.vector_codes import Codebook

VECTORS = "vec_id long, embedding array<float>, label int, place int, vector string"  # the last two clash with inner names


def _vectors():
    rng = np.random.default_rng(4)
    middles = rng.normal(0, 0.3, (5, 64))
    rows = [(i, (middles[i % 5] + rng.normal(0, 0.1, 64)).astype("float32").tolist(), i % 4 or None) for i in range(300)]
    rows += [(300 + i, rows[7][1], 7) for i in range(60)]  # copies of one vector
    odd = [None, [None] + [0.1] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63]
    return rows + [(400 + i, v, 1) for i, v in enumerate(odd)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame([(*r, 1, "v") for r in _vectors()], VECTORS).repartition(3).write.parquet(f"{path}/embeddings.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], VECTORS).write.parquet(f"{path}/embeddings.parquet")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return path


def _kept(scale):
    return {i: [int(np.floor(scale * float(np.float32(x)))) for x in v] for i, v, _ in _vectors()
            if v is not None and None not in v and np.isfinite(v).all()}


def _sha(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def test_clusters(spark, folder, empty):
    kept = _kept(64)
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in kept.items()}

    for _ in range(3):
        own = assign()
        for k in range(16):
            members = [kept[i] for i in kept if own[i][1] == k]
            if members:
                centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    own = assign()
    rows = queries.embedding_clusters(spark, folder).collect()
    assert len(rows) == len(kept)
    for r in rows:
        assert (r.distance, r.cluster) == own[r.vec_id] and r.centroid_sha256 == _sha(centroids[r.cluster])
        assert r.cluster_inertia == sum(d for d, k in own.values() if k == r.cluster)
        assert r.inertia == sum(d for d, _ in own.values())
    assert queries.embedding_clusters(spark, empty).count() == 0


def test_codes(spark, folder, empty):
    kept = _kept(256)
    parts = {i: [v[4 * k:4 * k + 4] for k in range(16)] for i, v in kept.items()}
    books = [[parts[i][k] for i in sorted(parts)[:64]] for k in range(16)]

    def code(p, k):
        return min((sum((a - b) ** 2 for a, b in zip(p, e)), j) for j, e in enumerate(books[k]))

    for _ in range(2):
        for k in range(16):
            own = {i: code(p[k], k)[1] for i, p in parts.items()}
            books[k] = [[sum(x) // len(m) for x in zip(*m)] if (m := [parts[i][k] for i in own if own[i] == j]) else e
                        for j, e in enumerate(books[k])]
    want = {i: [code(p[k], k) for k in range(16)] for i, p in parts.items()}
    label = {i: x for i, _, x in _vectors()}
    rows = queries.embedding_codes(spark, folder).collect()
    assert len(rows) == len(kept)
    for r in rows:
        assert r.code == "".join(f"{j:02x}" for _, j in want[r.vec_id]) and r.error == sum(d for d, _ in want[r.vec_id])
        assert r.label_error == sum(d for i in want if label[i] == label[r.vec_id] for d, _ in want[i])
        assert r.codebooks_sha256 == _sha(x for b in books for e in b for x in e)
    assert queries.embedding_codes(spark, empty).count() == 0


def test_orchard_search_finds_the_first_nearest_entry():
    rng = np.random.default_rng(2)
    for entries in (1, 2, 64, 200):
        book = Codebook(rng.integers(-4, 5, (entries, 3)))  # so few values that entries repeat and tie
        points = rng.integers(-6, 7, (3000, 3))
        apart = ((points[:, None] - book.entries[None]) ** 2).sum(axis=2)
        code, distance = book.nearest(points)
        assert (code == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_the_curve_visits_every_cell_and_moves_one_step_at_a_time():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    place = hilbert_place(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_keep_every_nearest_centroid():
    rng = np.random.default_rng(3)
    for _ in range(50):
        x, c = rng.integers(-5, 6, (20, 4)) + rng.integers(-9, 10, 4), rng.integers(-12, 13, (9, 4))
        nearest = ((x[:, None] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
        assert set(nearest) <= set(candidates(x.min(axis=0), x.max(axis=0), c))


def _groups(items, linked):
    root = {i: i for i in items}
    for _ in root:
        before = dict(root)
        for a in items:
            for b in items:
                if linked(items[a], items[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if before == root:
            return root
    return root


def test_similar_documents(spark, tmp_path, empty):
    rng = random.Random(6)
    base = [" ".join(rng.choices([f"W{i}" for i in range(400)], k=n)) for n in (1, 3, 4, 5, 80, 900, 900)]
    edited = [" ".join([*t.split()[:k], "new", *t.split()[k + 1:]]) for t in base[5:] for k in (9, 300, 650)]
    texts = [*base, *edited, base[5].lower() + "\n", None, "", " \t\x0b ", "Été été", "a\x1cb c d e"]

    def fingerprint(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = dict(enumerate(map(fingerprint, texts)))
    want = _groups(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.similar_fingerprints(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len(rows) == len(texts) and len(set(want.values())) < len(texts) - 3
    assert queries.similar_fingerprints(spark, empty).count() == 0


@pytest.mark.parametrize("segments", [2, 3, 5])
def test_no_near_fingerprint_is_missed(spark, segments):
    rng = random.Random(segments)
    found = {rng.getrandbits(64) for _ in range(20)}
    for p in list(found):  # chains of prints, each a few bits from the one before
        for _ in range(12):
            for b in rng.sample(range(64), rng.randint(1, 6)):
                p ^= 1 << b
            found.add(p)
    signed = {p - (p >> 63 << 64): p for p in found}
    want = _groups(dict(sorted(signed.items())), lambda a, b: (a ^ b).bit_count() <= 4)
    rows = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"), segments=segments).collect()
    assert {p: p for p in signed} | {r.doc: r.component for r in rows} == want
