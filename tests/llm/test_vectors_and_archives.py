"""Nearest neighbours against all comparisons; damaged archives against the damage done."""

import numpy as np
from pyarrow import fs

from subledger.llm import fixity, neighbours


def test_nearest_vectors_match_all_comparisons(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16)) + 3 * rng.normal(size=(10, 16))[rng.integers(0, 10, 1500)]
    vectors[100:400] = vectors[0]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0, 2.0]), (50, rows[50][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        found = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(1500), -score.round(12)))[:5].tolist()
        assert [r.rank for r in found] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in found], score[[r.vec_id for r in found]])
        hits += len(set(best) & {r.vec_id for r in found})
    assert hits >= 0.9 * 5 * 30
    assert {r.query_id for r in got} == set(range(0, 1500, 50))


def test_shards_are_merged(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    index = neighbours.build_index(table, shard_size=100)
    assert index.count() == 6


def test_audit_finds_exactly_the_damaged_records(spark):
    rows = [(i, f"https://example.org/{i}", f"<p>{i}</p>" * (i % 7)) for i in range(300)] + [(None, None, None), (5, "https://example.org/5", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder, index = fixity.write_archive(pages)
    other = f"{folder}-replica"
    files, path = fs.FileSystem.from_uri(folder)
    _, target = fs.FileSystem.from_uri(other)
    files.create_dir(target)
    fs.copy_files(path, target, source_filesystem=files, destination_filesystem=files)
    assert fixity.audit(index, folder, other).count() == 0
    chosen = [r for r in index.collect() if r.page_id in (3, 77, 250)]
    for r in chosen:  # deliberately damage one byte of each
        with open(f"{target}/{r.file}", "r+b") as f:
            f.seek(r.start + r.size // 2)
            byte = f.read(1)[0]
            f.seek(r.start + r.size // 2)
            f.write(bytes([byte ^ 1]))
    with open(f"{target}/{chosen[0].file}", "ab") as f:
        f.write(b"more")
    found = fixity.audit(index, folder, other).collect()
    assert sorted(r.page_id for r in found if r.size) == [3, 77, 250]
    assert [r.page_id for r in found if not r.size] == [None]


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder, index = fixity.write_archive(pages)
    assert fixity.audit(index, folder, folder).count() == 0
    table = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert neighbours.nearest(table, table).count() == 0
