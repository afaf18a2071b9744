"""The corpus pipeline and the ready-made queries over small made-up tables."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from llm.rows import prose

import corpus_pipeline
from tallyworks.llm import queries as Q
from tallyworks.llm.packing import END

STOPS = ["the", "of", "and", "to", "in"]
SHARED = "This line of made-up legal text stands in a good many of the documents."


def clean(seed, words=300):
    """Nonsense with enough stop words to pass for prose."""
    return " ".join(f"{word} {STOPS[i % 5]}" if i % 4 == 0 else word for i, word in enumerate(prose(seed, words, 3000).split()))


DOCS = [
    *((i, clean(i) + f"\n{SHARED}") for i in range(1, 9)),
    (20, clean(1) + f"\n{SHARED}"),  # an exact copy of document 1
    (21, prose(500, 200, 3000)),  # no stop words
    (22, clean(22) + " " + prose(900, 60)),  # holds the benchmark item
    (23, "too short"), (24, None), (25, ""), (30, clean(30) + f"\n{SHARED}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))

    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{out}/{name}.parquet")

    put("documents", [(i, text, "en", "web", len(text or "")) for i, text in DOCS], "doc_id long, text string, lang string, source string, n_chars long")
    put("benchmark", [(7, prose(900, 60)), (8, None)], "item_id long, text string")
    put("labels", [(i, 1, i % 2) for i, _ in DOCS], "doc_id long, quality int, toxic int")
    put("pages", [(1, "https://a.example/1", "<article><p>One</p><p>Two"), (2, None, None)], "page_id long, url string, html string")
    return out


def test_pipeline_packs_what_each_stage_keeps(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    pieces = {}
    for row in packed:
        for doc_id, start, part in zip(row.doc_ids, row.starts, row.text.split(END), strict=False):
            pieces.setdefault(doc_id, {})[start] = part
    texts = {doc_id: "".join(part for _, part in sorted(parts.items())) for doc_id, parts in pieces.items()}
    assert texts == {i: clean(i) for i in range(1, 9)} | {30: clean(30) + f"\n{SHARED}"}  # the last holder keeps the shared line


def test_pipeline_runs_on_empty_tables_and_cleans_up(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == 0
    path = spark._jvm.org.apache.hadoop.fs.Path(result.inputFiles()[0]).getParent().getParent() if result.inputFiles() else None
    assert path is None or [s.getPath().getName() for s in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)] == ["4"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rows_of(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=repr)


def test_queries_state_what_the_operators_find(spark, folder):
    texts = {i: text or "" for i, text in DOCS}
    scores = Q.toxicity_scores(spark, folder)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    assert {r.doc_id: (r.held_out, r.predicted) for r in scores.collect()} == {r.doc_id: (zlib.crc32(str(r.doc_id).encode()) % 5 == 0, int(r.score >= 0.5)) for r in scores.collect()}

    holders = [i for i, text in texts.items() if SHARED in text]
    expected = [(i, text.count("\n") + 1, int(i in holders and i != max(holders)), sha(text.removesuffix("\n" + SHARED) if i != max(holders) else text)) for i, text in texts.items()]
    assert rows_of(Q.repeated_lines_dropped(spark, folder), "doc_id", "n_lines", "n_dropped", "kept_sha256") == sorted(expected, key=repr)

    assert rows_of(Q.secrets_found(spark, folder), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans") == sorted(((i, 0, 0, 0, sha(""), "") for i in texts), key=repr)
    assert rows_of(Q.page_main_text(spark, folder), "page_id", "text", "n_chars") == [(1, "One\n\nTwo", 8), (2, "", 0)]
    assert {r[1:] for r in rows_of(Q.byte_shards(spark, folder), "doc_id", "law", "grown_shard")} == {("bytes", None)}

    verdicts = {r.doc_id: (r.base_failed, r.kept) for r in Q.quality_verdicts(spark, folder).collect()}
    assert verdicts == {i: (i in (23, 24, 25), i not in (21, 23, 24, 25)) for i in texts}
    groups = {r.doc_id: (len(r.fingerprint), r.component_id) for r in Q.near_duplicates(spark, folder).collect()}
    assert groups == {i: (16, {20: 1, 25: 24}.get(i, i)) for i in texts}

    found = {r.doc_id: (r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in Q.benchmark_contamination(spark, folder).collect()}
    assert found == {i: (60, 1, sha("7"), True) if i == 22 else (0, 0, sha(""), False) for i in texts}
    copies = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in Q.exact_duplicates(spark, folder).collect()}
    assert copies == {i: ({20: 1, 25: 24}.get(i, i), 2 if i in (1, 20, 24, 25) else 1, i not in (20, 25)) for i in texts}
