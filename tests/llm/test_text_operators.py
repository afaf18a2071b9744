"""Document operators against plain Python on small made-up tables."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from llm.rows import ODD_TEXTS, documents, prose

from tallyworks.llm import decontaminate, line_dedup, packing, quality, sharding, simhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
EDGE = " \t\n\x0b\x0c\r"


def many(rows):
    return Counter(tuple(map(str, row)) for row in rows)


# --- line dedup ---------------------------------------------------------------

SHARED = "This  Line of forty characters is everywhere!"


def line_texts():
    pick = random.Random(5)
    pool = [f"Common line number {i} with enough characters to count" for i in range(6)] + [SHARED, "short", "", "É" * 45, "é" * 45]
    texts = [(i, "\n".join(pick.choice(pool) + pick.choice(["", " ", "\t"]) for _ in range(pick.randrange(1, 9)))) for i in range(60)]
    return texts + [(i, f"own {i}\n{SHARED.upper()}\nend") for i in range(60, 70)] + ODD_TEXTS


def expected_lines(texts, min_docs=5, min_chars=40):
    holders = defaultdict(list)
    for doc_id, text in texts:
        for key in {line.strip(EDGE).translate(LOWER) for line in (text or "").split("\n")}:
            holders[key].append(-1 if doc_id is None else doc_id)
    out = []
    for doc_id, text in texts:
        lines = (text or "").split("\n")
        keys = [line.strip(EDGE).translate(LOWER) for line in lines]
        kept = [
            line for line, key in zip(lines, keys)
            if len(key) < min_chars or len(holders[key]) < min_docs or max(holders[key]) == doc_id
        ]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


@pytest.mark.parametrize("batches", [1, 7])
def test_repeated_lines_go_from_all_but_the_last_document(spark, batches):
    texts = line_texts()
    found = line_dedup.drop_repeated_lines(documents(spark, texts), batches=batches)
    assert set(found.columns) == {"doc_id", "text", "lang", "source", "n_chars", "_words", "items", "key", "n_lines", "n_dropped"}
    assert many(found.select("doc_id", "text", "n_lines", "n_dropped").collect()) == many(expected_lines(texts))


def test_line_runs_are_compacted_and_leave_out_settled_lines(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path / "runs"), min_docs=2, fanout=3)
    for day in range(9):
        runs.add(spark.createDataFrame([(1, 1, 100 - day), (1, 1, 90 - day), (day, 2, day)], "key_a long, key_b long, doc_id long"))
    assert len(runs.paths()) == 1
    merged = {(r.key_a, r.key_b): (r.n_docs, r.last_doc) for r in runs.merged().collect()}
    assert merged[1, 1] == (2, 100)  # settled by the first batch, so the others add nothing
    assert len(merged) == 10


# --- near duplicates ------------------------------------------------------------


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    windows = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(window, 42) for window in windows]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(values, distance=2):
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= distance:
                parent[root(a)] = root(b)
    return {v: root(v) for v in values}


def test_near_duplicate_groups_match_all_pairs(spark):
    texts = ODD_TEXTS[:]
    for i in range(60):
        words = prose(i // 6, 700).split()
        if i % 6:
            words[i * 7 % 700] = f"changed{i}"
        texts.append((i, " ".join(words)))
    found = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    prints = [(doc_id, plain_simhash(text)) for doc_id, text in texts]
    root = groups_of({p for _, p in prints})
    smallest = {}
    for doc_id, p in prints:
        if doc_id is not None:
            smallest[root[p]] = min(doc_id, smallest.get(root[p], doc_id))
    assert many((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == many((d, p, smallest.get(root[p])) for d, p in prints)


def test_fingerprints_link_up_to_two_bits_and_chains_close(spark):
    pick = random.Random(2)
    base = [pick.getrandbits(64) for _ in range(5)]
    values = set(base)
    for value in base:  # a chain of steps of two bits, longer than the radius, and one of three bits
        for step in range(1, 9):
            value ^= (1 << (7 * step % 64)) | (1 << (7 * step + 3) % 64)
            values.add(value)
        values.add(value ^ 0b111 << 40)
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"))
    found = defaultdict(set)
    for row in simhash.connected(links).collect():
        found[row.root].add(row.node % 2**64)
    expected = defaultdict(set)
    for v, r in groups_of(values).items():
        expected[r].add(v)
    assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_one_document_of_each_group_stays(spark):
    texts = [(5, prose(1, 80)), (3, prose(1, 80)), (9, prose(2, 80)), (4, None), (8, "")]
    kept = simhash.keep_first_of_groups(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 9]
    assert kept.columns == documents(spark, []).columns


def test_one_row_stays_of_groups_without_ids_and_of_repeated_rows(spark):
    text = prose(1, 700)
    variants = (text.replace(" ", f" changed{i} ", 1) for i in range(1000))
    near = next(v for v in variants if 0 < (plain_simhash(v) ^ plain_simhash(text)).bit_count() <= 2)
    other = prose(2, 80)
    kept = simhash.keep_first_of_groups(documents(spark, [(None, text), (None, near), (None, near), (7, other), (7, other), (None, other), (8, prose(3, 80))]))
    rows = kept.collect()
    assert sorted((r.doc_id or 0) for r in rows) == [0, 7, 8]
    assert {r.text for r in rows} - {text, near} == {other, prose(3, 80)}


# --- benchmark decontamination ------------------------------------------------

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_hits_match_a_plain_window_search(spark):
    items = [(1, prose(100, 40)), (2, prose(101, 13)), (3, "Tiny Item"), (4, None), (5, "..."), (6, prose(100, 40)), (None, prose(103, 20)), (7, "a b c d e f")]
    texts = ODD_TEXTS + [
        (1, prose(1, 50) + ". " + prose(100, 40).upper() + "! " + prose(2, 30)),
        (2, prose(100, 12)), (3, prose(3, 20) + " " + prose(101, 13)), (4, "a tiny, item; tiny item"), (5, prose(103, 20)),
        (6, " ".join(prose(100, 40).split()[5:25])), (7, "a b c d e f a b c d e f"), (8, prose(9, 300)), (9, ("the " * 40)),
    ]
    windows = defaultdict(set)
    for item_id, text in items:
        words = WORDS.findall((text or "").translate(LOWER))
        for start in range(max(1, len(words) - 12)) if words else ():
            windows[tuple(words[start : start + 13])].add(item_id)
    expected = []
    for doc_id, text in texts:
        words = WORDS.findall((text or "").translate(LOWER))
        hit, held = set(), set()
        for window, ids in windows.items():
            for start in range(len(words) - len(window) + 1):
                if tuple(words[start : start + len(window)]) == window:
                    hit.update(range(start, start + len(window)))
                    held |= ids
        expected.append((doc_id, len(words), len(hit), sorted(str(i) for i in held if i is not None)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contamination(documents(spark, texts), benchmark)
    assert many((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()) == many(expected)
    # Blocks of a few windows each give the same places as one broadcast.
    spans = decontaminate.contaminated_spans(documents(spark, texts), benchmark)
    blocks = decontaminate.contaminated_spans(documents(spark, texts), benchmark, block_rows=9)
    assert many(spans.collect()) == many(blocks.collect())
    clean = decontaminate.drop_contaminated(documents(spark, texts), benchmark)
    bad = {d for d, n, hit, _ in expected if hit and 20 * hit >= n}
    assert many((r.doc_id, r.text) for r in clean.collect()) == many((d, t) for d, t in texts if d not in bad)


# --- quality rules ---------------------------------------------------------------


def test_measures_match_plain_counts(spark):
    pick = random.Random(3)
    texts = ODD_TEXTS + [(i, prose(i, pick.randrange(1, 400), vocabulary=pick.choice([2, 9, 60]))) for i in range(40)]
    texts += [(50, "a b c a b c"), (51, "x x x x"), (52, "# * $ %\n# * $ %\n\n\n!"), (53, "a b c d a b c")]
    expected = []
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count, inside = Counter(windows), set()
        for i, window in enumerate(windows):
            if count[window] > 1:
                inside |= {i, i + 1, i + 2}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)))
    found = quality.measured(documents(spark, texts).select("doc_id", "text"))
    assert many(found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()) == many(expected)


def test_good_prose_stays_and_junk_goes(spark):
    good = "The house of the old man is on the hill, and it was sold to a family from the town. "
    varied = good + " ".join(f"{a} {b}" for a, b in zip(prose(1, 60).split(), ["the", "of", "and"] * 20))
    junk = [prose(2, 80), " ".join(w + "###" for w in varied.split()), " ".join(w.upper() + "!!" for w in varied.split()), "the of and " * 40]
    texts = [(1, varied), *enumerate(junk, 2), (9, None)]
    assert [r.doc_id for r in quality.keep_good(documents(spark, texts)).collect()] == [1]
    verdicts = {r.doc_id: r.failed_rules for r in quality.judge_quality(documents(spark, texts)).collect()}
    assert verdicts[1] == [] and "few_stop_words" in verdicts[2] and "symbols" in verdicts[3]
    assert "shouting" in verdicts[4] and "repetitive" in verdicts[5]


def test_prose_of_other_languages_is_not_judged_by_english_stop_words(spark):
    fill = [f"{a}{b}" for a in "bdgklmnprst" for b in ("ave", "ilo", "uma", "ero", "ani", "osk")]  # made-up words, all different
    texts = [
        (1, " ".join(f"{word} и" if i % 9 == 0 else "слово" + "абвгдежзик"[i % 10] * (1 + i // 10) for i, word in enumerate(fill))),
        (2, " ".join(f"{word} się w" if i % 9 == 0 else word for i, word in enumerate(fill))),
        (3, " ".join(fill)),
    ]
    assert [r.failed_rules for r in sorted(quality.judge_quality(documents(spark, texts)).collect())] == [[], [], ["few_stop_words"]]


def test_repeated_windows_are_exact_in_very_long_texts(spark):
    words = [f"{i:x}" for i in range(200_000)]
    text = " ".join([*words, *words[70:80]])
    assert quality.measured(documents(spark, [(1, text)]).select("doc_id", "text")).first().n_repeat_words == 20


# --- sharding and packing ----------------------------------------------------------


def test_shards_are_contiguous_gapless_and_near_equal(spark):
    texts = ODD_TEXTS + [(i, prose(i, 5 + i % 40)) for i in range(500)]
    rows = sharding.shard_by_bytes(documents(spark, texts), shards=8).collect()
    assert many((r.doc_id, r.size, r.text_crc32) for r in rows) == many((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in texts)
    by_shard = defaultdict(list)
    for row in rows:
        by_shard[row.shard].append(row)
    ids = []
    for shard in range(8):
        placed = sorted(by_shard[shard], key=lambda r: r.slot)
        assert [r.slot for r in placed] == list(range(len(placed)))
        ids += [-1 if r.doc_id is None else r.doc_id for r in placed]
    assert ids == sorted(ids)
    sizes = [sum(r.size for r in by_shard[s]) for s in range(8)]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)


def test_packed_sequences_hold_every_text_once(spark):
    texts = ODD_TEXTS[5:7] + [(i, prose(i, 1 + i * i % 900) + "é" * (i % 5)) for i in range(80)] + [(99, "ü" * 30_000)]
    rows = packing.pack_documents(documents(spark, texts), buffer_bytes=50_000).collect()
    back = defaultdict(dict)
    for row in rows:
        assert len(row.text.encode()) == row.n_bytes <= row.capacity and row.capacity in (2048, 4096, 8192)
        assert row.capacity == 2048 or row.n_bytes > row.capacity // 2
        parts = row.text.split(packing.END)[:-1]
        for doc_id, start, length, part in zip(row.doc_ids, row.starts, row.lengths, parts, strict=True):
            assert start not in back[doc_id] and len(part.encode()) == length
            back[doc_id][start] = part
    assert {d: "".join(p for _, p in sorted(parts.items())) for d, parts in back.items()} == dict(texts)


def test_packed_ids_come_back_unchanged(spark):
    large = 2**53 + 1
    packed = packing.pack_documents(documents(spark, [(large, "a"), (None, "b"), (-large, "c")]).coalesce(1)).collect()
    assert {i for r in packed for i in r.doc_ids} == {large, None, -large}
    named = packing.pack_documents(spark.createDataFrame([("x-1", "a"), (None, "b")], "doc_id string, text string"))
    assert named.schema["doc_ids"].dataType.elementType.typeName() == "string" and {i for r in named.collect() for i in r.doc_ids} == {"x-1", None}


def test_best_fit_choice_matches_a_plain_search():
    pick = random.Random(9)
    for _ in range(200):
        sizes, capacities = [pick.randrange(1, 101) for _ in range(pick.randrange(1, 25))], (30, 60, 100)
        bins, free, to_come = [], 0, sum(sizes)  # [capacity, room, pieces]
        for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
            to_come -= sizes[i]
            fitting = [b for b in bins if b[1] >= sizes[i]]
            if not fitting:
                after = max(0, to_come - sum(b[1] for b in bins))
                costs = {c: packing.sequence_cost(c) / (sizes[i] + min(c - sizes[i], after)) for c in capacities if c >= sizes[i]}
                best = min(costs, key=lambda c: (costs[c], c))
                fitting = [[best, best, []]]
                bins += fitting
            tightest = min(fitting, key=lambda b: b[1])
            tightest[1] -= sizes[i]
            tightest[2].append(i)
        expected = [(min(c for c in capacities if c >= full - room), pieces) for full, room, pieces in bins]
        assert [(b.capacity, b.pieces) for b in packing.best_fit(sizes, capacities)] == expected


def test_best_fit_fills_the_tightest_bin_and_shrinks_bins():
    bins = packing.best_fit([60, 50, 40, 38, 9], (64, 100))
    assert sorted(i for b in bins for i in b.pieces) == list(range(5))
    assert all(sum([60, 50, 40, 38, 9][i] for i in b.pieces) + b.room == b.capacity for b in bins)
    assert [b.capacity for b in packing.best_fit([10], (64, 100))] == [64]


# --- empty tables -------------------------------------------------------------------


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    benchmark = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert decontaminate.contamination(none, benchmark).count() == 0
    assert decontaminate.contamination(documents(spark, [(1, "some words")]), benchmark.limit(0)).first().n_hit == 0
    assert quality.judge_quality(none).count() == 0
    assert sharding.shard_by_bytes(none).count() == 0
    assert packing.pack_documents(none).count() == 0
