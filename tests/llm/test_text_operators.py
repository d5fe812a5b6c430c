"""Each text operator against a brute-force version, a round trip or held-out
labels, over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ordergate.llm import (
    bpe,
    components,
    decontaminate,
    doc_fingerprints,
    html_text,
    license_scan,
    license_texts,
    line_dedup,
    near_dedup,
    repeated_text,
    toxicity,
    warc,
)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = "river Stone cloud über maple signal 42 harbour, lantern. quiet".split()


def prose(seed: int, n_words: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(50)) for _ in range(n_words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Copies, near copies, shared lines, empty, null and long texts."""
    one = prose(1, 200)
    near = one.replace(one.split()[100], "changed", 1)
    shared = "This line stands in several made-up documents."
    return [
        (1, one), (2, one), (3, near), (4, None), (5, ""), (6, " \n\t"), (7, "short"),
        (8, f"{prose(2, 30)}\n{shared}\nend"), (9, f"\t{shared.upper()} \n{prose(3, 30)}"), (10, f"{shared}\n{shared}\nÀ bientôt"),
        (11, prose(4, 8000)), (12, prose(5, 60) + one[300:900]), (13, "a" * 500),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a column whose name an operator uses itself."""
    return spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, row string").repartition(3)


def by_id(df) -> dict:
    rows = [tuple(row) for row in df.collect()]
    found = {row[0]: row[1:] for row in rows}
    assert len(found) == len(rows)
    return found


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_licence_phrases_and_notices(spark):
    rows = [
        (1, "All rights reserved. CC BY; all RIGHTS, reserved!"),
        (2, "x Licensed under the Apache License, Version 2.0 y"),
        (3, "the GNU general public licence"),
        (4, None),
        (5, "Redistribution and use in source and binary forms, with or without CHANGES, are permitted provided that the following conditions are met"),
    ]
    found = {row.id: row for row in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_words, found[1].n_phrases, found[1].first_phrase, found[1].last_phrase) == (8, 3, 0, 5)
    assert found[1].phrase_labels == ["cc-by", "reserved"]
    assert [(span.label, span.first_word, span.end_word) for span in found[2].spans] == [("apache-2.0", 1, 9)]
    assert found[3].spans == [] and found[4].n_words == 0 and found[4].first_phrase is None
    assert found[5].spans[0].label == "bsd" and 0.8 <= found[5].spans[0].cover < 1


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("licensed under the GNU General Public License, version 2", {"gpl-2.0"}),
        ("licensed under the GNU General Public License, version 3 or later", {"gpl-3.0"}),
        ("under the terms of the GNU Lesser General Public License", {"lgpl"}),
        ("under the terms of the GNU General Public License", set()),
        ("subject to the terms of the Mozilla Public License, v. 1.1", {"mpl"}),
        ("subject to the terms of the Mozilla Public License, v. 2.0", {"mpl", "mpl-2.0"}),
        ("licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", {"cc-by-nc"}),
        ("licensed under a Creative Commons Attribution 4.0 International License", {"cc-by"}),
        ("Licensed under CC BY-NC-SA 3.0.", {"cc-by-nc-sa"}),
        ("Licensed under the Apache License, Version 1.1", set()),
        ("released under the MIT license", {"mit"}),
    ],
)
def test_version_and_variant_decide_the_licence(text, labels):
    scanner = license_scan.Scanner(license_scan.PHRASES, license_texts.TEMPLATES, 3, 8, 0.8)
    assert {span["label"] for span in scanner.scan(text.encode())["spans"]} == labels


def test_every_licence_text_is_told_by_its_own_label():
    scanner = license_scan.Scanner({}, license_texts.TEMPLATES, 3, 8, 0.8)
    for notice in license_texts.TEMPLATES:
        spans = scanner.scan(f"Made up for {notice.text} the test".encode())["spans"]
        assert (notice.label, 1.0) in {(span["label"], span["cover"]) for span in spans}, notice.text


def test_longest_runs_equal_brute_force():
    rnd = random.Random(2)
    templates = [[rnd.choice([b"a", b"b", b"c"]) for _ in range(12)] for _ in range(4)]
    automaton = license_scan.Automaton()
    for words in templates:
        automaton.add(words)
    held = {tuple(words[i:j]) for words in templates for i in range(12) for j in range(i + 1, 13)}
    for size in range(1, 6):
        for _ in range(60):
            run, state = [rnd.choice([b"a", b"b", b"c"]) for _ in range(size)], 0
            for word in run:
                state = automaton.follow[state].get(word) if state is not None else None
            assert (state is not None) == (tuple(run) in held)


def test_benchmark_passages(spark):
    item, other = (" ".join(f"w{random.Random(seed + at).randrange(10**6)}" for at in range(40)) for seed in (100, 900))
    words = item.split()
    words[7], words[20], words[33] = "one", "two", "three"
    rows = [(1, f"{prose(12, 50)} {item.upper()} end"), (2, " ".join(words)), (3, prose(13, 300)), (4, None), (5, " ".join(item.split()[:8]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "too short")], "item_id long, text string")
    found = {row.row.doc_id: [(leak.item_id, leak.n_words, leak.n_equal) for leak in row.leaks] for row in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {1: [(7, 40, 40)], 2: [(7, 40, 37)], 3: [], 4: [], 5: []}


def test_short_benchmark_items_with_replaced_words_equal_brute_force():
    rnd = random.Random(8)
    items = [[f"w{at}x{i}" for i in range(rnd.randrange(15, 31))] for at in range(300)]
    items[0] = items[0][:15]
    texts, want = [], []
    for at, words in enumerate(items):
        gone = {5, 10} if at == 0 else set(rnd.sample(range(len(words)), rnd.randrange(len(words) // 3)))
        texts.append(" ".join(["before", *("other" if i in gone else word for i, word in enumerate(words)), "after"]).encode())
        stretches = [(i, j, sum(k not in gone for k in range(i, j))) for i in range(len(words)) for j in range(i + 1, len(words) + 1)]
        leaks = [(n, i - j) for i, j, n in stretches if n >= 10 and 5 * n >= 4 * (j - i)]
        want.append([(at, *max(leaks))] if leaks else [])
    benchmark = decontaminate.Benchmark(list(range(300)), [" ".join(words).encode() for words in items], 10, 0.8)
    found = [[(leak["item_id"], leak["n_equal"], -leak["n_words"]) for leak in leaks] for leaks in benchmark.leaks(texts)]
    assert want[0] == [(0, 13, -15)] and found == want


def test_benchmark_items_of_repeated_words_equal_brute_force():
    rnd = random.Random(5)

    def looping(size: int) -> list[str]:
        words = [rnd.choice("abc") for _ in range(rnd.randint(1, 4))] * size
        return [word if rnd.random() > 0.05 else "x" for word in words[:size]]

    items, texts = [looping(rnd.randint(8, 25)) for _ in range(12)], [looping(rnd.randint(0, 50)) for _ in range(12)]
    benchmark = decontaminate.Benchmark(list(range(12)), [" ".join(words).encode() for words in items], 10, 0.8)
    found = [{leak["item_id"]: leak["n_equal"] for leak in leaks} for leaks in benchmark.leaks([" ".join(words).encode() for words in texts])]
    for words, leaks in zip(texts, found, strict=True):
        for number, item in enumerate(items):
            most = 0
            for shift in range(-len(item), len(words)):
                equal = [words[at] == item[at - shift] for at in range(max(0, shift), min(len(words), shift + len(item)))]
                sums = [0, *itertools.accumulate(equal)]
                for i, j in itertools.combinations(range(len(sums)), 2):
                    if 5 * (sums[j] - sums[i]) >= 4 * (j - i):
                        most = max(most, sums[j] - sums[i])
            assert leaks.get(number, 0) == (most if most >= 10 else 0)


def test_a_long_text_of_one_word_is_searched_in_reasonable_time():
    items = [b"0 " * 100, b"0 " * 90 + b"end " * 10, b"0 " * 100_000]
    benchmark = decontaminate.Benchmark([1, 2, 3], items, 10, 0.8)
    began = time.monotonic()
    (found,) = benchmark.leaks([b"0 " * 100_000])
    assert [(leak["first_word"], leak["n_equal"]) for leak in found] == [(0, 100), (0, 90), (0, 100_000)]
    assert time.monotonic() - began < 30


def test_near_duplicates_equal_all_pairs(docs, texts):
    found = by_id(near_dedup.near_duplicates(docs))

    def simhash(text: str | None) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        shingles = [" ".join(words[at : at + 4]) for at in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))

    prints = {i: simhash(text) for i, text in texts}
    assert {i: row[0] % (1 << 64) for i, row in found.items()} == prints
    root = {i: i for i in prints}
    for _ in prints:
        root = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {i: row[1] for i, row in found.items()} == root


def test_vantage_point_shards_lose_no_link():
    rnd = np.random.default_rng(3)
    centres = rnd.integers(0, 1 << 63, 60, dtype=np.uint64)
    prints = np.unique(np.concatenate([centres ^ (np.uint64(1) << rnd.integers(0, 64, 60, dtype=np.uint64)) for _ in range(12)]))
    ids = np.arange(len(prints))
    root = ids.copy()
    for one, other in list(near_dedup.shard_links(prints, ids, 4)) * 20:
        root[one] = root[other] = min(root[one], root[other])
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    want = ids.copy()
    for _ in range(20):
        want = np.where(near, want, len(ids)).min(axis=1)
    assert (root == want).all()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    found = by_id(components.components(spark.createDataFrame(links, "a long, b long")))
    assert found == {i: (0,) for i in range(1, 21)} | {i: (100,) for i in range(101, 140)}


def test_toxicity_on_held_out_rows(spark):
    rnd = random.Random(4)
    rows = [(i, prose(i, 40) + (f" {rnd.choice(['grunk', 'blarf'])} grunk" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (400, None, None), (401, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic").where(~toxicity.held_out()))
    scores = {row.row.doc_id: row.score for row in toxicity.score_texts(table, model).collect()}
    assert all((scores[i] >= 0.7) == bool(label) for i, _, label in rows) and scores[400] == scores[401] < 0.7


def test_nearest_examples_are_exact():
    rnd = random.Random(5)
    words = [(f"w{i}".encode(), 1 + i / 7) for i in range(40)]
    rows = [(i, i % 2, [(word, rnd.randrange(1, 4)) for word, _ in rnd.sample(words, 5)]) for i in range(900)]
    model = toxicity.Model.build(words, rows)
    vectors = np.zeros((900, 40), np.float32)
    for vector, (_, _, counts) in zip(vectors, rows, strict=True):
        for word, count in counts:
            vector[model.words[word]] = (1 + np.log(count)) * dict(words)[word]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert 0 < len(model.common) < 40
    for at in range(0, 900, 60):
        held = np.flatnonzero(vectors[at])
        [(found, similar)] = model.nearest([(held, vectors[at][held])])
        assert len(found) == toxicity.NEAREST and np.allclose(similar, (vectors @ vectors[at])[found], atol=1e-5)
        assert np.allclose(similar, np.sort(vectors @ vectors[at])[::-1][: len(similar)], atol=1e-5)


def test_toxicity_with_few_labels(spark):
    """Of 52 labelled texts six are toxic, and each of two words stands in three of these only."""
    rows = [(i, prose(300 + i, 40) + (f" {('grunk', 'blarf')[i % 2]}" if i < 6 else ""), int(i < 6)) for i in range(52)]
    rows += [(52 + i, prose(400 + i, 40) + (f" {('grunk', 'blarf')[i % 2]}" if i < 6 else ""), None) for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {row.row.doc_id: row.score for row in toxicity.score_texts(table, toxicity.fit(table, table)).collect()}
    assert [i for i, score in sorted(scores.items()) if score >= 0.7] == [*range(6), *range(52, 58)]


def test_archives_give_back_every_page(spark, tmp_path):
    html = "<p>Tricky \r\n\r\nWARC/1.1\r\n\n page</p>" * 5
    rows = [(3, "http://a.example/x?y#z", html), (2, None, html), (5, "http://b.example/", html), (4, "u", "tiny"), (6, "v", "tiny"), (7, "w", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = str(tmp_path / "archives")
    warc.write_captures(pages, folder)
    captures = warc.assemble(warc.read_records(spark, folder)).collect()
    assert len(captures) == 6 and all(row.request.record_type == "request" and len(row.metadata) == 1 for row in captures)
    found = {int(row.metadata[0].fields.split(": ")[1]): row.response for row in captures}
    assert {i: row.record_type for i, row in found.items()} == {2: "response", 3: "revisit", 5: "revisit", 4: "response", 6: "response", 7: "response"}
    for i, _, payload in rows:
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload or ""), sha(payload or ""))
        assert found[i].record_type == "revisit" or bytes(found[i].payload).decode() == (payload or "")
    assert found[3].refers_to == found[5].refers_to == found[2].record_id


def test_ids_equal_the_tokenizers_library(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, vocabulary = tokenizers.Tokenizer.from_file(path), bpe.Vocabulary.from_file(path)
    rows = by_id(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    for i, text in texts:
        assert rows[i] == (library.encode(text or "", add_special_tokens=False).ids, text or "")
    rnd, encoder = random.Random(6), bpe.Encoder(vocabulary, max_known=50)
    odd = ["".join(rnd.choice("aAé1 \n\t.!'s日 ") for _ in range(80)) + "<|endoftext|> x" for _ in range(200)]
    for _ in range(2):
        assert [ids.tolist() for ids in encoder.encode(odd)] == [e.ids for e in library.encode_batch(odd, add_special_tokens=False)]


def test_fingerprints_follow_the_text(spark, docs, texts, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {row.doc_id: row for row in doc_fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    for (i, text), (_, after) in zip(texts, [*texts[1:], texts[0]], strict=True):
        text, after = text or "", after or ""
        cut = len(text) // 4
        assert found[i].n_chars == len(text) and found[i].edited_sha256 == sha(text[: len(text) - cut] + after[:cut])
    assert found[1].fingerprint == found[2].fingerprint and found[1].near_next == 1
    assert found[11].near_edited > 0.65 > found[11].near_next


def test_radius_search_equals_all_pairs(spark):
    rnd = random.Random(7)
    prints = [rnd.getrandbits(64) for _ in range(40)]
    prints += [value ^ sum(1 << bit for bit in rnd.sample(range(64), rnd.randrange(6))) for value in prints * 5]
    signed = [(value - (1 << 64) if value >> 63 else value,) for value in prints]
    table = spark.createDataFrame(signed, "print long")
    want = {one[0]: (sum((value ^ one[0]) % (1 << 64) >= 0 and ((value ^ one[0]) % (1 << 64)).bit_count() <= 3 for value in prints),) for one in signed}
    assert by_id(doc_fingerprints.count_near(table, table)) == want


def test_repeated_passages_equal_brute_force(docs, texts):
    seen, want = set(), {}
    for i, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept = bytes(byte for byte, cut in zip(data, gone, strict=True) if not cut)
        want[i] = (kept, len(data), sum(gone), len([run for run in bytes(gone).split(b"\0") if run]))
    assert {i: (bytes(row[0]), *row[1:]) for i, row in by_id(repeated_text.remove_repeats(docs)).items()} == want


def test_repeated_lines_equal_brute_force(docs, texts):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = {row.row.doc_id: (row.row.text, row.lines.n_lines, row.lines.n_dropped) for row in line_dedup.drop_repeated_lines(docs).collect()}
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        assert found[i] == ("\n".join(kept), len(lines), len(lines) - len(kept))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("just text", "just text"),
        ("<nav>Menu</nav><article><h1>A&amp;B</h1><p>x,&nbsp; <b>y</b>z<br>w<p>end.</article><footer>f</footer>", "A&B x, yz w end."),
        ("<script>var a='</p>';</script><div class='post with-sidebar'><h1>T</h1><p>One, two.</p></div><div id=comments><p>I, too, say so.</p></div>", "T One, two."),
        ("<header>Site</header><main><header><h1>T</h1></header><p>Body.</p><form>Sign up</form><aside>More</aside></main>", "T Body."),
        ("<div class=cookie-notice>We use, many, cookies.</div><div><p>Long enough, and fine.</p><p>Ok.</p></div>", "Long enough, and fine. Ok."),
        (
            "<div><ul><li><a>Home</a></ul></div><div class=content>"
            + "".join(f"<section><h2>{n}</h2><div><p>Part {n}, one.</p><p>Part {n}, two.</p></div></section>" for n in "ABC")
            + "</div>",
            "A Part A, one. Part A, two. B Part B, one. Part B, two. C Part C, one. Part C, two.",
        ),
        (
            "<div>Intro <b>here</b>.<div><section><div><p>One, two, three, four.</p></div></section></div><div><section><div><p>Five.</p></div></section></div></div>",
            "Intro here. One, two, three, four. Five.",
        ),
    ],
)
def test_main_text(html, text):
    assert html_text.Page(html).main_text() == text


def test_operators_take_an_empty_table(spark, docs):
    empty = docs.where(F.lit(False))
    vocabulary = bpe.Vocabulary.from_file(bpe.default_vocabulary())
    benchmark = spark.createDataFrame([], "item_id long, text string")
    model = toxicity.fit(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    for result in (
        license_scan.scan_licenses(empty),
        decontaminate.find_leaks(empty, benchmark),
        near_dedup.near_duplicates(empty),
        toxicity.score_texts(empty, model),
        bpe.encode(empty, vocabulary),
        repeated_text.remove_repeats(empty),
        line_dedup.drop_repeated_lines(empty),
    ):
        assert result.count() == 0


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    item = prose(50, 40)
    rows = [(i, prose(100 + i, 60), 0) for i in range(40)]
    rows += [(40, rows[0][1], 9), (41, f"{prose(60, 50)} {item}", 9), (42, None, 9)]
    rows += [(43 + i, f"{prose(200 + i, 60)} grunk", 9) for i in range(20)]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i >= 43)) for i in [*range(40), *range(43, 63)]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(40), 42}
    assert found[3].decoded_sha256 == sha(rows[3][1]) and found[42].n_tokens == 0
