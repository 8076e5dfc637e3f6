"""Operators on training text, on small made-up rows that hold nulls, empty texts, repeated
rows, very long texts and extra columns."""

from __future__ import annotations

import io
import os
import zipfile

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import (
    decontaminate, jaccard_join, language, license_scan, packing, quality, secret_scan, token_count, topk_search, warc_zip,
)
from strata.llm.shingles import shingle_set

WORDS = "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper kapok larch maple nettle oak pine quince rowan spruce teak".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200).split()
    near = " ".join([*base[:100], "changed", *base[101:]])
    rows = [(1, " ".join(base)), (2, near), (3, " ".join(base)), (3, " ".join(base)), (4, None), (5, ""), (None, None), (None, "!!"),
            (6, prose(2, 60_000)), (7, "oak"), (8, "Oak!"), (9, prose(3, 50))]
    return spark.createDataFrame([(i, t, "x", 1, 0.5) for i, t in rows], "doc_id long, text string, `class` string, `n` int, score double")


def empty(docs):
    return docs.limit(0)


def test_jaccard_join(docs):
    rows = jaccard_join.similar_documents(docs).collect()
    got = sorted(((r.doc_id, r.class_id, r.n_links) for r in rows), key=str)
    assert got == sorted([(1, 1, 3), (2, 1, 3), (3, 1, 3), (3, 1, 3), (4, 4, 0), (5, 5, 0), (None, None, 0), (None, None, 0),
                          (6, 6, 0), (7, 7, 1), (8, 7, 1), (9, 9, 0)], key=str)
    kept = jaccard_join.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([1, 4, 5, None, None, 6, 7, 9], key=str)
    assert jaccard_join.similar_documents(empty(docs)).count() == 0


def test_similarity_matrix_in_blocks():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 12_000, rng.integers(1, 9_000)).astype(np.uint64)) for _ in range(12)]
    sets += [s[: int(len(s) * 0.8) + 1] for s in sets]
    want = [[len(np.intersect1d(a, b)) / len(np.union1d(a, b)) >= 0.8 for b in sets] for a in sets]
    assert (jaccard_join.similar(sets, sets, 0.8) == np.array(want)).all()
    assert jaccard_join.prefix_length(0.8) == 5 and len(shingle_set("a b", 5)) == 1 and not len(shingle_set("", 5))


def test_license_places_and_notices(spark):
    notice = license_scan.NOTICES[2][1].replace("free of charge, to", "free of any charge to")
    rows = [(1, "MIT License, mit-license"), (2, notice), (3, None), (4, "the General Public\nLicense"), (4, "the General Public\nLicense"), (5, "mit licenses")]
    got = {(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in license_scan.license_report(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {(1, 4, 2, 0, 2, "mit", "mit"), (3, 0, 0, None, None, "", ""), (4, 4, 1, 1, 1, "gpl", "gpl"), (5, 2, 0, None, None, "", "")} <= got
    assert [r[2:] for r in got if r[0] == 2] == [(0, None, None, "", "mit")]


def test_trigram_queries_and_secrets(docs, spark):
    query = secret_scan.trigram_query
    assert query("[0-9a-f]{24,}") == [] and query("AKIA[A-Z0-9]+") == [{frozenset({b"aki", b"kia"})}]
    assert {b"tok", b"oke", b"ken"} in query(secret_scan.RULES[0].pattern)[0]
    # Made-up credentials.
    text = "é token = 'abc' Password: \"s3cretvalue\" AKIA" + "Z9" * 8 + " " + "ab12" * 6 + " " + "x" * 50
    rows = spark.createDataFrame([(1, text, 9), (2, None, 0), (3, "", 0)], "doc_id long, text string, n_chars long")
    found = {r.doc_id: [(s.kind, text[s.begins : s.ends]) for s in r.found] for r in secret_scan.secret_spans(rows).collect()}
    assert found == {1: [("assign", 'Password: "s3cretvalue'), ("access", "AKIA" + "Z9" * 8), ("hex", "ab12" * 6)], 2: [], 3: []}
    clean = {r.doc_id: r for r in secret_scan.redact_secrets(rows).collect()}
    assert clean[1].text == "é token = 'abc' [secret]\" [secret] [secret] " + "x" * 50 and clean[1].n_chars == len(clean[1].text)
    assert clean[2].text is None and clean[3].text == ""
    assert secret_scan.redact_secrets(docs).columns == docs.columns


def test_reworded_benchmark_items(spark):
    item = "A train leaves the old station at 9 and travels 120 km before lunch. How many km does it travel if it leaves at 9 again tomorrow?"
    items = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    moved = item.replace("9", "7").replace("120", "300")
    mixed = item.replace("at 9 and", "at 4 and").replace("at 9 again", "at 6 again")
    docs = spark.createDataFrame([(1, f"{prose(4, 40)}. {item} {prose(5, 40)}", "x"), (2, moved, "x"), (3, mixed, "x"), (4, prose(6, 80), "x"), (5, None, "x"), (6, "", "x")],
                                 "doc_id long, text string, found_key_ string")
    got = {(r.doc_id, r.item_id): r.changed for r in decontaminate.contaminated(docs, items).collect()}
    assert got[1, 1] is False and got[2, 1] is True and {d for d, _ in got} <= {1, 2, 3}
    assert {4, 5, 6} <= {r.doc_id for r in decontaminate.remove_contaminated(docs, items).collect()}


def leaks(spark, items: list[str], texts: list[str]) -> set[tuple[int, int]]:
    """Numbers of the texts that hold an item, with the item's number."""
    frame = lambda key, rows: spark.createDataFrame(list(enumerate(rows)), f"{key} long, text string")
    return {(r.doc_id, r.item_id) for r in decontaminate.contaminated(frame("doc_id", texts), frame("item_id", items)).collect()}


def test_copied_passage_with_one_changed_mention(spark):
    item = f"Every morning Tom walks along {prose(11, 20)} and then our friend Tom goes home."
    assert leaks(spark, [item], [item.replace("friend Tom", "friend Tim"), prose(12, 60)]) == {(0, 0)}


def test_windows_of_an_item_stand_in_order(spark):
    question, words = "What is the capital of France?", prose(13, 24).split()
    parts = [" ".join(words[i : i + 6]) for i in range(0, 24, 6)]
    scattered = f" {prose(14, 60)} ".join(reversed(parts))
    longer = " ".join([*words[:8], "now", "and", "then", *words[8:16], "again", *words[16:]])
    texts = ["Berlin is the capital of Germany.", "So what is the capital of France?", scattered, longer]
    assert leaks(spark, [question, " ".join(words)], texts) == {(1, 0), (3, 1)}


def test_short_items_and_items_of_values_are_found_word_for_word(spark):
    items = ["Solve 3x + 5 = 20", "Name three primes", "Add 3 km, 4 km, 5 km, 6 km and 7 km.", "What is the capital of France?"]
    texts = [f"{prose(15, 9)}. Solve 3x + 5 = 20. {prose(16, 9)}", "Solve 4x + 6 = 30", "Please name three primes!", "Name three rivers",
             "Now add 3 km, 4 km, 5 km, 6 km and 7 km.", "Question: What is the capital of France?", ""]
    assert leaks(spark, items, texts) == {(0, 0), (2, 1), (4, 2), (5, 3)}


def test_longest_chain():
    chain = decontaminate.longest_chain
    assert chain([(5, [0, 1, 2], True)]) == (3, True)
    assert chain([(5, [0, 1], True), (8, [2, 3], False)]) == (4, False)
    assert chain([(5, [2, 3], True), (8, [0, 1], True)]) == (2, True)
    assert chain([(5, [0, 1], True), (500, [2, 3, 4], True)]) == (3, True)
    assert chain([(8, [0, 1], True), (5, [6, 7], True)]) == (4, True)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.normal(0, 1 + i % 5, 6)]) for i in range(400)]
    vectors += [(500 + i, vectors[20][1]) for i in range(30)] + [(40, vectors[40][1]), (600, None), (601, [1.0, None]), (620, [float("nan")])]
    rows = topk_search.quantised(spark.createDataFrame(vectors, "vec_id long, e array<double>"), "vec_id", "e")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk_search.top_k(rows, rows.filter("id % 20 = 0"), 7).collect()}
    usable = [(i, np.floor(64 * np.array(v))) for i, v in vectors[:431]]
    want = {}
    for at, (i, q) in enumerate(usable[:430]):
        if i % 20 == 0:
            best = sorted((-int(q @ v), j) for k, (j, v) in enumerate(usable) if k != at)[:7]
            want |= {(i, n + 1): (j, -s) for n, (s, j) in enumerate(best)}
    assert got == want


def test_token_counts_and_splicing(docs):
    from strata.llm.tokens import load, tokenizer_json

    library = load(tokenizer_json("byte_bpe_50k.json"))
    count = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    rows = token_count.token_counts(docs, chunk=5_000).collect()
    assert sorted(((r.doc_id, r.n_tokens) for r in rows), key=str) == sorted(((r.doc_id, count(r.text)) for r in docs.collect()), key=str)
    starts = lambda t: np.array([a for a, _ in library.encode(t, add_special_tokens=False).offsets], np.int64)
    for text in ("a" * 3_000, "  \n" * 900, "it's  \t é " * 400, "日本語" * 300 + " a", "a<|endoftext|> b \x1c c" * 90):
        assert token_count.count_in_chunks(starts, text, 120, 8) == count(text)


def test_remembered_words_equal_whole_texts():
    from strata.llm.tokens import PieceMemory, load, lower_words, tokenizer_json, with_spaces

    letters = [chr(c) for c in range(0x30000) if chr(c).isalpha()]
    texts = ["BELED\u0130YES\u0130, \u0130l.", "One<|EndOfText|> two <|endoftext|>, <|ENDOFTEXT|>.", *(f"A{c}, b{c}. {c}" for c in letters)]
    for name, cut in (("word_bpe_49k.json", lower_words), ("byte_bpe_50k.json", with_spaces)):
        library = load(tokenizer_json(name))
        got = PieceMemory(library, tuple, lambda parts: sum(parts, ()), cut).of(texts)
        want = [tuple(e.ids) for e in library.encode_batch_fast(texts, add_special_tokens=False)]
        assert [t for t, a, b in zip(texts, got, want) if a != b] == []


def test_words_met_again_are_encoded_once(monkeypatch):
    from strata.llm import tokens

    monkeypatch.setattr(tokens, "MEMORY", 3)
    library, made = tokens.load(tokens.tokenizer_json("word_bpe_49k.json")), []
    memory = tokens.PieceMemory(library, lambda ids: made.append(ids) or tuple(ids), list, tokens.lower_words, tokens.LetterWords(library))
    for text in ("one two", "one three four", "five", "one"):
        memory.of([text])
    assert len(made) == 5


def test_letter_words_equal_the_library():
    from strata.llm import tokens

    library = tokens.load(tokens.tokenizer_json("word_bpe_49k.json"))
    letters, words = tokens.LetterWords(library), [f"th{chr(c)}ing" for c in range(0x30000) if tokens._only_letters(f"th{chr(c)}ing")]
    want = [e.ids for e in library.encode_batch_fast(words, add_special_tokens=False)]
    assert [w for w, ids in zip(words, want) if letters.ids(w) != ids] == [] and len(words) > 50_000


def test_quality_scores_need_little_memory():
    import tracemalloc

    net = quality.train([prose(1, 60), prose(2, 60).replace(" ", "#")], np.array([1.0, 0.0]), rounds=1)
    texts = pa.array([prose(3, 300_000)], pa.large_string())
    tracemalloc.start()
    net.scores(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6


def test_quality_learns_from_bytes():
    good, bad = [prose(i, 60) for i in range(80)], [prose(i, 60).replace(" ", "### ") for i in range(80)]
    net = quality.train(good[:60] + bad[:60], np.array([1.0] * 60 + [0.0] * 60), rounds=250)
    scores = net.scores(pa.array([*good[60:], *bad[60:], "", prose(1, 30_000)], pa.large_string()))
    assert (scores[:20] > 0.5).all() and (scores[20:40] < 0.5).all() and 0 <= scores[40] <= 1 and scores[41] > 0.5


def test_chunks_cover_every_window_once():
    for n in (0, 1, 7, 8, 255, 256, 257, 2_000):
        data = (np.arange(n) % 250 + 1).astype(np.uint8)
        cut, text = quality.chunks(data, np.array([0, n]))
        windows = sum(int((c != 0).sum()) - quality.WIDTH + 1 for c in cut if (c != 0).sum() >= quality.WIDTH)
        assert windows == max(0, n - quality.WIDTH + 1) and len(cut) == len(text) >= 1


def test_language_and_rejection():
    a, b = [prose(i, 40) for i in range(120)], [prose(i, 40).replace("a", "ö").replace("e", "u") for i in range(120)]
    model = language.train(a[:100] + b[:100], ["x"] * 100 + ["y"] * 100)
    names, scores = model.predict(pa.array([a[110], b[110], "", "12 !", a[111] * 200], pa.large_string()))
    assert names == ["x", "y", "und", "und", "x"] and scores[2] == scores[3] == 0 and (scores <= 1).all()


def test_rare_languages_are_learned(spark):
    rows = [(i, prose(i, 12), "x") for i in range(3_000)] + [(5_000 + i, prose(i, 12).replace("a", "ö").replace("e", "u"), "y") for i in range(12)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 200)
    assert model.names == ["x", "y"]
    assert model.predict(pa.array([rows[-1][1], rows[0][1]], pa.large_string()))[0] == ["y", "x"]


def test_packing_plan_has_no_gaps(docs):
    rng = np.random.default_rng(1)
    for lengths in (rng.integers(1, 257, 3_000), np.full(90, 100), np.array([256]), np.array([], int)):
        counts, places, seen = np.bincount(lengths, minlength=257), {}, {}
        for length, first, n, sequence, each, base in packing.plan_sequences(counts, 256):
            assert first == seen.get(length, 0)
            seen[length] = first + n
            for k in range(n):
                places.setdefault(sequence + k // each, []).append((base + k % each * length, length))
        assert all(seen.get(k, 0) == n for k, n in enumerate(counts))
        for held in places.values():
            ends = np.cumsum([n for _, n in sorted(held)])
            assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 256
        assert len(places) <= 1.03 * lengths.sum() / 256 + 20
    rows = packing.pack(docs, 2_048).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows) and sum(r.length == 1 for r in rows) == 3
    assert packing.pack(empty(docs)).count() == 0


def test_warc_round_trip(spark, tmp_path):
    pages = [(3, "u", "<p>é</p>"), (1, None, "<p>é</p>"), (1, None, "<p>é</p>"), (2, "a b", None), (5, "u", ""), (None, "u", "<p>é</p>"), (7, "u", "z" * 200_000)]
    marked = warc_zip.mark_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = warc_zip.read_packages(warc_zip.write_packages(marked, str(tmp_path), 2), str(tmp_path)).collect()
    want = [(1, "response", None), (1, "revisit", 1), (2, "response", None), (3, "revisit", 1), (5, "revisit", 2), (7, "response", None), (None, "revisit", 1)]
    assert sorted(((r.page_id, r.record_type, r.refers_to) for r in got), key=str) == sorted(want, key=str)
    assert {r.payload_bytes for r in got} == {0, 9, 200_000}


def test_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as z:
        z.writestr("a", b"first member")
        z.writestr("b", b"second member", zipfile.ZIP_DEFLATED)
        z.writestr("c", b"third member")
    assert b"PK\x06\x07" in file.getvalue()
    members = warc_zip.stored_members(file, len(file.getvalue()))
    assert {n: warc_zip.read_range(file, *at) for n, at in members.items()} == {"a": b"first member", "c": b"third member"}
    with pytest.raises(ValueError):
        warc_zip.stored_members(io.BytesIO(b"no package"), 10)


def test_pipeline_runs_over_the_tables(spark):
    import corpus_pipeline

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = corpus_pipeline.run(spark, tables).collect()
    docs = {r.doc_id for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    assert rows and {r.doc_id for r in rows} < docs
