"""Corpus operators against brute force on small tables made up for the tests, odd rows included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from pyspark.sql import functions as F

from furrow.llm import (bpe, decontaminate, exact_dedup, files, near_dedup, pii, quality, repeats, run_index, shards,
                        token_store, warc)
from furrow.llm.pieces import PieceEncoder, slices

WORDS = "the river runs past old mills and new fields where farmers water beans at dawn before heat comes back".split()


def prose(seed: int, n: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(WORDS[i] + str(draw.integers(0, 90)) for i in draw.integers(0, len(WORDS), n))


LONG, OTHER = prose(1, 120), prose(2, 90)
TEXTS = {1: LONG, 2: LONG, 3: LONG.replace("the", "a", 1), 4: OTHER + " " + LONG[:400], 5: "", 6: None, 7: "one two", 8: "é ü 漢字 🙂 \n\n  x",
         9: OTHER, 10: OTHER + " tail", 11: "ab" * 300, 12: " ", 13: "ONE two"}


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns carry names that the operators use themselves."""
    rows = [(i, t, i, "x", 0, "y") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, shard long, digest string, n long, component string")


@pytest.fixture(scope="module")
def odd(spark, docs):
    """Repeated rows and rows without an id."""
    more = spark.createDataFrame([(1, LONG, 0, None, 0, None), (None, LONG, 0, None, 0, None), (None, None, 0, None, 0, None)], docs.schema)
    return docs.union(more)


def by_id(rows):
    return {r.doc_id: r for r in rows.collect()}


def data(i):
    return (TEXTS[i] or "").encode()


def test_run_index_matches_brute_force():
    draw = np.random.default_rng(0)
    for _ in range(20):
        parts = [bytes(draw.choice(list(b"ab"), draw.integers(0, 14)).tolist()) for _ in range(draw.integers(1, 8))]
        joined = b"".join(p + b"\xff" for p in parts)
        starts = np.cumsum([0, *(len(p) + 1 for p in parts)])[:-1]
        found = run_index.matching_statistics(np.frombuffer(joined, np.uint8), starts, 6)
        longest = [max((next((k for k in range(6) if max(i, j) + k >= len(joined) or joined[i + k] != joined[j + k]), 6)
                        for j in range(len(joined)) if j != i), default=0) for i in range(len(joined))]
        assert found.tolist() == longest


def check_repeats(found, texts):
    seen = Counter(text[k:k + 200] for text in texts.values() for k in range(len(text) - 199))
    for i, text in texts.items():
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone[k:k + 200] = True
        assert found[i].kept == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert sum(run.end - run.start for run in found[i].removed) == gone.sum()


def test_repeated_passages_are_removed(docs, odd, out_dir):
    check_repeats(by_id(repeats.remove_repeats(docs, f"{out_dir}/a")), {i: data(i) for i in TEXTS})
    assert repeats.remove_repeats(odd, f"{out_dir}/b").count() == len(TEXTS) + 3
    assert repeats.remove_repeats(docs.limit(0), f"{out_dir}/c").count() == 0


def test_passages_between_many_different_neighbours_are_removed(spark, out_dir, monkeypatch):
    """The contexts around the anchors of the passages are too many for one block, and some anchors lie at their edges."""
    texts = {i: prose(100 + i, 20 + i % 7) + LONG[i % 3:450 + i % 5] + prose(200 + i % 20, 40) for i in range(60)}
    texts |= {60 + i: "ab" * (150 + i) + prose(300 + i, 30) for i in range(20)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    monkeypatch.setattr(repeats, "BLOCK", 2000)
    check_repeats(by_id(repeats.remove_repeats(docs, f"{out_dir}/a")), {i: t.encode() for i, t in texts.items()})
    assert spark.read.parquet(f"{out_dir}/a/again/again/parts").count() > 0


def test_long_texts_are_searched_in_steps(docs, out_dir, monkeypatch):
    """What is removed doesn't depend on where a step ends."""
    whole = by_id(repeats.remove_repeats(docs, f"{out_dir}/whole"))
    steps, row = [], docs.select(F.lit(1).cast("long").alias("id_key"), F.lit(1).alias("text_key"), F.lit(LONG * 3).cast("binary").alias("text")).limit(1)
    for step in (1 << 20, 97):
        monkeypatch.setattr(repeats, "STEP", step)
        found = repeats.contexts(row, 200).collect()
        steps.append({at: r.anchor for r in found for at in range(r.start, r.start + r.size - 199)})
        assert len(steps[-1]) == sum(r.size - 199 for r in found) == len(LONG) * 3 - 199
    assert steps[0] == steps[1]
    assert by_id(repeats.remove_repeats(docs, f"{out_dir}/steps")) == whole


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_form_components(docs, odd, out_dir):
    found, sets = by_id(near_dedup.components(docs, f"{out_dir}/a")), {i: shingle_set(t) for i, t in TEXTS.items()}
    group = {i: i for i in TEXTS}
    for a in TEXTS:
        for b in TEXTS:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {k: new if v == old else v for k, v in group.items()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in TEXTS}
    assert near_dedup.components(odd, f"{out_dir}/b").count() == len(TEXTS) + 3
    assert near_dedup.components(docs.limit(0), f"{out_dir}/c").count() == 0


def test_large_groups_of_near_copies_stay_whole(spark, out_dir):
    """In each group one copy is similar enough to few of the others only, and shares no small bucket with them."""
    texts = {}
    for seed in (5, 6, 11):
        words = prose(seed, 204).split()
        for i, cut in enumerate([*(k % 5 for k in range(48)), 10, 34]):
            texts[100 * seed + i] = " ".join(words[:len(words) - cut]) + f" end{i}"
    sets, group = {i: shingle_set(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {k: new if v == old else v for k, v in group.items()}
    found = near_dedup.components(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), out_dir)
    assert {i: r.component_id for i, r in by_id(found).items()} == group


def test_bands_fit_the_threshold():
    assert near_dedup.layout(85) == (48, 10)
    for percent in (50, 80, 95, 100):
        count, rows = near_dedup.layout(percent)
        assert (1 - (percent / 100) ** rows) ** count <= near_dedup.MISSED


def test_sketches_fill_and_estimate_similarity():
    draw = np.random.default_rng(4)
    pool = draw.integers(0, 2 ** 63, 1200).astype(np.uint64)
    parts = [pool[:1000], pool[200:], pool[:1], pool[:0]]
    out = near_dedup.sketch(np.concatenate(parts), np.cumsum([0, *map(len, parts)]))
    assert abs((out[0] == out[1]).mean() - 800 / 1200) < 0.12
    assert (out[:3] < np.iinfo(np.uint64).max).all() and (out[3] == np.iinfo(np.uint64).max).all()


def test_archives_are_seekable(spark, out_dir):
    page = "<p>" + "same " * 40
    html = {1: page, 2: page, 3: "<p>", 4: "<p>", 5: None, 6: "ä\r\n\r\n" * 50, 7: page}
    pages = spark.createDataFrame([(i, "http://x/\n" if i % 2 else None, h, "z") for i, h in html.items()],
                                  "page_id long, url string, html string, digest string")
    frames = warc.write_bundles(pages, out_dir)
    found = {r.page_id: r for r in warc.read_frames(frames).collect()}
    for i, h in html.items():
        payload = (h or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == (("revisit", 1) if i in (2, 7) else ("response", None))
    for uri in {r.uri for r in frames.collect()}:
        bundle = warc.Bundle(uri)
        for i in bundle.places:
            headers, payload = bundle.record(i)
            assert payload == (b"" if headers["WARC-Type"] == "revisit" else (html[i] or "").encode())
    assert warc.read_frames(warc.write_bundles(pages.limit(0), f"{out_dir}/none")).count() == 0
    # A later attempt at the same tasks, which gets the records in another order, leaves the archive as it is.
    warc.bundled(pages.orderBy(F.desc("page_id")), out_dir).collect()
    assert {r.page_id: r for r in warc.read_frames(frames).collect()} == found


def test_boundaries_round_trip():
    draw = np.random.default_rng(2)
    for n, step in ((1, 5), (700, 1), (3000, 900)):
        values = np.concatenate([[0], np.cumsum(draw.integers(0, step, n))]).astype(np.int64)
        coded = token_store.Boundaries.encode(values)
        assert coded.all().tolist() == values.tolist()
        assert [coded.select(i) for i in range(0, n + 1, 7)] == values[::7].tolist()
        assert coded.low.nbytes + coded.high.nbytes <= (n + 1) * (3 + max(1, int(values[-1]) // (n + 1)).bit_length()) / 8 + 2


def test_token_files_hold_the_library_ids(docs, odd, out_dir):
    from tokenizers import Tokenizer
    own = token_store.default_tokenizer()
    library = Tokenizer.from_str(own)
    stored = token_store.write_store(docs, out_dir, own)
    found, start = by_id(token_store.read_store(stored)), 0
    for i in sorted(TEXTS):
        ids = library.encode(TEXTS[i] or "", add_special_tokens=False).ids + [0]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    for row in stored.collect():
        shard = token_store.Shard(row.uri)
        last = library.encode(TEXTS[int(shard.doc_ids[-1])] or "", add_special_tokens=False).ids + [0]
        assert shard.document(len(shard.doc_ids) - 1).tolist() == last
    assert token_store.read_store(token_store.write_store(odd, f"{out_dir}/odd", own)).count() == len(TEXTS) + 3


def test_encoding_equals_the_rank_library(docs):
    import tiktoken
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    from furrow.llm.pieces import SPLIT_PATTERN
    library, own = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), bpe.tokenizer_from_ranks(ranks)
    coded = bpe.encode_documents(docs, own, spans=True)
    for i, row in by_id(coded).items():
        text = TEXTS[i] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert sorted({c for a, b in zip(row.starts, row.ends) for c in range(a, b)}) == list(range(len(text)))
    assert {i: bytes(r.decoded) for i, r in by_id(bpe.decode_documents(coded, own)).items()} == {i: data(i) for i in TEXTS}
    pieces = PieceEncoder(own)
    for text in ("  a  b ", "a \n b\n \n c\x1c d \x1c", "it's  don't", "\n\n a", "a\u0085 b​ c", "<|endoftext|>"):
        assert np.frombuffer(pieces.encode(text), "<u4").tolist() == library.encode_ordinary(text)
    assert "".join(slices(LONG, 50)) == LONG and len(list(slices(LONG, 50))) > 3


def test_benchmark_windows_are_found(spark, odd, docs, out_dir):
    items = {1: " ".join(LONG.split()[10:30]), 2: "One, TWO", 3: None, 4: "!!", 5: " ".join(OTHER.split()[:13]), 6: "ü"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    cut = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    found = by_id(decontaminate.contamination(docs, benchmark, f"{out_dir}/a"))
    for i, text in TEXTS.items():
        words, hit, named = cut.findall((text or "").translate(low)), set(), set()
        for item, passage in items.items():
            asked = cut.findall((passage or "").translate(low))
            n = min(13, len(asked))
            windows = {tuple(asked[k:k + n]) for k in range(len(asked) - n + 1)} if n else ()
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    named.add(str(item))
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(named)), i
    assert decontaminate.contamination(odd, benchmark, f"{out_dir}/b").count() == len(TEXTS) + 3
    assert not any(r.contaminated for r in decontaminate.contamination(docs, benchmark.limit(0), f"{out_dir}/c").collect())


def test_digest_index_keeps_and_appends(spark, docs, out_dir):
    index = f"{out_dir}/index"
    exact_dedup.add_documents(docs, index)
    exact_dedup.add_documents(docs, index)  # a rerun adds nothing
    found = by_id(exact_dedup.decisions(docs, index))
    for i in TEXTS:
        same = [k for k in TEXTS if data(k) == data(i)]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))
    later = spark.createDataFrame([(99, LONG), (100, "new"), (None, "new")], "doc_id long, text string")
    exact_dedup.add_documents(later, index)
    assert {i: r.keep_id for i, r in by_id(exact_dedup.decisions(later, index)).items()} == {99: 2, 100: 100, None: 100}
    assert spark.read.parquet(index).count() == len({data(i) for i in TEXTS}) + 1


def test_shards_are_even_and_mostly_stay(spark, odd):
    rows = shards.assign(odd, shards=5).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(TEXTS) + 3 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    many = spark.range(8000).selectExpr("id doc_id", "'' text")
    before, after = by_id(shards.assign(many, 8)), by_id(shards.assign(many, 9))
    assert sum(before[i].shard != after[i].shard for i in before) < 0.4 * 8000  # a modulo would move 8 of 9


def test_personal_data(docs, odd):
    text = ("Mail a.b@c@d.org, x@y; é 10.0.0.1 and 1.2.3.4.5.6.7.8 or 300.1.1.1. Card 4111 1111 1111 1111, not 4111 1111 1111 1112. "
            "Call +49 (30) 123-4567. IBAN DE89 3704 0044 0532 0130 00, my ssn is 123-45-6789")  # all made up
    found = [(s["kind"], text[s["start"]:s["end"]]) for s in pii.find(text)]
    assert found == [("email", "c@d.org"), ("ip", "10.0.0.1"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+49 (30) 123-4567"), ("iban", "DE89 3704 0044 0532 0130 00"), ("ssn", "123-45-6789")]
    assert pii.find_spans(odd).count() == len(TEXTS) + 3 and pii.find_spans(docs.limit(0)).count() == 0


def test_secrets():
    key, token = "AKIA" + "Q3W8E2R9T1Y7U5I4", "ghp_" + "a1B2c3D4" * 5  # made up for the test
    for text, wanted in ((f"use {key} here", [key]), (f"token = {token}, then", [token]), (f"example order {key}", []),
                         ("password: hunter2x9Q! ok", ["hunter2x9Q!"]), ("API_KEY='q9w8e7r6t5'", ["q9w8e7r6t5"]),
                         ("token = something else", []), ("secret=xxxxxxxx11111111", []), (f"x{key}", []), ("", [])):
        assert [text[s["start"]:s["end"]] for s in pii.find(text) if s["kind"] == "secret"] == wanted


def test_account_numbers_end_at_their_country_length():
    belgian, spanish, german = "BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "DE89370400440532013000"  # examples, no real accounts
    for text, wanted in ((f"IBAN {belgian} BIC GKCCBEBB", [belgian]), (f"{spanish} 2024", [spanish]), (f"{belgian} {german} A", [belgian, german]),
                         (f"BE68 5390 {belgian}", [belgian]), (f"{belgian[:-1]}5 BIC", []), (f"{german}0", [])):
        assert [text[s["start"]:s["end"]] for s in pii.find(text) if s["kind"] == "iban"] == wanted


def test_classifier_on_held_out_rows(spark, odd):
    good = [(i, prose(i, 60), 1) for i in range(150)]
    bad = [(1000 + i, " ".join(w + "$$$" for w in prose(i, 40).split()), 0) for i in range(25)]
    bad += [(2000 + i, prose(i, 40).upper().replace(" ", "!! "), 0) for i in range(25)]
    rude = [(3000 + i, prose(i, 50) + " you stupid clown, idiot", 0) for i in range(20)]
    rows = spark.createDataFrame(good + bad + rude, "doc_id long, text string, good int")
    scorers = quality.fit(rows.where("doc_id % 2 = 0"))
    held = rows.where("doc_id % 2 = 1").join(quality.judge(rows, scorers), "doc_id").collect()
    assert np.mean([r.kept == bool(r.good) for r in held]) > 0.97
    assert quality.judge(odd, scorers).count() == len(TEXTS) + 3
    assert quality.keep_good(rows, scorers).columns == rows.columns
    assert quality.judge(rows, quality.fit(rows.limit(0))).where("kept").count() == rows.count()


def test_toxic_stems_are_learned_from_labels(spark):
    rng = random.Random(8)
    plain = ["".join(rng.choices("abcdefgh", k=7)) for _ in range(300)]
    # "grobla..." is an invented insult of an invented language.
    rows = [(i, " ".join(rng.choices(plain, k=60) + [f"Grobla{rng.choice('xyz')}!"] * (3 * (i % 4 == 0))), int(i % 4 == 0))
            for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.where("doc_id < 200").select("doc_id", "toxic").union(
        spark.createDataFrame([(None, 1), (7, None)], "doc_id long, toxic int"))
    model = quality.fit(table, labels)
    judged = by_id(quality.judge(table, model))
    assert len(model.toxic_stems) == 1
    assert all((judged[i]["toxic"] > 0.5) == bool(toxic) for i, _, toxic in rows)
    assert len(quality.fit(table, labels.limit(0)).toxic_stems) == 0


def test_pipeline_keeps_clean_distinct_documents(spark, out_dir):
    clean = {i: prose(100 + i, 80) for i in range(40)}
    rows = {**clean, 50: clean[1], 51: clean[2] + " end", 52: clean[3] + "\n" + prose(7, 20), 53: "WOW!! " * 60, 54: None}
    spark.createDataFrame(list(rows.items()), "doc_id long, text string").write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([(1, prose(7, 20))], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{out_dir}/labels.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, out_dir).collect()}
    assert set(found) == {*clean, 50, 54} - {1}
    table = bpe.token_bytes(bpe.default_tokenizer())
    assert bpe.decode(np.frombuffer(found[50].ids, "<u4"), table).decode() == clean[1]


def test_pipeline_drops_copies_from_80_percent(spark, out_dir):
    words = prose(21, 204).split()  # 200 shingles
    rows = [(i, " ".join(words[:204 - cut])) for i, cut in ((1, 0), (2, 36))] + [(3, prose(22, 204))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, out_dir).collect()} == {1, 3}


def test_pipeline_decodes_what_it_encodes(spark, docs, out_dir):
    found = by_id(corpus_pipeline.encode(spark, docs, out_dir))
    assert {i: r.decoded_sha256 for i, r in found.items()} == {i: hashlib.sha256(data(i)).hexdigest() for i in TEXTS}


def test_files_appear_whole(tmp_path):
    with pytest.raises(RuntimeError), files.new_file(f"{tmp_path}/x/y") as out:
        out.write(b"half")
        raise RuntimeError
    assert not (tmp_path / "x" / "y").exists()
