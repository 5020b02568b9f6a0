"""The jobs over whole tables, against plain Python on small tables made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from furrow.llm import bpe, decontaminate, exact_dedup, near_dedup, pii, repeats, shards, token_store, warc

RNG = random.Random(11)
VOCABULARY = [f"{a}{b}" for a in ("wa", "so", "dü", "Ré", "x-") for b in ("ter", "il", "st", "7", "漢")]


def prose(n):
    return " ".join(RNG.choices(VOCABULARY, k=n))


PASSAGE, BASE, ITEM, SHORT_ITEM = prose(60), prose(150), prose(20), "Only four words here"
# Personal data made up for the tests; the card number is a published test number.
PERSONAL = "mail a.b@c-d.org, x@y, host 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111 or 4111 1111 1111 1112, call +49 (0)30 1234-567."
TEXTS = [None, "", " ", "one two", "ONE  two", BASE, BASE, BASE.replace("water", "later", 2), PASSAGE + prose(40), prose(30) + PASSAGE,
         prose(50) + " " + re.sub("[a-z]+", lambda m: m[0].upper(), ITEM), prose(300) + " " + " ".join(ITEM.split()[:13]), "say: only FOUR words here!", PERSONAL, "é" + PERSONAL * 2,
         "ab" * 300, prose(20_000), "\x1c  tabs\tand\r\nlines 🙂", *(prose(40) for _ in range(20))]
DOCUMENTS = dict(zip(RNG.sample(range(-50, 1000), len(TEXTS)), TEXTS))
ITEMS = {2: ITEM, 10: ITEM.lower() + " more", 1: SHORT_ITEM, 0: None, 3: "...", 4: "never seen " * 9}
PAGES = {i: p for i, p in enumerate(["<p>" + "x" * 200, None, "", "tiny", "tiny", "<p>" + "x" * 200, "é" * 50, "é" * 50, "y" * 99, "y" * 99])}


@pytest.fixture(scope="module", autouse=True)
def vocabularies():
    """The public vocabularies that the jobs use by default."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows, schema in (
            ("documents", [(i, t, "en", "web", 0) for i, t in DOCUMENTS.items()], "doc_id long, text string, lang string, source string, n_chars long"),
            ("benchmark", list(ITEMS.items()), "item_id long, text string"),
            ("pages", [(i, f"http://h/{i}", p) for i, p in PAGES.items()], "page_id long, url string, html string")):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def check(frame, want, *columns):
    rows = frame.collect()
    assert len(rows) == len(want)
    assert {r[0]: tuple(r[c] for c in columns) for r in rows} == want


def test_remove_repeats(spark, tables):
    places = Counter()
    data = {i: (t or "").encode() for i, t in DOCUMENTS.items()}
    for text in data.values():
        places.update(text[k:k + 200] for k in range(len(text) - 199))
    want = {}
    for i, text in data.items():
        gone = np.zeros(len(text) + 2, np.int8)
        for k in range(len(text) - 199):
            if places[text[k:k + 200]] > 1:
                gone[k + 1:k + 201] = 1
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        want[i] = (len(text), int(gone.sum()), int((np.diff(gone) == 1).sum()), sha(kept))
    assert sum(w[1] > 0 for w in want.values()) >= 5
    check(repeats.run_remove_repeats(spark, tables), want, "n_bytes", "n_removed", "n_spans", "kept_sha256")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_near_dedup(spark, tables):
    sets = {}
    for i, text in DOCUMENTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    want = {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert sum(not w[2] for w in want.values()) >= 3
    check(near_dedup.run_near_dedup(spark, tables), want, "n_shingles", "component_id", "kept")


def test_archive_pages(spark, tables):
    first, want = {}, {}
    for i, html in PAGES.items():
        data = (html or "").encode()
        original = first.setdefault(data, i) if len(data) >= 100 else i
        want[i] = (len(data), sha(data), "response" if original == i else "revisit", None if original == i else original)
    check(warc.run_archive_pages(spark, tables), want, "payload_bytes", "payload_digest", "record_type", "refers_to")


def test_token_store(spark, tables):
    tokenizer, at, want = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"), 0, {}
    for i in sorted(DOCUMENTS):
        ids = [*tokenizer.encode(DOCUMENTS[i] or "", add_special_tokens=False).ids, 0]
        want[i] = (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    check(token_store.run_token_store(spark, tables), want, "start", "n_tokens", "ids_crc32")


def test_contamination(spark, tables):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = defaultdict(set)
    for item, text in ITEMS.items():
        own = words(text)
        for k in range(max(len(own) - 12, 1) if own else 0):
            windows[tuple(own[k:k + 13])].add(item)
    want = {}
    for i, text in DOCUMENTS.items():
        own, hit, items = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if found := windows.get(tuple(own[k:k + size])):
                    hit |= set(range(k, k + size))
                    items |= found
        want[i] = (len(own), len(hit), len(items), sha(",".join(sorted(map(str, items)))), len(hit) > 0 and 20 * len(hit) >= len(own))
    assert sum(w[4] for w in want.values()) == 2 and sum(w[1] > 0 for w in want.values()) == 3
    check(decontaminate.run_contamination(spark, tables), want, "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def test_exact_dedup(spark, tables):
    groups = defaultdict(list)
    for i, text in DOCUMENTS.items():
        groups[text or ""].append(i)
    want = {i: (max(own), len(own), i == max(own), sha(text)) for text, own in groups.items() for i in own}
    check(exact_dedup.run_exact_dedup(spark, tables), want, "keep_id", "group_size", "kept", "text_sha256")


def test_encode_decode(spark, tables):
    ranks = bpe.read_ranks(f"{os.environ['TOKENIZER_DIR']}/{bpe.RANK_FILE}")
    from furrow.llm.pieces import SPLIT_PATTERN
    encoding, want = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), {}
    for i, text in DOCUMENTS.items():
        ids = encoding.encode_ordinary(text or "")
        want[i] = (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text or ""))
    check(bpe.run_encode_decode(spark, tables), want, "n_tokens", "ids_sha256", "decoded_sha256")


def test_shard_documents(spark, tables):
    rows = shards.run_shard_documents(spark, tables).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in DOCUMENTS.items()}
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert {r["law"] for r in rows} == {"rows"} and len(rows) == len(DOCUMENTS) and set(slots) <= set(range(16))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    sizes = [len(slots[s]) for s in range(16)]
    assert max(sizes) - min(sizes) <= 1


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data(spark, tables):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    want = {}
    for i, text in DOCUMENTS.items():
        spans = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "") if good(m[0])] for k, (p, good) in kinds.items()}
        want[i] = (*map(len, spans.values()), sha(",".join(sum(spans.values(), []))))
    assert (1, 1, 1, 1) in {w[:4] for w in want.values()}
    check(pii.run_personal_data(spark, tables), want, "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
