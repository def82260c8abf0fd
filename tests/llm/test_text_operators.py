"""The text operators on small tables with odd rows, against plain Python versions of what they compute."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm import attention_quality, kd_shards, language_id, leaks, perplexity, secret_scan, simhash, source_mix, text_scores, warc

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, place string, slot long, value int"
# Invented words, so that no text is mistaken for real prose.
WORDS = {"en": ["the", "thing", "other", "wash", "ringed", "stone", "heath"], "fr": ["le", "été", "oiseau", "chemin", "lueur", "voix", "deçà"]}


def prose(seed: int, n: int, lang: str = "en") -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "", "er", "ing", "al"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts of two languages, with nulls, an empty and a long text, exact and near copies and a repeated row."""
    out = [(i, prose(i, 60 + i, "fr" if i % 3 == 0 else "en"), "fr" if i % 3 == 0 else "en", f"s{i % 4}") for i in range(60)]
    out += [(100, None, None, None), (101, "", "en", "s1"), (102, " \n\t", "en", None), (103, prose(7, 30_000), "en", "s0"), (104, "1234 !! 99", None, "s2")]
    out += [(200 + i, prose(5, 65), "en", "s0") for i in range(30)] + [(230 + i, prose(5, 400) + f" end{i}", "en", "s0") for i in range(30)]
    out.append(out[4])
    return [(*r, len(r[1] or ""), "x", 1, 2) for r in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(4)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


def test_near_duplicates_equal_all_pairs(docs, no_docs, rows):
    ids, prints = [r[0] for r in rows], np.array([simhash.fingerprint(r[1]) for r in rows], np.uint64)
    root = list(range(len(ids)))

    def top(i):
        return i if root[i] == i else top(root[i])

    for i in range(len(ids)):
        for j in range(i):
            if np.bitwise_count(prints[i] ^ prints[j]) <= 3:
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    smallest = {}
    for i, doc in enumerate(ids):
        smallest[top(i)] = min(doc, smallest.get(top(i), doc))
    expected = sorted((doc, f"{p:016x}", smallest[top(i)]) for i, (doc, p) in enumerate(zip(ids, prints)))
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect())) == expected
    assert simhash.near_duplicates(no_docs).count() == 0


def test_chains_lose_no_close_pair():
    draw = random.Random(1)
    for _ in range(300):
        a = draw.getrandbits(64)
        b = a
        for bit in draw.sample(range(64), 3):
            b ^= 1 << bit
        assert any(len(simhash.spanning_links(np.array([a, b], np.uint64), start, 3)[0]) for start in range(8))


def edits(item, passage):
    """Fewest word edits between an item and any part of a passage, by the plain table."""
    row = [0] * (len(passage) + 1)
    for i, word in enumerate(item, 1):
        last, row = row, [i]
        for j, other in enumerate(passage, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (word != other)))
    return min(row)


def test_leaks_are_found_with_edits_and_prose_is_not(spark, docs, no_docs):
    draw = random.Random(2)
    items = [(i, " ".join(f"w{draw.randrange(400)}" for _ in range(n))) for i, n in enumerate((15, 30, 50, 4))] + [(9, None), (10, "")]
    held = []
    for i, text in items[:3]:
        words = text.split()
        for n_edits in range(0, leaks.error_budget(len(words), 0.8) + 1):
            changed = words.copy()
            for at in draw.sample(range(len(words)), n_edits):
                changed[at] = "changed"
            held.append((1000 * (i + 1) + n_edits, prose(n_edits, 40) + " " + ", ".join(changed) + ". " + prose(i, 30)))
    texts = spark.createDataFrame(held, "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    found = {(r["doc_id"], r["item_id"]): r["distance"] for r in leaks.find_leaks(texts, spark.createDataFrame(items, "item_id int, text string")).collect()}
    assert set(found) == {(doc, doc // 1000 - 1) for doc, _ in held}
    for doc, text in held:
        assert found[doc, doc // 1000 - 1] == edits(leaks.words_of(items[doc // 1000 - 1][1]), leaks.words_of(text))
    assert leaks.find_leaks(no_docs, texts.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_items_of_any_length_may_use_all_their_edits(spark):
    items = [(1, "ash birch cedar elm fir hazel larch maple oak pine"), (2, "rowan willow yew"), (3, "山上有七棵红色的树"), (4, "one two three four five six")]
    texts = [(1, "x ash birch other elm fir hazel other maple oak pine y"), (2, "a rowan, willow yew b"), (3, "他说山上有八棵红色的树吗"), (4, "one two three 3 five six"), (5, "one 2 three 4 five 6"), (6, "ash birch other elm other hazel other maple oak pine")]
    docs, benchmark = spark.createDataFrame(texts, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    found = {(r["doc_id"], r["item_id"], r["distance"]) for r in leaks.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1, 2), (2, 2, 0), (3, 3, 1), (4, 4, 1)}
    found = {(r["doc_id"], r["item_id"], r["distance"]) for r in leaks.find_leaks(docs, benchmark, similarity=0.5).collect()}
    assert found == {(1, 1, 2), (2, 2, 0), (3, 3, 1), (4, 4, 1), (5, 4, 3), (6, 1, 3)}


def test_every_prefix_of_the_mix_keeps_to_the_weights(spark, docs, no_docs, rows):
    for shares in ([0.5, 0.3, 0.15, 0.05], [0.5] + [0.5 / 499] * 499, [1 / 3] + [2 / 57] * 19, [0.9, 0.0999, 0.0001]):
        slots = source_mix.block_slots(shares, [int(10_000 * w) + 2 for w in shares])
        assert sorted(np.concatenate(slots))[:10_000] == list(range(10_000))
        times = np.arange(1, 10_001)
        assert all(np.abs(np.searchsorted(own, times) - times * w).max() < 1 + 1e-9 for own, w in zip(slots, shares))
    few = source_mix.block_slots([1e-300, 1.0, 2.0], [3, 0, 4])
    assert len(few[1]) == 0 and len({*few[0], *few[2]}) == 7
    weights = spark.createDataFrame([("s0", 3.0), ("s1", 1.0), (None, 1.0), ("absent", 2.0)], "source string, weight double")
    placed = source_mix.mix_sources(docs, weights, block_bytes=500).collect()
    last = {r["source"] for r in placed if r["mix_slot"] == (1 << 63) - 1}
    assert len(placed) == len(rows) and last == {"s2", "s3"}
    blocks = {(r["source"], r["mix_block"]): r["mix_slot"] for r in placed if r["source"] not in last}
    assert len(set(blocks.values())) == len(blocks) and all(abs(slot * w / 7 - block) <= 1 + w / 7 for (source, block), slot in blocks.items() for w in [3 if source == "s0" else 1])
    mixed = source_mix.mix_sources(docs.withColumn("turn", F.lit(1)), block_bytes=500)
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter(r[0] for r in rows)
    assert source_mix.in_mixed_order(no_docs).count() == 0
    clashing = docs.withColumn("mix_slot", F.col("doc_id"))
    assert Counter(source_mix.in_mixed_order(clashing).collect()) == Counter(clashing.collect())


def test_shards_have_near_equal_bytes(docs, no_docs, rows):
    usual = docs.where("doc_id <> 103").withColumns({"dim": F.lit(1), "shard": F.lit("mine")})
    placed = kd_shards.kd_shards(usual, -(-sum(len((r[1] or "").encode()) + 1 for r in rows if r[0] != 103) // 4)).collect()
    assert len(placed) == len(rows) - 1
    sizes = Counter()
    for r in placed:
        sizes[r["shard"]] += len((r["text"] or "").encode()) + 1
    assert set(sizes) == {0, 1, 2, 3} and max(sizes.values()) - min(sizes.values()) < 5000
    assert len({(r["text"] or "", r["shard"]) for r in placed}) == len({r["text"] or "" for r in placed})
    assert kd_shards.kd_shards(no_docs, 100).count() == 0


def test_shards_are_cut_at_weighted_medians(spark, monkeypatch):
    monkeypatch.setattr(kd_shards, "CELLS_PER_SHARD", 2**32)  # a cell for every text
    docs = spark.createDataFrame([(i, prose(i % 90, 20 + i % 90), f"l{i % 2}", f"s{i % 5}") for i in range(120)], "doc_id long, text string, lang string, source string")
    target = docs.agg(F.sum(source_mix.text_bytes())).first()[0] // 8 + 1
    points = {}  # text: (language, source, length), hash, bytes of all copies
    for text, place, digest, size in docs.select("text", kd_shards.document_place(), F.xxhash64("text"), source_mix.text_bytes()).collect():
        known = points.get(text, (place, digest, 0))
        points[text] = min(place, known[0]), digest, size + known[2]
    points = {text: ([place >> shift & 65535 for shift in (32, 16, 0)], digest % 2**64 >> 32, size) for text, (place, digest, size) in points.items()}

    def split(texts, levels):
        if not levels or not texts:
            return [texts]
        spreads = [max(v) - min(v) for v in zip(*(points[t][0] for t in texts))]
        dim = spreads.index(max(spreads))
        texts = sorted(texts, key=lambda t: (points[t][0][dim], points[t][1]))
        half, before, at = sum(points[t][2] for t in texts) / 2, 0, 0
        while before + points[texts[at]][2] < half:
            before, at = before + points[texts[at]][2], at + 1
        at += 2 * (half - before) >= points[texts[at]][2]
        return split(texts[:at], levels - 1) + split(texts[at:], levels - 1)

    expected = {text: shard for shard, texts in enumerate(split(list(points), 3)) for text in texts}
    assert {r["text"]: r["shard"] for r in kd_shards.kd_shards(docs, target).collect()} == expected


def test_archives_round_trip(spark, no_docs):
    pages = [(i, f"http://h/{i}", f"<p>{prose(i % 7, 40)}</p>") for i in range(40)] + [(50, None, None), (51, "http://h/a\r\nb", ""), (52, "x", "short"), (53, "x", "short"), (54, "x", "é" * 90_000)]
    back = warc.archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)).collect()
    by_id = {int(r["record_id"][10:-1]): r for r in back}
    assert len(back) == len(pages) == len(by_id) and not any(r["error"] for r in back)
    for page, _, html in pages:
        payload, record = (html or "").encode(), by_id[page]
        first = page % 7 if page < 40 else page
        assert (record["payload_bytes"], record["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert record["refers_to"] == (None if first == page else f"<urn:page:{first}>")
        assert record["payload"] == (payload if first == page else None)
    assert warc.archived_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_damaged_archives_are_reported():
    record = warc.record_bytes(1, "u", b"abc", hashlib.sha256(b"abc").hexdigest(), None, "2020-01-01T00:00:00Z")
    pack = warc.zstandard.ZstdCompressor().compress
    assert [r[-1] for r in warc.read_records(pack(record) + pack(record.replace(b"abc", b"abd")) + pack(record[:-9]) + pack(record)[:-3])][0] is None
    assert sum(r[-1] is not None for r in warc.read_records(pack(record) + pack(record.replace(b"abc", b"abd")) + pack(record[:-9]) + pack(record)[:-3])) == 3


def test_languages_of_unseen_documents(docs, no_docs, spark):
    model = language_id.fit_languages(docs)
    new = [(i, prose(900 + i, 5, lang), lang) for i, lang in enumerate(["en", "fr"] * 20)] + [(90, None, "und"), (91, "12 !?", "und"), (92, "", "und")]
    found = language_id.identify_languages(spark.createDataFrame(new, "doc_id long, text string, expected string"), model).collect()
    assert all(r["lang_pred"] == r["expected"] and 0 <= r["score"] <= 1 for r in found)
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, language_id.fit_languages(no_docs)).collect()} == {"und"}


def test_quality_counts_and_bands(docs, no_docs, rows):
    assert perplexity.text_counts("a b c\na b c\n\nx # <y>") == (9, 11, 3, 1, 6)
    assert perplexity.text_counts(None) == (0, 0, 0, 0, 0)
    found = {r["doc_id"]: r for r in perplexity.judge_quality(docs).collect()}
    assert set(found) == {r[0] for r in rows}
    assert all(found[i]["base_failed"] and not found[i]["kept"] for i in (100, 101, 102, 104))
    alike = perplexity.judge_quality(docs.where("doc_id < 60")).where("kept")
    assert alike.select("doc_id").distinct().count() >= 57
    assert perplexity.judge_quality(no_docs).count() == 0


def test_character_model_adds_up_to_one(docs):
    model = perplexity.fit_characters(docs)["en"]
    context = np.uint64(int.from_bytes("eht".encode("utf-16-be"), "big")) << np.uint64(16)
    every = context | np.arange(1 << 16, dtype=np.uint64)
    assert abs(model._probability(every, perplexity.ORDER).sum() - 1) < 1e-6


def test_scores_match_plain_counts(docs, no_docs, rows):
    marked = docs.withColumn("held_out", F.col("doc_id") % 5 == 0)
    found = text_scores.score_texts(marked).collect()
    counts = Counter()
    for r in rows:
        if r[0] % 5:
            counts.update((r[1] or "").lower().split() + [None])
    n_all = sum(counts.values())
    expected = {r[0]: sum(np.log10((counts[w] + 1) / (n_all + len(counts) + 1)) for w in (r[1] or "").lower().split() + [None]) for r in rows}
    assert len(found) == len(rows) and all(r["train_tokens"] == n_all and r["score"] < 0 for r in found)
    assert all(abs(r["base_score"] - expected[r["doc_id"]]) < 1e-6 * max(1, -expected[r["doc_id"]]) for r in found)
    assert text_scores.score_texts(no_docs.withColumn("held_out", F.lit(False))).count() == 0


def test_scores_rest_on_all_learning_documents(spark, monkeypatch):
    texts = [f"{prose(i, 40)} once{i} rare{i}" for i in range(40)]
    table = spark.createDataFrame([(i, t, False) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    seen, count = [], text_scores.count_cells
    monkeypatch.setattr(text_scores, "count_cells", lambda docs, code: seen.append(sorted(r["text"] for r in docs.collect())) or count(docs, code))
    assert text_scores.score_texts(table).count() == 40 and seen == [sorted(texts)]
    words = spark.createDataFrame([(b"abca", 2), ("\u00e9".encode(), 3)], "word binary, n long")
    letters = text_scores.count_letters(words)
    assert {chr(i): n for i, n in enumerate(letters) if n} == {"a": 4, "b": 2, "c": 2, " ": 5, "\u00c3": 3, "\u00a9": 3}


def test_quality_learns_from_labels(spark, no_docs):
    texts = [(i, prose(i, 80) if i % 2 else prose(i, 70) + " " + "### $$$ " * 20, i % 2) for i in range(300)]
    table = spark.createDataFrame([*texts, (900, None, None), (901, "", None)], "doc_id long, text string, label int")
    network = attention_quality.fit_quality(table.select("doc_id", "text"), table.where("doc_id < 200").select("doc_id", "label"))
    found = attention_quality.score_quality(table, network).collect()
    assert all((r["score"] > 0.5) == r["label"] for r in found if r["label"] is not None) and all(0 <= r["score"] <= 1 for r in found)
    assert attention_quality.score_quality(no_docs, attention_quality.fit_quality(no_docs, table.select("doc_id", "label"))).count() == 0


def test_secrets_are_told_from_numbers(spark, no_docs):
    # Invented credentials and order numbers.
    texts = [(i, f"{prose(i, 10)} token = \"{hashlib.sha1(str(i).encode()).hexdigest()}\" {prose(i, 5)} order {10**15 + i * 7919} ok", "s") for i in range(120)]
    table = spark.createDataFrame([*texts, (900, None, None), (901, "", "s")], "doc_id long, text string, source string")
    labelled = secret_scan.find_candidates(table.where("doc_id < 60")).withColumn("is_secret", F.length("candidate") == 40)
    found = secret_scan.scan_secrets(table, labelled).collect()
    assert len(found) == 240 and all(r["is_secret"] == (len(r["candidate"]) == 40) for r in found)
    assert secret_scan.scan_secrets(no_docs, labelled.limit(0)).count() == 0
    for labels, expected in ((labelled.where("not is_secret"), (0.0, False)), (labelled.limit(0), (None, None))):
        found = secret_scan.scan_secrets(table.where("doc_id < 3"), labels).collect()
        assert len(found) == 6 and {(r["score"], r["is_secret"]) for r in found} == {expected}


def test_assigned_secrets_of_any_form_are_candidates(spark):
    # Invented credentials.
    texts = {
        1: 'set password = "hu!2" now', 2: "DB_PASSWORD: onlyletters, then", 3: "{'api_key':'a@b#c$d%e^f!g', 'id': 'abcdef123456'}",
        4: 'a passphrase="four  plain words here" b', 5: "secret => pässwörd", 6: '{"token":"x","other":"abcdef123456","pwd":"y z"} end',
        7: "token = 0123456789abcdef0123", 8: "a keyboard and a token of thanks", 9: 'token = ""',
    }
    table = spark.createDataFrame([(i, t, "s") for i, t in texts.items()], "doc_id long, text string, source string")
    found = sorted((r["doc_id"], r["word_no"], r["candidate"], r["assigned"]) for r in secret_scan.find_candidates(table).collect())
    assert found == [
        (1, 4, "hu!2", True), (2, 2, "onlyletters", True), (3, 1, "a@b#c$d%e^f!g", True), (3, 3, "abcdef123456", False),
        (4, 2, "four  plain words here", True), (5, 3, "pässwörd", True), (6, 1, "abcdef123456", False), (6, 1, "x", True), (6, 1, "y z", True),
        (7, 3, "0123456789abcdef0123", True),
    ]
