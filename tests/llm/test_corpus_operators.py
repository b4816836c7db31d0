"""Corpus operators against brute-force versions, on small hand-made rows with odd ones among them."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import (
    exact_dedup, near_dedup, quality_model, quality_rules, repeated_strings, secrets, source_mix, token_files, tokens, url_filter, word_bpe, words,
)
from ledgerlens.llm.corpus import SPACE, WORD

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, digest string, size long"


def prose(seed: int, n: int) -> str:
    """Invented words, made up for the tests."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "tre", "su", "é"]) for _ in range(draw.randint(1, 5))) for _ in range(n))


def edited(text: str, at: int) -> str:
    words = text.split(" ")
    words[at] = "changed"
    return " ".join(words)


TEXTS = [
    None, "", " \n\t ", "one", "one two three", "one  two\nthree ", "naïve 🙂 café x 　y",
    prose(1, 300), prose(1, 300), edited(prose(1, 300), 150), edited(edited(prose(1, 300), 150), 20), prose(2, 80) + "\n" + prose(2, 80),
    prose(3, 400), prose(3, 400) + " ", "x" * 3000, "lead " + prose(4, 90) + " end", prose(5, 60) + prose(4, 90) + prose(6, 60), prose(7, 20_000),
    "WORD!! " * 90, "a line\nb line\na line\n\n\na line", " ".join(f"tag{i} *** &&& %%%" for i in range(60)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """All texts, one row repeated, NULL in lang and source, and extra columns named like the operators' own."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", 1, "r", "d", 5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_dedup_keeps_the_longest_of_equal_texts(docs, empty):
    rows = exact_dedup.exact_dedup_of(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    plain = {i: re.sub(SPACE, "", t or "") for i, t in enumerate(TEXTS)}
    size = Counter(plain[r["doc_id"]] for r in rows)
    for r in rows:
        equal = [i for i in plain if plain[i] == plain[r["doc_id"]]]
        assert r["keep_id"] == min(equal, key=lambda i: (-len(TEXTS[i] or ""), i))
        assert r["group_size"] == size[plain[r["doc_id"]]]
        assert r["text_sha256"] == hashlib.sha256(plain[r["doc_id"]].encode()).hexdigest()
    assert Counter(plain[r["doc_id"]] for r in rows if r["kept"]) == Counter(dict.fromkeys(size, 1))
    assert exact_dedup.exact_dedup_of(empty).count() == 0
    assert exact_dedup.distinct_documents(docs).columns == docs.columns
    assert exact_dedup.distinct_documents(docs).count() == len(size)


def test_digest_index_drops_what_earlier_data_had(spark, docs, tmp_path):
    index = exact_dedup.open_index(spark, str(tmp_path / "index-of-texts"), 4)
    first = docs.where("doc_id < 12")
    once = sorted(map(tuple, exact_dedup.deduplicate(first, index, 4).collect()))
    assert once == sorted(map(tuple, exact_dedup.deduplicate(first, index, 4).collect()))
    later = first.withColumn("doc_id", F.col("doc_id") + 100)
    assert exact_dedup.deduplicate(later, index, 4).where("kept").count() == 0
    assert exact_dedup.deduplicate(docs.where("doc_id = 12"), index, 4).where("kept").count() == 1


def test_indexes_with_like_names_stay_apart(spark, docs, tmp_path):
    for name in ("first-texts", "second-texts"):
        index = exact_dedup.open_index(spark, str(tmp_path / name), 4)
        assert exact_dedup.deduplicate(docs.where("doc_id in (8, 12)"), index, 4).where("kept").count() == 2


def test_dedup_stages_accept_columns_of_any_name(docs):
    named = docs.withColumns({c: F.lit(1) for c in ("_id", "text_sha256", "text_key", "_text_key", "gone_id", "kept", "class_id")})
    for stage in (exact_dedup, near_dedup):
        found = stage.distinct_documents(named)
        assert found.columns == named.columns
        assert found.count() == stage.distinct_documents(docs).count() > 5


def text_counts(text: str) -> tuple[int, ...]:
    words, seen, again, marked = re.findall(WORD, text), set(), 0, set()
    for line in text.split("\n"):
        if re.search(WORD, line):
            again += line in seen
            seen.add(line)
    triples = list(zip(words, words[1:], words[2:], strict=False))
    often = Counter(triples)
    for i, t in enumerate(triples):
        if often[t] > 1:
            marked |= {i, i + 1, i + 2}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(marked)


def test_quality_rules_count_and_judge(docs, empty):
    found = by_id(quality_rules.judge(docs))
    for i, t in enumerate(TEXTS):
        assert tuple(found[i][c] for c in quality_rules.COUNTS) == text_counts(t or "")
    assert found[7]["kept"] and not found[0]["kept"] and not found[18]["kept"] and not found[20]["kept"]
    assert quality_rules.judge(empty).count() == 0


def test_quality_sketches_merge(docs):
    measures = quality_rules.measure(docs).withColumn("base_failed", F.lit(False))
    halves = [quality_rules.sketch(measures.where(f"doc_id % 2 = {k}")) for k in (0, 1)]
    assert sorted(map(str, quality_rules.merge(*halves).collect())) == sorted(map(str, quality_rules.sketch(measures).collect()))


def test_cutoffs_move_little_by_little(spark):
    """A source of long words in a language of short ones, growing text by text."""
    rates = lambda source, n, length: [("en", source, "word_length", bucket, n) for bucket in (length, length + 2)]
    cut = []
    for n in (1, 2, 3, 199, 200, 201):
        sketch = spark.createDataFrame([*rates("short", 100_000, 70), *rates("long", n, 100)], "lang string, source string, measure string, bucket long, n long")
        cut.append({r["source"]: r["cut"] for r in quality_rules.cutoffs(sketch.coalesce(1)).collect()}["long"])
    assert all(0 < cut[i + 1] - cut[i] < 0.05 for i in (0, 1, 3, 4)) and cut[3] > cut[2] + 0.5


def test_dart_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(5)
    element = draw.integers(0, 2**63, 200).astype(np.uint64)
    a, b = draw.uniform(0, 4, 200), draw.uniform(0, 4, 200)
    signs = np.concatenate([near_dedup.signatures(np.repeat([0, 1], 200), np.tile(w, 2), np.concatenate([a, b]), 2)[:, :, None] for w in (element + np.uint64(k) for k in range(8))], axis=2)
    assert abs((signs[0] == signs[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.05


def test_near_classes_match_all_pairs(docs, empty):
    sets = {}
    for i, t in enumerate(TEXTS):
        words = re.findall(WORD, t or "")
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    rows = near_dedup.near_classes(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    assert {r["doc_id"]: r["class_id"] for r in rows} == label
    assert sum(r["kept"] for r in rows) == len(set(label.values()))
    assert near_dedup.near_classes(empty).count() == 0


def test_large_group_of_near_copies_is_one_class(spark):
    base = prose(9, 200)
    copies = spark.createDataFrame([(i, edited(base, i)) for i in range(150)], "doc_id long, text string")
    assert near_dedup.near_classes(copies).select("class_id", "class_size").distinct().collect() == [(0, 150)]


def test_rare_elements_alone_find_the_same_classes(docs):
    classes = [{(r.doc_id, r.class_id) for r in near_dedup.near_classes(docs, rounds=n).collect()} for n in (0, 2)]
    assert classes[0] == classes[1]


def test_groups_of_three_are_compared_in_full(spark, monkeypatch):
    """In each made-up group two texts are similar; the third only shares their band."""
    rows = []
    for g in range(60):
        for i, elements in enumerate((range(50, 70), range(20), range(1, 21))):
            row = 3 * g + i
            rows.append((row, row, row.to_bytes(16, "big"), (100 * g + np.array(elements)).astype("<u4").tobytes(), [g]))
    signed = spark.createDataFrame(rows, "doc_id long, row long, digest binary, elements binary, bands array<long>")
    monkeypatch.setattr(near_dedup, "sign", lambda docs, weighted: signed)
    classes = {r["doc_id"]: r["class_id"] for r in near_dedup.near_classes(signed).collect()}
    assert classes == {i: i - (i % 3 == 2) for i in range(180)}


def test_source_targets_fill_up_by_weight(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 500), (None, 390)], "source string, size long")
    got = {r["source"]: r["target"] for r in source_mix.source_targets(sizes).collect()}
    # a may have 300 and b 30 at most; the other 670 words go to c and the nameless source as 1 : 5.
    assert got == pytest.approx({"a": 300, "b": 30, "c": 670 / 6, None: 670 * 5 / 6})


def test_source_mix_comes_near_its_targets(spark, docs, empty):
    rows = [(i, "w " * (i % 37 + 1), f"s{min(i % 10, 4)}") for i in range(3000)]
    mixed = source_mix.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert mixed.agg(F.max("copies")).first()[0] <= 3
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("n"), F.first("target").alias("t")).collect():
        assert abs(r["n"] - r["t"]) <= 20
    assert sorted(map(str, source_mix.mix(docs).collect())) == sorted(map(str, source_mix.mix(docs).collect()))
    assert source_mix.mix(empty).count() == 0
    assert source_mix.mixed_documents(docs).columns == docs.columns
    assert source_mix.mixed_documents(docs).count() == source_mix.mix(docs).agg(F.sum("copies")).first()[0]


def test_source_mix_takes_all_that_fits_beside_a_long_document(spark):
    sizes = spark.createDataFrame([("a", 1000, 1)] + [("a", 5, 1000 + (i << 29)) for i in range(100)], "_source string, size long, ticket long")
    targets = spark.createDataFrame([("a", 1500, 750.0)], "source string, source_size long, target double")
    rules = source_mix.tickets_taken(sizes.withColumnRenamed("_source", "source"), targets)
    taken = source_mix.with_copies(sizes, rules, 3.0).groupBy("size").agg(F.sum("copies").alias("n")).collect()
    assert {r["size"]: r["n"] for r in taken} == {1000: 0, 5: 100}


def test_secrets_are_found_at_their_places(spark, empty):
    # All credentials here are made up for the test.
    texts = {
        0: None, 1: "", 2: "token: token: abcdefgh", 3: "🙂 API_KEY = \"abc.def/g=\" x", 4: "deadbeef" * 4 + " AKIA" + "A" * 16, 5: "secret:123456 apikey=12345",
    }
    found = by_id(secrets.find_secrets(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    got = {i: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for i, r in found.items()}
    assert got == {0: [], 1: [], 2: [], 3: [("assign", 2, 23)], 4: [("hex", 0, 32), ("access", 33, 53)], 5: [("assign", 0, 13)]}
    assert secrets.find_secrets(empty).count() == 0


def test_markov_models_tell_random_strings_from_names(spark):
    draw, chars = random.Random(3), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    made = lambda: "".join(draw.choice(chars) for _ in range(30))
    names = [prose(i, 6).replace(" ", "_").replace("é", "e") for i in range(400)]
    model = secrets.train(spark.createDataFrame([(made(), True) for _ in range(300)] + [(n, False) for n in names], "token string, random boolean"))
    tried = [made() for _ in range(20)] + [prose(1000 + i, 12).replace(" ", "_").replace("é", "e") for i in range(20)]
    found = by_id(secrets.find_secrets(spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(tried)], "doc_id long, text string"), model))
    assert [len(found[i]["spans"]) for i in range(40)] == [1] * 20 + [0] * 20


SPECIAL = [*TEXTS, "<|endoftext|> a<|endoftext|>b", "a\x1c\x1db\x85c​d  \n e", "  \n\nlead ٣٤ ½ ΣΑΣ don't I'LL \n"]


def test_word_bpe_equals_the_library(spark):
    made = tokens.tokenizer(tokens.read_model(None, word_bpe.MODEL))
    encoded = word_bpe.encode_words(spark.createDataFrame(list(enumerate(SPECIAL)), "doc_id long, text string"), decode=True)
    for r in encoded.select("*", word_bpe.decode_words(F.col("ids")).alias("later")).collect():
        want = made.encode(SPECIAL[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == want
        assert r["decoded"] == r["later"] == made.decode(want, skip_special_tokens=False)


def test_token_files_round_trip(spark, empty, tmp_path):
    made = tokens.tokenizer(tokens.read_model(None, token_files.MODEL))
    rows = [(None if i == 2 else i * i - 50, t) for i, t in enumerate(SPECIAL)]
    files = token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "ids"), files=3)
    want, start = {}, 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*made.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want[doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in token_files.read_token_files(files).collect()} == want
    one = token_files.TokenFile(files.orderBy("part").first()["file"])
    assert [len(one.document(i)) for i in range(one.n_documents)] == [want[k][1] for k in one.doc_ids()]
    assert token_files.read_token_files(token_files.write_token_files(empty, str(tmp_path / "none"))).count() == 0


def test_very_long_white_space_is_encoded(spark, tmp_path):
    made = tokens.tokenizer(tokens.read_model(None, token_files.MODEL))
    texts = [c * 1_000_000 + "end" for c in (" ", "\n")]
    files = token_files.write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path / "ids"), files=1)
    file = token_files.TokenFile(files.first()["file"])
    for i, text in enumerate(texts):
        assert file.document(i).tolist() == [*made.encode(text, add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("values", [[], [0], [7, 7, 7], sorted(random.Random(1).choices(range(10**6), k=2000)), [0] * 700 + [2**40]])
def test_elias_fano_selects_every_value(values):
    made = token_files.EliasFano.of(np.array(values, np.int64))
    assert made.values().tolist() == values
    assert [made.select(i) for i in range(len(values))] == values


def test_url_lists_hold_for_their_time_only(spark):
    day = lambda n: dt.date(2024, 1, n)
    entries = [("bad", "Example.org", day(5), True), ("bad", "example.org", day(10), False), ("bad", "example.org", day(20), True), ("ads", "shop.net/x/", day(1), True), ("ads", None, day(1), True)]
    captures = [
        (1, "https://www.EXAMPLE.org:80/a?b", day(4)), (2, "https://www.example.org/a", day(5)), (3, "http://example.org", day(10)), (4, "example.org/", day(25)),
        (5, "http://u@shop.net/x/y#z", day(3)), (6, "http://shop.net/xy", day(3)), (7, None, day(6)), (8, "http://notexample.org", day(6)), (9, "http://example.org", None), (2, "https://www.example.org/a", day(5)),
    ]
    got = url_filter.filter_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at date"),
        spark.createDataFrame(entries, "list string, entry string, changed_at date, listed boolean"),
    ).collect()
    assert len(got) == len(captures)
    assert {r["page_id"] for r in got if r["blocked"]} == {2, 4, 5}


def test_url_lists_may_name_single_pages_at_any_depth(spark):
    day = dt.date(2024, 5, 1)
    captures = [(1, "https://a.org/1/2/3/4/5", day), (2, "https://a.org/1/2/3/4/5/6/7?q=1", day), (3, "https://a.org/1/2/3/4/other", day)]
    got = url_filter.filter_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at date"),
        spark.createDataFrame([("paths", "a.org/1/2/3/4/5", day, True)], "list string, entry string, changed_at date, listed boolean"),
    )
    assert {r["page_id"]: r["blocked"] for r in got.collect()} == {1: True, 2: True, 3: False}


def test_quality_model_on_rows_it_never_saw(spark, docs, empty):
    rows = [(i, prose(i, 60) if i % 4 else " ".join(w.upper() + "!!" for w in prose(i, 60).split())) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = texts.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("label"))
    model = quality_model.train(texts, labels)
    scored = texts.where("doc_id >= 200").select("doc_id", quality_model.score(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.7) == (r["doc_id"] % 4 > 0) for r in scored]) > 0.97
    assert docs.select(quality_model.score(F.col("text"), model).alias("s")).where("s between 0 and 1").count() == docs.count()
    assert quality_model.train(texts, labels.where("label = 1")).slope == 0.0
    assert empty.select(quality_model.score(F.col("text"), model)).count() == 0


def without_repeats(texts: list[str | None]) -> list[tuple[int, bytes]]:
    data = [(t or "").encode() for t in texts]
    often = Counter(d[p : p + 400] for d in data for p in range(len(d) - 399))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for p in range(len(d) - 399):
            if often[d[p : p + 400]] > 1:
                gone[p : p + 400] = True
        out.append((int(gone.sum()), np.frombuffer(d, np.uint8)[~gone].tobytes()))
    return out


def test_repeated_strings_are_cut_out_everywhere(spark, docs, empty):
    texts = [t for t in TEXTS if not t or len(t) < 20_000]
    passage = prose(50, 120)
    texts += [prose(60 + i, 30 + i) + passage[i : len(passage) - i] + prose(90 + i, 40) for i in range(12)] + [passage[:399], passage[5:405]]
    got = by_id(repeated_strings.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, want in enumerate(without_repeats(texts)):
        assert (got[i]["n_removed"], bytes(got[i]["kept"])) == want
    assert repeated_strings.remove_repeats(empty).count() == 0


def test_long_texts_lose_only_what_is_repeated(spark):
    """Texts of several MiB are searched in parts; the made-up letters repeat nothing but the passage copied across a part's end."""
    letters = np.random.default_rng(5).integers(97, 123, (2, 5 << 19), np.uint8)
    unique, other = (row.tobytes().decode() for row in letters)
    at = (1 << 20) - 300
    texts = [unique, other, "-" + other[at : at + 1000] + "-"]
    rows = by_id(repeated_strings.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    kept = [unique, other[:at] + other[at + 1000 :], "--"]
    assert [bytes(rows[i]["kept"]).decode() == k for i, k in enumerate(kept)] == [True] * 3
    assert [rows[i]["n_removed"] for i in range(3)] == [0, 1000, 1000]


def test_near_classes_compare_a_pair_once(spark, monkeypatch):
    """Versions of an invented text, too different to be linked, that meet in several groups."""
    versions = []
    for i in range(12):
        text = prose(70, 300)
        for at in range(10):
            text = edited(text, (29 * at + 7 * i) % 300)
        versions.append((i, text))
    compared, similar = [], near_dedup.similar

    def counted(pairs, sets, least):
        compared.extend(map(tuple, pairs.select("a", "b").collect()))
        return similar(pairs, sets, least)

    monkeypatch.setattr(near_dedup, "similar", counted)
    classes = near_dedup.near_classes(spark.createDataFrame([*versions, (12, None), (12, None), (None, "")], "doc_id long, text string")).collect()
    assert Counter(r["class_size"] for r in classes) == {1: 12, 3: 3}
    assert compared and len(compared) == len(set(compared))


def test_word_table_begins_anew_when_full():
    model = tokens.read_model(None, word_bpe.MODEL)
    table, made = tokens.WordTable(model, most=40), tokens.tokenizer(model)
    for seed in (1, 2, 1, 3):
        texts = [prose(seed, 30), "", prose(seed + 1, 25)]
        data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
        offsets = np.concatenate(([0], np.cumsum([len(d) for d in data])))
        ids, ends = table.encode(np.concatenate(data), words.runs(np.concatenate(data), offsets), len(texts))
        for t, a, b in zip(texts, ends[:-1], ends[1:], strict=True):
            assert ids[a:b].tolist() == made.encode(t, add_special_tokens=False).ids


def test_full_word_table_keeps_common_words():
    encoded, common = Counter(), [f"common{i}" for i in range(10)]

    class Counted(tokens.WordTable):
        def _add(self, hashes, texts):
            encoded.update(texts)
            super()._add(hashes, texts)

    table = Counted(tokens.read_model(None, word_bpe.MODEL), most=100)
    for part in range(12):
        data = np.frombuffer(" ".join([*common, *(f"rare{part}x{i}" for i in range(30)), *common]).encode(), np.uint8)
        table.encode(data, words.runs(data, np.array([0, len(data)])), 1)
        assert len(table._hash) <= 100
    assert len(encoded) == 10 + 12 * 30 and set(encoded.values()) == {1}


def test_shared_bands_are_dealt_out_once(spark):
    buckets = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, 9), (5, 9), (6, 9)], "row long, band long")
    found = near_dedup.shared_bands(buckets)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 7), (2, 7), (4, 9), (5, 9), (6, 9)]
    plan = found._jdf.queryExecution().sparkPlan().toString() + found._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
