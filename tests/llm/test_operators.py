"""Text operators against brute-force versions, exact round trips and held-out labels, odd rows included."""

import hashlib
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventloom.llm import decontamination, language, line_templates, packing, quality, repeated_text, simhash, token_files, toxicity, winnowing
from eventloom.llm.tokens import Encoder, default_tokenizer

SCHEMA = "doc_id long, text string, score string, component_id int, spans string"  # with names that operators use themselves


@pytest.fixture(scope="module", autouse=True)
def tokenizers():
    if not os.path.isdir(os.environ.get("TOKENIZER_DIR", "")):
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")


def frame(spark, texts: dict):
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in texts.items()], SCHEMA)


def words(seed: int, n: int) -> str:
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict:
    """Null, empty, blank, one-word, long, repeated and nearly equal texts."""
    base = words(1, 400)
    long = words(2, 9000)
    odd = [None, "", " \n ", "one", "Zwölf  Größen und ½ 漢字", long, base, base, base + " more", "ab " * 700, words(3, 90) + "\n" + base[:900] + "\n" + words(4, 80)]
    return {i * 7: t for i, t in enumerate(odd + [words(10 + i, 5 + 13 * i) for i in range(14)])}


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_components_match_all_pairs(spark, texts):
    got = {r.doc_id: r for r in simhash.group_near_duplicates(frame(spark, texts)).collect()}
    prints = {i: int(r.fingerprint, 16) for i, r in got.items()}
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: r.component_id for i, r in got.items()} == root
    assert got[0].fingerprint == "0" * 16
    assert simhash.group_near_duplicates(empty(spark)).count() == 0


@pytest.mark.parametrize("size", [1, 64, 300])
def test_large_buckets_lose_no_link(spark, size):
    """Buckets cut into blocks give the same groups as comparing everything."""
    rng = np.random.default_rng(size)
    fps = np.unique(np.concatenate([rng.integers(-(2**62), 2**62, 1) ^ (1 << rng.integers(0, 60, size)) ^ (1 << rng.integers(0, 60, size)) for _ in range(3)]))
    links = simhash.near_links(spark.createDataFrame([(int(f),) for f in fps], "fp long"), 4, block=32).collect()
    whole = simhash.linked(np.zeros(fps.size), fps, 4)

    def groups(pairs):
        own = {int(f): {int(f)} for f in fps}
        for a, b in pairs:
            if own[a] is not own[b]:
                own[a] |= own[b]
                for f in own[b]:
                    own[f] = own[a]
        return {frozenset(g) for g in own.values()}

    assert groups((r.a, r.b) for r in links) == groups(zip(*(x.tolist() for x in whole)))


def test_pipeline_stage_keeps_one_of_each_group(spark, texts):
    docs = frame(spark, texts)
    kept = simhash.keep_one_of_each_group(spark, docs, "")
    firsts = {r.component_id for r in simhash.group_near_duplicates(docs).collect()}
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == firsts


def test_repeated_text_matches_counting_every_string(spark, texts):
    for shard in (1 << 22, 2000):  # the small shard splits single hashes over several shards
        got = {r.doc_id: r for r in repeated_text.remove_repeats(frame(spark, texts), shard=shard).collect()}
        raw = {i: (t or "").encode() for i, t in texts.items()}
        n = repeated_text.LENGTH
        seen = Counter(b[k : k + n] for b in raw.values() for k in range(len(b) - n + 1))
        for i, b in raw.items():
            gone = np.zeros(len(b), dtype=bool)
            for k in range(len(b) - n + 1):
                if seen[b[k : k + n]] > 1:
                    gone[k : k + n] = True
            kept = bytes(x for x, g in zip(b, gone) if not g)
            assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (len(b), gone.sum(), kept), i
    assert repeated_text.remove_repeats(empty(spark)).count() == 0


def test_cached_encoding_equals_whole_encoding(texts):
    """White space of all kinds, next to words and marks, and a special token that a text names."""
    encode, whole = Encoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    rng = random.Random(6)
    parts = ["a", "Bc", "é", "漢", "1", "'s", ".", ",", "-", " ", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x1c", "\x85", "\u2003"]
    mixed = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20_000)]
    for text in ["x <|endoftext|> y", "<|endoftext|>", "don't, we'll.", *mixed, *(t or "" for t in texts.values())]:
        assert encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_files_round_trip(spark, texts, tmp_path):
    token_files.write(frame(spark, texts), default_tokenizer(), str(tmp_path / "files"))
    got = {r.doc_id: r for r in token_files.read(spark, str(tmp_path / "files")).collect()}
    encode, before = Encoder(default_tokenizer()), 0
    for i in sorted(texts):
        ids = [*encode(texts[i] or "").tolist(), 2]
        assert got[i].start == before and np.frombuffer(got[i].ids, "<u4").tolist() == ids
        before += len(ids)
    token_files.write(empty(spark), default_tokenizer(), str(tmp_path / "none"))
    assert token_files.read(spark, str(tmp_path / "none")).count() == 0


def test_decoding_starts_at_any_checkpoint():
    ids = np.random.default_rng(0).zipf(1.3, 900_000) % 5000
    coder = token_files.Coder(token_files.frequencies(np.bincount(ids)))
    stream, marks = coder.encode(ids)
    parts = [coder.decode(stream, marks, ids.size, part) for part in range(4)]
    assert np.array_equal(np.concatenate(parts), ids) and np.array_equal(coder.decode(stream, marks, ids.size), ids)


def test_packing_keeps_every_id_in_order(spark, texts):
    encode = Encoder(default_tokenizer())
    rows = packing.pack(frame(spark, texts), default_tokenizer(), window=256).collect()
    for i, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*encode(text or "").tolist(), 0]
        assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.doc_tokens == len(ids) for r in own)
    lengths = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths[r.sequence_id]
        lengths[r.sequence_id] += r.length
    assert max(lengths.values()) <= 256
    assert packing.pack(empty(spark), default_tokenizer()).count() == 0


def test_cuts_cost_no_more_than_any_others():
    rng = np.random.default_rng(4)
    for _ in range(30):
        places = np.r_[0, np.cumsum(rng.integers(1, 9, 25))]
        costs = np.r_[0, rng.choice([0, 2, 24], 25)]
        pad = lambda n: 0 if n & (n - 1) == 0 else 16 - n
        best = [0.0] + [np.inf] * 25
        for j in range(1, 26):
            best[j] = min(best[i] + pad(places[j] - places[i]) for i in range(j) if places[j] - places[i] <= 16) + costs[j] + packing.SEQUENCE
        cuts = packing.best_cuts(places, costs, 16)
        cost = sum(pad(b - a) + costs[np.searchsorted(places, b)] + packing.SEQUENCE for a, b in zip(cuts, cuts[1:]))
        assert cost == best[-1]




def test_fingerprints_follow_edits(spark, texts):
    rows = {r.doc_id: r for r in winnowing.fingerprint_documents(frame(spark, texts)).collect()}
    order = sorted(texts)
    for i, after in zip(order, order[1:] + order[:1]):
        own, following = texts[i] or "", texts[after] or ""
        cut = len(own) // 4
        edited = own[: len(own) - cut] + following[:cut]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(own)
        assert (rows[i].edited_fingerprint == rows[i].fingerprint) or edited != own
    assert rows[0].fingerprint == "" and rows[42].fingerprint == rows[49].fingerprint and rows[42].near_next == 1.0
    assert rows[35].near_edited > 0.5 > rows[35].near_next
    # Every window of WINDOW runs holds a chosen one.
    assert max(np.diff(rows[35].positions)) <= winnowing.WINDOW
    assert winnowing.fingerprint_documents(empty(spark)).count() == 0


def test_edited_benchmark_items_are_found(spark, texts):
    items = [(1, words(50, 30)), (2, words(51, 60)), (3, ""), (4, None)]
    rng = random.Random(1)
    edited = items[1][1].split()
    for at in rng.sample(range(60), 10):
        edited[at] = "changed"
    docs = dict(texts) | {1000: f"{words(60, 50)} {items[0][1].upper()}. {words(61, 9)}", 1001: f"{words(62, 50)}\n{' '.join(edited)}", 1002: items[1][1][:100]}
    benchmark = decontamination.benchmark_sets(spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_leaks(frame(spark, docs), benchmark).collect()}
    assert found == {(1000, 1, 0), (1001, 2, 10)}
    none = decontamination.benchmark_sets(spark.createDataFrame([], "item_id long, text string"))
    assert decontamination.find_leaks(frame(spark, docs), none).count() == 0


def test_long_items_are_found_among_many_short_ones():
    items = [(i, words(1000 + i, 15)) for i in range(420)] + [(1000 + i, words(2000 + i, 150)) for i in range(40)]
    benchmark, rng, found = decontamination.Benchmark(items), random.Random(5), 0
    around = words(3000, 150)
    for i, text in items[420:]:
        edited = text.split()
        for at in rng.sample(range(150), 30):
            edited[at] = rng.choice(["", "changed", f"added {edited[at]}"])
        found += i in [benchmark.ids[n] for n, _, _ in benchmark.search(f"{around} {' '.join(edited)} {around}")]
    assert found >= 38


def test_recurring_templates_leave_all_but_the_first_document(spark):
    docs = {i: f"{words(i, 12)}\nPage {i} of the annual report for 20{i}\n\nsigned on behalf of the whole board of the company by {words(90 + i, 1)}" for i in range(1, 6)}
    docs |= {8: None, 9: "", 10: words(70, 12)}
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark, frame(spark, docs)).collect()}
    assert got == {i: t if i in (1, 8, 9, 10) else t.split("\n")[0] + "\n" for i, t in docs.items()}
    assert line_templates.drop_recurring_lines(spark, empty(spark)).count() == 0


def test_common_field_values_do_not_split_a_template(spark):
    """Names and cities that several documents hold are still variable fields of one line."""
    docs = {3 * i + k: f"{words(3 * i + k, 12)}\nThis letter was sent to our dear customer {name} who lives in {city} by ordinary mail" for i, name in enumerate(["Ann", "Ben", "Cleo"]) for k, city in enumerate(["Rome", "Oslo", "Bern"])}
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark, frame(spark, docs)).collect()}
    assert got == {i: t if i == 0 else t.split("\n")[0] for i, t in docs.items()}


def test_long_lines_of_two_documents_recur(spark):
    """A short line that two documents share stays, as do lines of which each document has its own."""
    shared = words(400, 60)
    docs = {i: f"{words(i, 40)}\n{words(50 + i, 9)}" for i in range(6)}
    docs |= {i: f"{docs[i]}\nSee you soon\n{shared}" for i in (2, 5)}
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark, frame(spark, docs)).collect()}
    assert got == docs | {5: docs[5].removesuffix(f"\n{shared}")}


def test_classifiers_on_separable_rows(spark, texts):
    """Made-up labels: shouting is of poor quality, and one word marks toxic texts."""
    docs = {i: (words(i, 40).upper() + "!!" if i % 2 else words(i, 40)) + (" vermin" if i % 3 == 0 else "") for i in range(300)}
    labels = spark.createDataFrame([(i, (i + 1) % 2, int(i % 3 == 0)) for i in range(0, 200)] + [(None, 1, 1), (250, None, None)], "doc_id long, quality int, toxic int")
    df = frame(spark, docs | {900: None, 901: ""})
    good = {r.doc_id: r.score for r in quality.score_quality(df, quality.train(df, labels)).collect()}
    bad = {r.doc_id: r.score for r in toxicity.score_toxicity(df, toxicity.train(df, labels)).collect()}
    assert all((good[i] >= 0.3) == (i % 2 == 0) and (bad[i] >= 0.3) == (i % 3 == 0) for i in range(200, 300))
    assert all(0 <= s[i] <= 1 for s in (good, bad) for i in (900, 901))
    nobody = labels.where("doc_id < 0")
    assert {r.score for r in toxicity.score_toxicity(df, toxicity.train(df, nobody)).collect()} == {0.5}
    assert quality.score_quality(df, quality.train(df, nobody)).count() == len(docs) + 2


def test_words_with_equal_beginnings_are_told_apart(spark):
    """Made-up labels: of two long words that begin alike, one marks toxic texts."""
    df = frame(spark, {i: f"{words(i, 40)} {'unterwurf' if i % 3 == 0 else 'untergrund'}" for i in range(300)})
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    bad = {r.doc_id: r.score for r in toxicity.score_toxicity(df, toxicity.train(df, labels)).collect()}
    assert all((bad[i] >= 0.3) == (i % 3 == 0) for i in range(200, 300))


def test_block_bounds_give_the_same_neighbours_as_a_full_comparison():
    rng = random.Random(2)
    examples = [(i, Counter(rng.choices([f"w{k}" for k in range(40 * (i % 2), 40 * (i % 2) + 60)], k=12)), i % 2) for i in range(400)]
    index = toxicity.Index(examples)
    dense = index.postings.transpose(1, 0, 2).reshape(len(index.terms), -1)
    for _, query, _ in examples[:60]:
        terms, weights = index.vector(query)
        _, found = index.nearest(terms, weights)
        best = np.sort(weights @ dense[terms])[::-1][: index.k] if terms.size else np.zeros(0)
        assert np.allclose(found, best[best > 0], atol=1e-5)


def test_languages_on_held_out_rows(spark):
    from tests.conftest import tables

    docs = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet")
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    rows = [r for r in language.document_languages(spark, tables("sf0.01")).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) > 0.97 * len(rows)
    odd = frame(spark, {1: None, 2: "", 3: "12 !? 34", 4: "é"})
    names, logs = language.train(docs)
    assert [r.lang_pred == "und" for r in language.identify(odd, names, logs).orderBy("doc_id").collect()] == [True, True, True, False]


def without_recurring(spark, docs: dict) -> dict:
    return {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark, frame(spark, docs)).collect()}


def test_sentences_about_different_things_stay(spark):
    """Made-up facts that are built alike, and lines of numbers, which recur only if they are equal."""
    facts = ["Revenue rose {} percent to {} million euros in the year {}", "The capital of the state of {} is the city of {}"]
    values = [(5, 300, 2020), (9, 870, 2023), (4, 512, 2021)], [("Texas", "Austin"), ("Ohio", "Columbus"), ("Utah", "Provo")]
    docs = {10 * n + i: f"{words(10 * n + i, 12)}\n{fact.format(*own)}" for n, fact in enumerate(facts) for i, own in enumerate(values[n])}
    assert without_recurring(spark, docs) == docs
    phone = "+49 30 1234 5678 / +49 30 1234 5679"
    docs = {i: f"{words(i, 12)}\n{phone}\n{i} 3{i} 44{i} 5{i} 6 7 8{i} 9" for i in range(7)}
    assert without_recurring(spark, docs) == {i: t if i == 0 else t.replace(f"\n{phone}", "") for i, t in docs.items()}


def test_recurring_lines_match_comparing_all_lines(spark):
    """Made-up forms with fields at random places, some in too few documents, among single and equal lines."""
    rng = random.Random(8)
    forms = []
    for n in range(12):
        form = words(700 + n, rng.randint(10, 24)).split()
        for at in rng.sample(range(3, len(form)), len(form) // 6):
            form[at] = None
        forms.append((form, 3 + n % 6))
    lines = [(n, " ".join(w or words(rng.randrange(10**6), 1) for w in form)) for n, (form, uses) in enumerate(forms) for _ in range(uses)]
    lines += [(100 + i, words(2000 + i, 14)) for i in range(30)] + [(200 + i % 4, words(3000 + i % 4, 5 + 3 * (i % 4))) for i in range(8)]
    rng.shuffle(lines)
    docs = {i: f"{words(5000 + i, 11)}\n{line}" for i, (_, line) in enumerate(lines)}
    kinds = [n for n, _ in lines]
    enough = lambda n: kinds.count(n) >= (5 if n < 12 else 2 if 5 + 3 * (n - 200) >= 8 else 3)
    gone = {i for i, n in enumerate(kinds) if enough(n) and kinds.index(n) != i}
    assert without_recurring(spark, docs) == {i: t.split("\n")[0] if i in gone else t for i, t in docs.items()} and len(gone) > 20


def test_many_lines_with_a_common_phrase_take_little_time():
    rng = np.random.default_rng(5)
    lines = np.concatenate([np.tile(np.arange(1, 8), (40_000, 1)), rng.integers(100, 5000, (40_000, 5))], axis=1)
    lines[::100, 7:11] = 9
    begin = time.process_time()
    found = list(line_templates.templates_among(lines, np.ones(len(lines)), 5))
    assert time.process_time() - begin < 20
    assert any(set(range(0, 40_000, 100)) <= set(own.tolist()) for own in found)


@pytest.mark.parametrize("size", [800, 3000])
def test_long_items_are_ready_in_seconds(size):
    items = [(i, words(4000 + i, size)) for i in range(20)] + [(100 + i, words(5000 + i, 20)) for i in range(20)]
    begin = time.process_time()
    benchmark = decontamination.Benchmark(items)
    assert time.process_time() - begin < 30 and min(benchmark.recall.values()) >= 0.97
    rng, found = random.Random(9), 0
    for i, text in items[:20]:
        edited = text.split()
        for at in rng.sample(range(size), size // 5):
            edited[at] = rng.choice(["", "changed"])
        found += i in [benchmark.ids[n] for n, _, _ in benchmark.search(f"{words(1, 50)} {' '.join(edited)} {words(2, 50)}")]
    assert found >= 19


def test_leaks_match_comparing_every_stretch():
    """Short items against the least edits over all stretches of a text."""
    items = [(i, words(6000 + i, 15 + i % 6)) for i in range(30)]
    benchmark, rng, missed = decontamination.Benchmark(items), random.Random(4), 0
    for n in range(60):
        own = items[n % 30][1].split()
        for at in rng.sample(range(len(own)), rng.randint(0, 5)):
            own[at] = rng.choice(["", "changed", f"{own[at]} added"])
        text = f"{words(n, 20)} {' '.join(own)} {words(900 + n, 20)}"
        region = np.array([[benchmark.numbers.get(w, 0) for w in decontamination.words_of(text)]])
        want = {i for i, item in enumerate(benchmark.items) if decontamination.edits_within(item, region)[0] <= benchmark.limits[i]}
        got = {i for i, _, _ in benchmark.search(text)}
        assert got <= want
        missed += len(want - got)
    assert missed <= 1
