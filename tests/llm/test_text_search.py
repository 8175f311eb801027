import random
import re

import numpy as np

from strata.llm import decontamination, language, near_duplicates, personal_data, repeated_strings
from strata.llm.tagger import Tagger
from tests.llm.conftest import prose


def brute_hits(text, items):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, names = set(), set()
    for name, item in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), item or ""))
        width = min(10, len(own))
        windows = {tuple(own[i : i + width]) for i in range(len(own) - width + 1)} if own else set()
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in windows:
                hit |= set(range(i, i + width))
                names.add(name)
    return len(words), len(hit), sorted(names)


def test_search_equals_brute_force():
    rng = random.Random(1)
    items = [(str(i), " ".join(rng.choices(["Aa", "b", "é1", "CC"], k=rng.choice([0, 1, 3, 9, 10, 14])))) for i in range(30)] + [("n", None)]
    search = decontamination.window_search(items)
    for _ in range(60):
        text = rng.choice([" ", "-", "\n"]).join(rng.choices(["aa", "B", "É1", "é1", "cc", "zz"], k=rng.randint(0, 60)))
        n, ranges, names = search(text)
        assert (n, sum(r["end"] - r["first"] for r in ranges), names) == brute_hits(text, items)


def test_benchmark_in_several_blocks(spark, clashing_docs, no_docs, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_CHARS", 20)
    words = prose(1, 300).split()
    items = spark.createDataFrame([(1, " ".join(words[5:20])), (2, "never seen here at all"), (3, " ".join(words[18:30])), (None, None)], "item_id bigint, text string")
    rows = decontamination.searched(clashing_docs, items).select("*", decontamination._covered(decontamination.F.col("hits")).alias("n")).collect()
    assert {r.doc_id: (r.n, sorted(r["items"])) for r in rows if r.n} == {i: (25, ["1", "3"]) for i in (1, 2, 3)}
    assert len(rows) == 14 and {r.key for r in rows} == {"mine"}
    assert decontamination.searched(no_docs, items).count() == 0
    assert decontamination.searched(clashing_docs, items.limit(0)).filter("size(hits) > 0").count() == 0


def test_languages_of_unseen_texts(spark, odd_docs, no_docs):
    rows = [(prose(i, 60, lang), lang) for lang in ("en", "de") for i in range(10, 40)]
    model = language.train(spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, lang string"))
    classify = model.classifier()
    assert all(classify(prose(i, 30, lang))[0] == lang for lang in ("en", "de") for i in range(50, 80))
    found = {r.doc_id: r for r in language.identified(odd_docs, model).collect()}
    assert all(found[i].lang_pred == "und" and found[i].rejected and found[i].score == 0 for i in (4, 5, 6))
    assert found[8].lang_pred == "en" and 0 < found[8].score <= 1
    nothing = language.train(no_docs)
    assert nothing.classifier()("some words") == ("und", 0.0, True)


def test_copies_do_not_fill_a_language_sample(spark):
    """Every text is copied more often than a sample has texts."""
    texts = [prose(i, 60) for i in range(5)]
    rows = [(text, "en") for text in texts for _ in range(language.SAMPLE_DOCUMENTS)]
    sample = b"".join(language.train(spark.createDataFrame(rows, "text string, lang string")).samples["en"]).decode()
    assert all(language.plain_words(text)[-100:] in sample for text in texts)


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(2)
    real, agreed = [], []
    for i in range(40):
        words = prose(i, 200).split()
        left = near_duplicates.bag(" ".join(words))
        right = near_duplicates.bag(" ".join(words[: rng.randint(80, 200)] + words[:40] * rng.randint(0, 3)))
        marks = near_duplicates.signatures([left, right])
        real.append(near_duplicates.similarity(left, right))
        agreed.append((marks[0] == marks[1]).mean())
    assert abs(np.mean(real) - np.mean(agreed)) < 0.02


def test_groups_of_copies_and_near_copies(spark, odd_docs, clashing_docs, no_docs):
    groups = {(r.doc_id, r.text): r.class_id for r in near_duplicates.grouped(odd_docs).collect()}
    assert {c for (i, _), c in groups.items() if i in (1, 2, 3)} == {1}
    assert all(c == i for (i, _), c in groups.items() if i not in (1, 2, 3))
    kept = near_duplicates.without_duplicates(clashing_docs)
    assert kept.columns == clashing_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 4, 5, 6, 7, 7, 8, 9, 10]
    assert near_duplicates.grouped(no_docs).count() == 0


def test_group_of_many_near_copies_is_whole(spark):
    words = prose(9, 250).split()
    rows = [(i, " ".join([*words[: i % 240], f"new{i}", *words[i % 240 + 1 :]])) for i in range(400)]
    found = near_duplicates.grouped(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.class_id for r in found.collect()} == {0}


def test_groups_equal_brute_force(spark):
    """Versions of a few texts that lie just above and just below the threshold of each other."""
    rng = random.Random(8)
    texts = []
    for i in range(240):
        words = prose(i % 3, 200).split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(200)] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    bags = [near_duplicates.bag(t) for t in texts]
    groups = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if groups[i] != groups[j] and near_duplicates.similarity(bags[i], bags[j]) >= near_duplicates.SIMILARITY:
                low, high = sorted((groups[i], groups[j]))
                groups = [low if g == high else g for g in groups]
    found = near_duplicates.grouped(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(groups))
    assert len(set(groups)) > 3


def test_similar_texts_share_a_leading_shingle():
    """Every pair at the threshold meets early enough in both texts, whatever the counts by cell."""
    rng = random.Random(11)
    base = prose(77, 120).split()
    texts = []
    for i in range(60):
        words = list(base[: rng.randint(90, 120)])
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"own{i}"
        texts.append(" ".join(words + base[:20] * rng.randint(0, 1)))
    bags = [near_duplicates.bag(t) for t in texts]
    spread = np.zeros(near_duplicates.CELLS, np.int64)
    for b in bags:
        np.add.at(spread, near_duplicates._cells(near_duplicates._occurrences(b)), 1)
    leads = [dict(zip(*map(np.ndarray.tolist, near_duplicates.leading(b, spread)))) for b in bags]
    similar = 0
    for i in range(60):
        for j in range(i):
            if near_duplicates.similarity(bags[i], bags[j]) >= near_duplicates.SIMILARITY:
                sizes = [int(bags[k][1].sum()) for k in (i, j)]
                shared = leads[i].keys() & leads[j].keys()
                rest = max(min(sizes[0] - leads[i][m], sizes[1] - leads[j][m]) for m in shared)
                assert 9 * rest >= 4 * sum(sizes)
                similar += 1
    assert similar > 100


def test_link_between_ordinary_members_of_a_large_bucket(spark):
    """All texts share a long start and lie just below the threshold; each is just above it with one other."""
    start = prose(9, 204)
    rows = [(i, " ".join([start, *[f"both{i // 2}x{j}" for j in range(2)], *[f"own{i}x{j}" for j in range(24)]])) for i in range(160)]
    found = near_duplicates.grouped(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: i - i % 2 for i in range(160)}


def brute_repeats(texts, length=200):
    seen, found = {}, []
    for text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i : i + length]] = seen.get(text[i : i + length], 0) + 1
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        found.append(bytes(b for b, g in zip(text, gone) if not g))
    return found


def test_repeated_strings_equal_brute_force(spark, no_docs):
    """Passages shared in different places, overlapping repeats within a text, and short periods."""
    rng = random.Random(3)
    passages = [prose(i, 60) for i in range(6)]
    texts = ["", None, "é" * 150, "é" * 99 + "a" * 150, "ab" * 300, "x" * 199, "y" * 200, "y" * 200]
    texts += [" ".join([prose(100 + i, rng.randint(0, 80)), rng.choice(passages)[rng.randint(0, 90) :], prose(200 + i, 9), rng.choice(passages)]) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    found = {r.doc_id: bytes(r.kept) for r in repeated_strings.without_repeats(docs).collect()}
    assert [found[i] for i in range(len(texts))] == brute_repeats([(t or "").encode() for t in texts])
    assert repeated_strings.without_repeats(no_docs).count() == 0


# Invented addresses and numbers.
PERSONAL = "mail a.b@c-d.example.com x@y or 1.2.3.4 and 1.2.3.999, card 4111 1111 1111 1111 not 4111 1111 1111 1112, call +1 (743) 555-3824."


def test_patterns_and_checks():
    good, bad = personal_data.matches(PERSONAL)
    assert [(PERSONAL[a:b], k) for a, b, k in good] == [
        ("a.b@c-d.example.com", "email"),
        ("1.2.3.4", "ip"),
        ("4111 1111 1111 1111", "card"),
        ("+1 (743) 555-3824", "phone"),
    ]
    assert {"1.2.3.999", "4111 1111 1111 1112"} <= {PERSONAL[a:b] for a, b, _ in bad}
    assert personal_data.matches("9" * 100_000 + "a" * 100_000 + "@" * 1000)[0] == []


def test_tagger_gradients():
    tagger = Tagger.fresh(3)
    for name in ("table", "gates", "output", "bias", "moves"):
        setattr(tagger, name, getattr(tagger, name).astype(np.float64))
    rng = np.random.default_rng(0)
    codes, labels = rng.integers(40, 60, (9, 4)).astype(np.uint8), rng.integers(0, 3, (9, 4))
    for weight, slope in zip(tagger.weights(), tagger.gradients(codes, labels)[1]):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        losses = []
        for change in (0.01, -0.02):
            weight[at] += change
            losses.append(tagger.gradients(codes, labels)[0])
        weight[at] += 0.01
        assert abs((losses[0] - losses[1]) / 0.02 - slope[at]) < 1e-3


def test_tagger_adds_what_patterns_miss(odd_docs, no_docs):
    """Invented phone numbers between invented words."""
    rng = random.Random(4)
    texts = [f"{prose(i, 12)} +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} {prose(i + 500, 12)}" for i in range(300)]
    tagger = personal_data.train([(t, personal_data.matches(t)[0]) for t in texts], turns=200)
    find = personal_data._finder(tagger)
    unseen = [f"{prose(i, 150)} ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} {prose(i, 9)}" for i in range(1000, 1040)]
    caught = sum(any(s["kind"] == "phone" for s in row[0]) for row in find(unseen))
    assert caught >= 36
    rows = personal_data.found(odd_docs, tagger).collect()
    assert len(rows) == 14 and not any(r.personal for r in rows)
    assert personal_data.found(no_docs, personal_data.train([])).count() == 0
