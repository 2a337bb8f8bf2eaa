"""Corpus operators against brute force, exact round trips and known answers, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from wardline.llm import decontamination, line_frequency, near_duplicates, near_lines, packing, page_text, quality_model, repeated_bytes, toxicity, web_archive
from wardline.llm.storage import labelled_sample

DOCS = "doc_id long, text string, source string, n_chars long"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "host", len(t or "")) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(4)
    base = sentence(rng, 120)
    return [base, base, base.replace(" ", "\n", 30), None, "", " \n ", "one", "é" * 150, "x " * 400, sentence(rng, 60) + "\n" + base, sentence(rng, 20000)]


def test_quality_measures_equal_brute_force(spark, odd_texts):
    for row in line_frequency.judged(documents(spark, odd_texts)).collect():
        text = odd_texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == expected
        assert row["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_documents_of_frequent_lines_are_rejected_but_for_the_first(spark):
    rng = random.Random(1)
    common = sentence(rng, 30)
    texts = [common + "\n" + sentence(rng, 5) for _ in range(30)] + [sentence(rng, 40) for _ in range(30)]
    kept = {r["doc_id"] for r in line_frequency.judged(documents(spark, texts)).where("kept").collect()}
    assert kept == {0, *range(30, 60)}


def test_one_of_many_near_copies_is_kept(spark):
    rng = random.Random(6)
    lines = [sentence(rng, 10) for _ in range(12)]
    copies = ["\n".join([*lines[:i % 12], sentence(rng, 10), *lines[i % 12 + 1 :]]) for i in range(40)]
    texts = ["\n".join(lines * 2), *copies, *(sentence(rng, 40) for _ in range(30))]
    kept = {r["doc_id"] for r in line_frequency.judged(documents(spark, texts)).where("kept").collect()}
    assert kept == {1, *range(41, 71)}


def test_near_copies_share_a_class_and_others_do_not(spark, odd_texts):
    rng = random.Random(2)
    base = sentence(rng, 200).split()
    near = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 200, 20)]
    texts = [*odd_texts, " ".join(base), *near, sentence(rng, 200)]
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    first = len(odd_texts)
    assert {classes[first + i] for i in range(len(near) + 1)} == {first}
    assert classes[1] == 0 and classes[4] == classes[3] == 3
    assert classes[len(texts) - 1] == len(texts) - 1


def test_lines_within_one_word_of_an_earlier_one_go(spark):
    rng = random.Random(1)
    lines = [[sentence(rng, 1) for _ in range(rng.choice((7, 8, 9, 14)))] for _ in range(20)]

    def edited(words):
        words = list(words)
        for _ in range(rng.choice((0, 1, 1, 2))):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = ["new"] * rng.randint(0, 1)
        return " ".join(words)

    texts = ["\n".join(edited(rng.choice(lines)) for _ in range(rng.randrange(5))) for _ in range(60)]
    texts += ["Read  more\n\nread more\nread on", "READ MORE\n\nread"]
    seen, short, expected = [], [], {}
    for i, text in enumerate(texts):
        keep = []
        for line in text.split("\n"):
            long = len(line.split()) >= near_lines.LEAST_WORDS
            words = line.lower().split()
            if not (any(near_lines.within_one_word(line, s) for s in seen) if long else words and words in short):
                keep.append(line)
            seen += [line] * long
            short.append(words)
        expected[i] = "\n".join(keep)
    found = near_lines.without_repeated_lines(documents(spark, texts))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected


def test_questions_with_other_values_are_found(spark):
    ask = "In total {0} has {1} apples and buys {2} km more so how many apples does {3} have after {1} days".format
    items = spark.createDataFrame([(1, ask("Anna", 12, 5, "Anna")), (2, "short one"), (3, None)], "item_id long, text string")
    texts = [ask("Bob", 7, 9, "Bob"), ask("Bob", 7, 9, "Carl"), "Before. " + ask("Anna", 12, 5, "Anna"), None, "", "a short one"]
    found = decontamination.leaked_questions(documents(spark, texts), items).collect()
    assert {(r["doc_id"], r["item_id"], r["changed_values"] > 0) for r in found} == {(0, 1, True), (2, 1, False)}


def test_questions_are_found_beside_other_copies_of_them(spark):
    ask = "In total {0} has {1} apples and buys {2} km more so how many apples does {3} have after {1} days".format
    twice = "On Monday {} ate {} of the red apples from his basket and on Tuesday {} ate {} of the red apples from his basket".format
    items = spark.createDataFrame([(1, ask("Anna", 12, 5, "Anna")), (2, twice("Tom", 3, "Tom", 4))], "item_id long, text string")
    copy, variant, other, wrong = ask("Anna", 12, 5, "Anna"), ask("Bob", 7, 9, "Bob"), ask("Carl", "1,500", 8, "Carl"), ask("Bob", 7, 9, "Carl")
    texts = [f"{copy}. {variant}", f"{variant}. And {ask('Carl', 3, 8, 'Carl')}", f"{variant}. Then {other}", twice("Tom", 3, "Tom", 4), f"{wrong}. {wrong}"]
    found = decontamination.leaked_questions(documents(spark, texts), items).collect()
    assert {(r["doc_id"], r["item_id"], r["changed_values"] > 0) for r in found} == {(0, 1, False), (1, 1, True), (2, 1, True), (3, 2, False)}


def test_packing_gives_the_ids_back(spark, odd_texts):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    texts = [*odd_texts, "It's 3.5, isn't it?! ...", "a\x1cb ΣΑΣ. İx"]
    pieces = packing.pack(documents(spark, texts), definition, length=256).collect()
    stream = b"".join(r["ids"] for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])))
    assert all(r["sequence_id"] * 256 + r["offset"] + r["length"] <= len(stream) // 4 for r in pieces)
    tokenizer = Tokenizer.from_str(definition)
    for i, text in enumerate(texts):
        own = b"".join(r["ids"] for r in sorted(pieces, key=lambda r: r["start"]) if r["doc_id"] == i)
        assert np.frombuffer(own, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("most", [50_000, 6])
def test_repeated_bytes_equal_brute_force(spark, odd_texts, most):
    rng = random.Random(7)
    passage = sentence(rng, 60)
    around = [sentence(rng, 12) + passage + sentence(rng, 12) for _ in range(12)] + [passage + "end", "start" + passage]
    texts = [*odd_texts, "ab" * 300 + "a" * 150, "\0" * 300, *around]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            gone[at : at + 100] |= data[at : at + 100] in seen
            seen.add(data[at : at + 100])
        expected[i] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    found = repeated_bytes.removed_repeats(documents(spark, texts), most).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == expected


def test_no_anchor_brings_too_many_contexts_to_one_task(spark):
    rows = [(i, 200, a, (b"same" if a == 1 else b"%04d" % i) + bytes(range(172))) for i in range(20) for a in (1, 2)] + [(99, 5, 3, bytes(176))]
    places = spark.createDataFrame([(d, p + a, a, c) for d, p, a, c in rows], "doc_id long, place int, anchor long, context binary")
    few, found = repeated_bytes.spread(places, 10)
    assert sorted((r["doc_id"], r["anchor"]) for r in few.collect()) == [(0, 1), (99, 3)]
    assert {r["doc_id"] for r in found.collect()} == set(range(1, 20))


def test_archives_round_trip_with_records_inside_payloads(spark, tmp_path):
    inner = web_archive.MAGIC + "Content-Length: 5\r\n\r\nabcde\r\n\r\n" + web_archive.MAGIC
    html = [inner, web_archive.MAGIC * 4, None, "x" * 200, "x" * 200, "é\r\n\r\n" + inner, ""]
    pages = spark.createDataFrame(list(enumerate(html)), "page_id long, html string").selectExpr("page_id", "'a b' url", "html").coalesce(1)
    web_archive.write_archives(pages, str(tmp_path / "archives"))
    found = {r["page_id"]: r for r in web_archive.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert len(found) == len(html)
    assert all(found[i]["payload"] == (h or "") for i, h in enumerate(html) if i != 4)
    assert (found[4]["record_type"], found[4]["refers_to"], found[4]["http_length"]) == ("revisit", 3, 200)
    assert found[4]["digest"] == hashlib.sha256(b"x" * 200).hexdigest()


def test_classifiers_tell_held_out_documents_apart(spark):
    rng = random.Random(3)
    # Made-up texts: shouting stands for poor quality, "idiot" and an invented stem for toxic ones.
    texts = [sentence(rng, 60) for _ in range(160)] + [None, ""]
    truth = [int(i % 2) for i in range(160)]
    shouted = [t.upper() + "!!" if t and i < 160 and truth[i] else t for i, t in enumerate(texts)]
    rude = [t + rng.choice([" idiot", " zorgul", " zorgulish"]) if t and i < 160 and truth[i] else t for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, y) for i, y in enumerate(truth) if i < 110], "doc_id long, label int")
    for model, given in ((quality_model, shouted), (toxicity, rude)):
        scores = {r["doc_id"]: r["score"] for r in model.scored(documents(spark, given), labels, "label").collect()}
        assert len(scores) == 162 and all(0 <= s <= 1 for s in scores.values())
        assert all((scores[i] >= 0.5) == bool(truth[i]) for i in range(110, 160))


@pytest.mark.parametrize("seed", range(3))
def test_label_model_recovers_the_accuracies_of_voters(seed):
    # Made-up votes: every third voter is often wrong, and the last one repeats the first.
    rng = np.random.default_rng(seed)
    truth = rng.random(4000) < 0.15
    hit, slip = rng.uniform(0.15, 0.5, 14), np.where(np.arange(14) % 3 == 0, rng.uniform(0.03, 0.1, 14), rng.uniform(0, 0.01, 14))
    cast = rng.random((4000, 14)) < np.where(truth[:, None], hit, slip)
    cast = np.column_stack([cast, cast[:, 0]])
    posterior, accuracy = toxicity.label_model(cast, truth.astype(int))
    known = np.array([truth[votes].mean() for votes in cast.T])
    assert np.abs(accuracy - known).max() < 0.08 and ((posterior >= 0.5) == truth).mean() > 0.95


def test_toxicity_follows_the_share_of_all_labels(spark):
    rng = random.Random(5)
    # Made-up texts: "idiot" stands for toxic ones.
    docs = documents(spark, [sentence(rng, 20) + " idiot" * (i < 20) for i in range(100)])
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(100)], "doc_id long, label int")
    even = spark.createDataFrame(labelled_sample(docs, labels, "label", 20).select("doc_id", "label").collect(), labels.schema)
    odds = [{r["doc_id"]: r["score"] / (1 - r["score"]) for r in toxicity.scored(docs, given, "label", 20).collect()} for given in (labels, even)]
    assert all(odds[0][i] == pytest.approx(odds[1][i] / 4, rel=1e-3) for i in range(20, 100))


def test_main_text_is_found_in_unseen_pages(spark):
    rng = random.Random(8)
    made = [page_text.training_page([sentence(rng, 50)], rng) for _ in range(60)]
    html = [h for h, _ in made] + [None, "", "<p>broken <b>mark</i>up &amp; more"]
    pages = spark.createDataFrame([(i, "u", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.main_text(pages).collect()}
    right = sum(found[i] == " ".join(b[0] for b in page_text.blocks(h) if b[0] in main) for i, (h, main) in enumerate(made))
    assert right >= 54 and found[60] == found[61] == ""


@pytest.mark.parametrize("body", ["<body><p>shown</p>", "<p>shown</p>", "shown", "</head><body>shown"])
def test_a_head_may_lack_its_closing_tag(body):
    html = f"<html><head><meta charset='utf-8'><title>hidden</title><noscript><img src='x'>hidden</noscript>{body}</html>"
    assert [text for text, _, _ in page_text.blocks(html)] == ["shown"]


def test_empty_tables_give_no_rows(spark):
    none = documents(spark, [])
    for operator in (line_frequency.judged, near_duplicates.near_duplicate_classes, near_lines.without_repeated_lines, repeated_bytes.removed_repeats):
        assert operator(none).count() == 0


def test_nearly_all_links_between_near_copies_are_found(spark):
    rng = random.Random(12)
    texts = []
    for i in range(120):
        words = sentence(rng, 150).split()
        copy = list(words)
        for at in rng.sample(range(150), i % 6):
            copy[at] = "changed"
        texts += [" ".join(words), " ".join(copy)]
    runs = [Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in map(str.split, texts)]
    held = Counter(r for runs_of_text in runs for r in runs_of_text)
    weight = lambda run, n: n * (1 + np.log(len(texts) / held[run]) / 10)
    likeness = lambda a, b: sum(min(weight(r, a[r]), weight(r, b[r])) for r in a & b) / sum(max(weight(r, a[r]), weight(r, b[r])) for r in a | b)
    similar = {i: likeness(runs[i], runs[i + 1]) for i in range(0, len(texts), 2)}
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    links = [i for i, s in similar.items() if s >= 0.805]
    assert len(links) > 50 and any(s < 0.83 for s in similar.values() if s >= 0.805)
    assert sum(found[i] == found[i + 1] for i in links) >= 0.95 * len(links)
    assert all(found[i] != found[i + 1] for i, s in similar.items() if s < 0.795)
    assert len({found[i] for i in similar}) == len(similar)


def test_samples_agree_as_often_as_weighted_sets_are_alike():
    # Made-up sets: 400 of 500 elements in common; then the same elements, all held twice as often.
    rng = np.random.default_rng(3)
    elements, weights = rng.integers(0, 1 << 32, 600, np.uint64).astype(np.uint32), np.ones(600, np.float32)
    sampler, start = near_duplicates.WeightedSampler(4000), np.array([0])
    a, b = (sampler.samples(elements[part], weights[part], start) for part in (slice(0, 500), slice(100, 600)))
    assert abs((a == b).mean() - 400 / 600) < 0.03
    assert (a == sampler.samples(elements[:500], 2 * weights[:500], start)).mean() > 0.99
