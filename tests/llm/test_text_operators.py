"""Operators on texts, against brute force, exact round trips and held-out labels.

The texts are made up for the tests; odd rows (null, empty, blank, repeated)
are part of most of them.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickpulse.llm import attention, fingerprints, jobs, language_model, mixing, near_texts, packing, quality, surrogates, toxicity

WORDS = [a + b for a in ("ba", "ko", "li", "mu", "ne", "so", "ti") for b in ("ran", "del", "pos", "mir", "tun", "vek")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rate string"


def made_up_rows() -> list[tuple]:
    """Random texts, near copies of some, and odd rows, with an extra column."""
    draw = random.Random(3)
    texts = [" ".join(draw.choices(WORDS, k=draw.choice([1, 2, 30, 60, 120]))) for _ in range(60)]
    for text in texts[:25]:
        words = text.split(" ")
        words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words).upper())
    texts += [None, "", "  \n ", texts[5], texts[5], "one  two   three\n\n", "é,x ünï. 日本 \x1c ", "a <|endoftext|> b.<|endoftext|>c  <|endoftext|>"]
    return [(i, t, "en" if i % 3 else None, f"s{i % 4}", len(t or ""), "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def test_near_texts_equal_brute_force(documents, empty):
    sets = {}
    for i, text, *_ in made_up_rows():
        words = words_of(text)
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    least[a] = min(least[a], least[b])
    rows = near_texts.near_text_groups(documents, words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), least[i], least[i] == i) for i, s in sets.items()
    }
    assert near_texts.near_text_groups(empty).count() == 0


def test_packing_keeps_every_token_once(documents, empty):
    definition = jobs.tokenizer_json()
    tokenizer = Tokenizer.from_str(definition)
    rows = sorted(packing.pack(documents, definition, length=64).collect(), key=lambda r: (r.doc_id, r.start))
    got: dict[int, list[int]] = {}
    for row in rows:
        ids = got.setdefault(row.doc_id, [])
        assert row.start == len(ids) and row.length == len(row.ids) // 4
        ids += np.frombuffer(row.ids, "<u4").tolist()
    assert got == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in made_up_rows()}
    sizes: Counter = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    padding = sum(64 - n for n in sizes.values() if n & (n - 1))
    assert max(sizes.values()) <= 64 and padding < 0.05 * sum(sizes.values())
    assert packing.pack(empty, definition).count() == 0


def test_winnowing_finds_shared_passages(spark, empty):
    draw = random.Random(4)
    passage = "".join(draw.choices("abcdefgh ", k=fingerprints.GRAM + fingerprints.WINDOW - 1))
    rows = [(i, "".join(draw.choices("xyz ", k=70 + i)) + passage + "tail" * i) for i in range(8)] + [(8, None), (9, "")]
    kept = {r.doc_id: dict(zip(r.hashes, r.places, strict=True)) for r in fingerprints.fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i in range(7):
        shared = kept[i].keys() & kept[i + 1].keys()
        assert any(70 + i <= kept[i][h] and kept[i + 1][h] - kept[i][h] == 1 for h in shared)
    assert not kept[8] and not kept[9]
    assert fingerprints.edit_report(empty).count() == 0


def test_edited_texts_take_from_the_next_document(documents):
    rows = sorted(made_up_rows(), reverse=True)
    texts = [r[1] or "" for r in rows]
    for got, text, after in zip(fingerprints.edit_report(documents).orderBy(F.desc("doc_id")).collect(), texts, texts[1:] + texts[:1], strict=True):
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert got.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got.near_edited == 1) >= (edited == text) and (got.near_next == 1) >= (text == after)


def test_personal_data_is_replaced_consistently(spark, documents, empty):
    body = (
        "Mail ann.lee@mail5.example.com or +1 (438) 555-5817, card 4111 1111 1111 1111, host 27.109.211.155, "
        "password=hunter2hunter. Dr. Mary Olsen met Hans Weber; Olsen left. Version 2.0 of 2026-09-02."
    )
    rows = [(1, body), (2, "Ask Mary Olsen."), (3, None), (4, ""), (5, "nothing to see in 3 words")]
    new = {r.doc_id: r.text for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for value in ("ann.lee", "555-5817", "4111 1111", "27.109.211.155", "hunter2", "Olsen", "Weber"):
        assert value not in new[1]
    name = re.search(r"Dr\. (\S+) (\S+) met", new[1])
    assert name[1] in surrogates.POOLS[1] and f"; {name[2]} left" in new[1] and new[2] == f"Ask {name[1]} {name[2]}."
    assert "Version 2.0 of 2026-09-02." in new[1] and [new[i] for i in (3, 4, 5)] == [r[1] for r in rows[2:]]
    assert surrogates.replace_personal_data(documents).exceptAll(documents).count() == 0
    assert surrogates.replace_personal_data(empty).count() == 0


def test_mixing_reaches_its_targets(spark, empty):
    rows = [(i, "word " * 20, "en" if i % 3 else "de", "big" if i % 10 else "small") for i in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    targets = {"source": {"big": 0.6, "small": 0.4}, "lang": {"en": 0.5, "de": 0.5}}
    got = mixing.mix_sources(documents, targets, keep=0.2)
    drawn = got.filter("sampled")
    assert abs(drawn.filter("source = 'small'").count() / drawn.count() - 0.4) < 0.06
    assert abs(drawn.filter("lang = 'de'").count() / drawn.count() - 0.5) < 0.06
    assert mixing.select_mixed(documents, targets, keep=0.2).count() == drawn.count()
    assert mixing.mix_sources(empty).count() == 0 and mixing.select_mixed(empty).count() == 0


def test_odd_rows_are_weighed_and_mixed(documents):
    assert mixing.mix_sources(documents).count() == documents.count()
    assert mixing.select_mixed(documents).columns == documents.columns
    weights = {r.doc_id: r for r in quality.quality_weights(documents, documents.filter("doc_id < 20")).collect()}
    assert len(weights) == documents.count()
    assert not any(weights[i].selected for i, t, *_ in made_up_rows() if not (t or "").strip())


def test_held_out_quality_and_toxicity(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held = jobs.held_out(5)
    chosen = quality.quality_weights(documents, labels.filter(~held & (F.col("quality") == 1)))
    right = chosen.join(labels.filter(held), "doc_id").agg(F.avg((F.col("selected") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95
    scores = toxicity.toxicity(documents, labels.filter(~held))
    right = scores.join(labels.filter(held), "doc_id").agg(F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_toxicity_learns_from_every_labelled_text(spark):
    # Made-up words stand for insults; each occurs in five texts only, among very many clean ones.
    insults = [f"{a}{b}" for a in ("zor", "kug", "vax", "wij", "fyp") for b in ("abal", "ekel", "imil", "oton", "usus", "ydyr")]
    texts = [f"{word} {WORDS[i]}" for word in insults for i in range(5)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(i, f"{WORDS[i % 42]} {WORDS[i % 41]}", 0) for i in range(len(texts), 60_000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(-i, word) for i, word in enumerate([*insults, *WORDS], 1)], "doc_id long, text string")
    scores = toxicity.toxicity(labelled.select("doc_id", "text").union(asked), labelled.select("doc_id", "toxic"))
    found = {-r.doc_id for r in scores.filter("doc_id < 0 and score >= 0.5").collect()}
    assert found == set(range(1, len(insults) + 1))


def test_disguised_words_are_restored(documents):
    decoder = toxicity.Decoder(toxicity.letter_chances(documents))
    for disguised, plain in {"k0r4n": "koran", "b.a.r.a.n": "baran", "b a r a n": "baran", "liiiidel": "lidel", "7ivek": "tivek"}.items():
        assert decoder.read(disguised) == plain


def test_long_disguises_are_read_whole(documents):
    # Made-up words stand for insults: one inside a long token, one inside a long run of single letters.
    decoder = toxicity.Decoder(toxicity.letter_chances(documents))
    draw = random.Random(2)
    for size in (20, 900):
        words = draw.choices(WORDS, k=size)
        for text in ("-".join([*words, "k0d3l", *words]), " ".join("".join([*words, "kodel", *words]).upper())):
            data, offsets = toxicity.lowered(pa.array([text]))
            spans = list(toxicity.disguised(data, offsets))
            assert [row for row, _ in spans] == [0] and len(spans[0][1]) == len(text)
            found = decoder.read(spans[0][1]).split(" ")
            assert "kodel" in found and sum(w in found for w in words) > 0.9 * size


def test_base_scores_equal_brute_force(documents, empty):
    scores = language_model.text_scores(documents, documents.filter("doc_id % 2 = 0"), jobs.tokenizer_json()).collect()
    counts: Counter = Counter()
    for i, text, *_ in made_up_rows():
        if i % 2 == 0:
            counts.update([*words_of(text), None])
    total, distinct = sum(counts.values()), len(counts)
    texts = {r[0]: r[1] for r in made_up_rows()}
    for row in scores:
        tokens = [*words_of(texts[row.doc_id]), None]
        base = sum(np.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert abs(row.base_score - base) < 1e-6 and row.score <= 0
    assert language_model.text_scores(empty, empty, jobs.tokenizer_json()).count() == 0


def test_white_space_keeps_the_corpus_counts_of_words(spark):
    # Made-up texts: the same words, once with single blanks and once with blank lines and indentation.
    words = ["baran", "kodel", "lipos"]
    rows = [(i, " ".join(words * 20)) for i in range(20)] + [(90, " ".join(words)), (91, "\n\n  ".join(words) + "\n\n")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {}
    for share in (1e-9, 0.9):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(language_model, "COUNTS_SHARE", share)
            found = language_model.text_scores(documents, documents.filter("doc_id < 90"), jobs.tokenizer_json())
            scores[share] = {r.doc_id: r.score for r in found.filter("doc_id >= 90").collect()}
    assert scores[0.9][91] > scores[1e-9][91] + 3


def test_rare_words_score_by_their_true_counts(documents, monkeypatch):
    scores = []
    for common in (language_model.COMMON, 20):
        monkeypatch.setattr(language_model, "COMMON", common)
        found = language_model.text_scores(documents, documents, jobs.tokenizer_json()).collect()
        scores.append({r.doc_id: r.score for r in found})
    assert all(abs(scores[0][i] - scores[1][i]) < 1e-3 for i in scores[0])


def test_every_text_is_learned_from(spark, monkeypatch):
    # Made-up texts: one long text comes first, and a phrase stands only in those after it.
    monkeypatch.setattr(language_model, "COUNTS_SHARE", 1e-9)
    rows = [(0, "baran kodel " * 600_000)] + [(i, "lipos mutun nevek " * 300) for i in range(1, 200)]
    rows += [(900, "lipos mutun nevek " * 5), (901, "nevek mutun lipos " * 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    scores = language_model.text_scores(documents, documents.filter("doc_id < 900"), jobs.tokenizer_json())
    found = {r.doc_id: r.score for r in scores.filter("doc_id >= 900").collect()}
    assert found[900] > found[901] + 10 and found[900] > -15


def test_attention_equals_a_plain_computation_over_each_class_once():
    draw = np.random.default_rng(5)
    sizes = [1, 16, 17, 0, 70, 300]
    classes, offsets = draw.integers(0, attention.CLASSES, sum(sizes)), np.cumsum([0, *sizes])
    model, laid_out = attention.Attention(), attention.blocks(classes, offsets)
    assert laid_out.inputs.size < len(classes) + attention.BLOCK * len(sizes)
    model.flat += draw.normal(size=model.flat.size).astype(np.float32) / 4
    w = model.weights
    query, last, key, value = np.split(w["classes"].astype(float), 4, axis=1)

    def share(x: np.ndarray, i: int) -> float:
        return np.exp(x[i]) / np.exp(x).sum()

    wanted = []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        read = [attention.START, *classes[a:b]]
        for i, following in enumerate(classes[a:b]):
            place = i % attention.BLOCK
            seen = range(max(0, i - place - attention.BLOCK), i + 1)
            scores = np.exp([query[read[i]] @ key[read[j]] + w["place"][place, attention.BLOCK + place + j - i] for j in seen])
            state = np.append(scores @ value[[read[j] for j in seen]] / scores.sum() + last[read[i]], 1)
            group, member = divmod(following, attention.GROUPS)
            wanted.append(share(state @ w["group"], group) * share(state @ w["member"][group], member))
    assert np.allclose(model.chances(laid_out), wanted, rtol=1e-3)

    # The slopes lead down as fast as they say.
    run = np.arange(-1, len(laid_out.inputs))[None]
    there = np.maximum(run, 0)
    following = np.where(run[..., None] < 0, -1, laid_out.following[there])
    slopes = model.slopes(laid_out.inputs[there], following, laid_out.begins[there]).astype(float)
    steepness, start, losses = np.linalg.norm(slopes), model.flat.copy(), []
    for step in (0.01, -0.01):
        model.flat[:] = start + step * slopes / steepness
        losses.append(-np.log(model.chances(laid_out).astype(float)).mean())
    assert abs((losses[0] - losses[1]) / 0.02 / steepness - 1) < 0.01


def test_named_secrets_are_replaced_whole(spark):
    # Made-up secrets.
    secrets = {
        "password: {}": "Pa$$w0rd2024",
        "password={} next": "Tr0ub4dor&3horse",
        "DB_PASSWORD={}": "kolibri#77",
        "client_secret='{}'": "two words; one secret",
        "aws_secret_access_key = {}": "wJalrX/K7MDENG",
        '{{"api-key": "{}"}}': "abc,def*ghi",
        "apikey={}": "mnopqrst",
    }
    rows = [(i, form.format(value)) for i, (form, value) in enumerate(secrets.items())]
    new = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for (form, value), row in zip(secrets.items(), sorted(new), strict=True):
        before, after = form.format("\0").split("\0")
        assert row.text.startswith(before) and row.text.endswith(after)
        kept = row.text[len(before) : len(row.text) - len(after)]
        assert len(kept) == len(value) and not set(re.findall(r"\w{3,}", value)) & set(re.findall(r"\w{3,}", kept))
