"""Cutting, repeating and counting parts of texts, against brute-force versions. All texts are made up for the tests."""

import os
import random
import re

import numpy as np
import pyarrow as pa

from barspark.llm import fill_in_middle, periodic_runs, shingles, token_counts

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.S)
WORD = re.compile("[^\x20\x09-\x0D]+")
ODD = [(901, None), (902, ""), (903, " \n\t"), (904, "same text"), (904, "same text"), (None, "no id"), (905, "x" * 70_000),
       (906, "\U0001F600é\x00"), (907, "a<P>b"), (908, "</s> <unk>▁ x"), (909, "to be " * 40)]


def table(spark, rows):
    """Texts with further columns, some of which are named like results."""
    return spark.createDataFrame([(i, t, "k", 7) for i, t in rows], "doc_id long, text string, runs string, n int").repartition(3)


def test_unit_ends_in_every_container():
    rng = random.Random(1)
    for letters in ("ab ", "a", "1", "ab1é\n\U0001F600 ", "aaaaaaaaaaaaaaaaaaaaaaaaaa "):
        for length in (0, 1, 60, 65_535, 65_536, 65_537, 140_000):
            text = "".join(rng.choices(letters, k=length))
            want, got = [0, *(m.end() for m in UNIT.finditer(text))], fill_in_middle.UnitEnds(text)
            assert len(got) == len(want) - 1
            assert all(got.after(k) == want[k] for k in {0, len(got), *(rng.randint(0, len(got)) for _ in range(30))})


def test_fill_in_middle_restores_every_text(spark):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices("ab <>PSM.\n", k=rng.randint(0, 60)))) for i in range(600)] + ODD
    made = fill_in_middle.fill_in_middle(table(spark, rows))
    back = fill_in_middle.original_text(made["output"], made["form"])
    got = made.withColumn("back", back).collect()
    texts = dict(rows)
    assert len(got) == len(rows) and all(r["back"] == (texts[r["doc_id"]] or "") for r in got)
    forms = {}
    for r in got:
        text = texts[r["doc_id"]] or ""
        assert r["n"] == len(UNIT.findall(text))
        forms[r["form"]] = forms.get(r["form"], 0) + 1
        if r["form"] == "plain":
            assert r["output"] == text and r["prefix_chars"] is r["middle_chars"] is None
        else:
            ends, a, b = {0, *(m.end() for m in UNIT.finditer(text))}, r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]
            assert a in ends and b in ends and r["output"].endswith("<M>" + text[a:b])
            assert r["output"].startswith("<P>" + text[:a] if r["form"] == "psm" else "<S>" + text[b:])
    assert forms["psm"] > 3 * forms["spm"] > 150 and forms["plain"] >= 50
    assert fill_in_middle.fill_in_middle(table(spark, [])).count() == 0


def runs_of(words, least=24):
    """Every run, by comparing all words at every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(least, 3 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive(rng):
    words = []
    for _ in range(rng.randint(1, 5)):
        kinds = rng.choice([1, 2, 3, 1000])
        part = [rng.randrange(2)] * rng.choice([0, 0, rng.randint(1, 100)]) + [rng.randrange(kinds) for _ in range(rng.randint(1, 120))]
        words += (part * 6)[: rng.randint(1, 5 * len(part))]
    return words[:1200]


def test_runs_against_all_distances():
    rng = random.Random(3)
    for _ in range(300):
        words = repetitive(rng)
        got = periodic_runs.find_runs(np.array(words), len(words))
        assert sorted(map(tuple, got.tolist())) == runs_of(words)


def test_collapsed_texts(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([" ", "\n", " \t"]).join(f"w{w}" for w in repetitive(rng))) for i in range(80)] + ODD
    got = periodic_runs.collapse_runs(table(spark, rows)).collect()
    texts = dict(rows)
    assert len(got) == len(rows)
    for r in got:
        words = WORD.findall(texts[r["doc_id"]] or "")
        runs = sorted(runs_of(words), key=lambda run: (run[0], run[2]))
        assert [tuple(run) for run in r["runs"]] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r["text"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.collapse_runs(table(spark, [])).count() == 0


def test_token_counts_equal_the_tokenizer(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, rng = SentencePieceProcessor(model_file=path), random.Random(5)
    parts = [*"ab cdeth   \n\t\r,.<>/s0129'éß▁一的是，\x00\U0001F600", "</s>", "the ", "  "]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 40)))) for i in range(900)] + ODD
    got = token_counts.count_tokens(table(spark, rows), path).collect()
    texts = dict(rows)
    assert len(got) == len(rows)
    for r in got:
        text = texts[r["doc_id"]] or ""
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(model.encode(text)))
    assert token_counts.count_tokens(table(spark, []), path).count() == 0


def test_token_counts_over_many_blocks(spark):
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), random.Random(6)
    rows = [(i, " ".join(rng.choices(["to", "be", "or", "not", "zorbly", str(i)], k=30))) for i in range(1800)]
    whole = token_counts.count_tokens(table(spark, rows), path).collect()
    assert sorted(whole) == sorted(token_counts.count_tokens(table(spark, rows), path, block_words=1).collect())


def test_word_hashes_do_not_depend_on_pieces(monkeypatch):
    rng = random.Random(16)
    texts = ["".join(rng.choice("aBc \n") for _ in range(rng.randint(0, 60))) for _ in range(50)]
    texts += [None, "", " ", "x" * 100, "x" * 16, "y", " " * 40, "é" * 30]
    whole = shingles.word_hashes(pa.array(texts))
    monkeypatch.setattr(shingles, "_PIECE", 16)
    pieces = shingles.word_hashes(pa.array(texts))
    assert [w.tolist() for w in whole] == [w.tolist() for w in pieces]
    assert [len(w) for w in whole] == [len((t or "").split()) for t in texts]
