"""Corpus operators against brute-force versions. All texts, addresses and numbers are made up for the tests."""

import os
import random
import re
import time

import numpy as np
import pytest

from barspark.llm import (embeddings, html_text, line_dedup, mixing, near_duplicates, packing, pii, quality, toxicity,
                          url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, n string"


def docs_of(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema).repartition(3)


def prose(rng, n, words=4000):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def test_mixing_meets_targets_and_limits(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, rng.randint(1, 30)), "abc"[i % 3] if i % 7 else None, "x") for i in range(900)]
    rows += [(900, None, "a", "x"), (901, "", "d", "x"), (None, "one two", "b", "x"), (5, "same id", "b", "x")]
    got = mixing.mix_sources(docs_of(spark, rows, DOCS)).toPandas()
    assert len(got) == len(rows)
    total = sum(len(WORD.findall(t or "")) for _, t, _, _ in rows)
    by = got.assign(taken=got["size"] * got["copies"], source=got["source"].fillna("~")).groupby("source").agg(
        size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"), held=("size", "sum"))
    assert (by["size"] == by["held"]).all() and by["target"].sum() == pytest.approx(total)
    assert (by["target"] <= 3 * by["size"] + 1e-6).all()
    assert ((by["taken"] - by["target"]).abs() <= 31).all()
    assert got["copies"].max() <= 3
    again = mixing.mix_sources(docs_of(spark, rows[::-1], DOCS)).toPandas()
    assert sorted(zip(got["size"], got["copies"])) == sorted(zip(again["size"], again["copies"]))
    assert mixing.mix_sources(docs_of(spark, [], DOCS)).count() == 0
    mixed = mixing.mixed_documents(docs_of(spark, rows, DOCS))
    assert mixed.columns == ["doc_id", "text", "source", "n"] and mixed.count() >= got["copies"].sum() - 3


def test_url_rules(spark):
    rules = [("allow", "org", "/"), ("block", "site.org", "/es/"), ("block", "com", "/de/")]
    urls = ["http://SITE.org/es/1?q", "https://a.site.org/en", "https://badsite.org/es/", "http://x.com/de/a", "x", None, "",
            "http://x.com/login/", "http://x.com/loginform", "http://x.gov/login/", "http://x.org", "http://x.com?a/de/"]
    got = {r["page_id"]: r for r in url_filter.filter_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    want = ["block", "allow", "allow", "block", "allow", "allow", "allow", "block", "allow", "allow", "allow", "allow"]
    assert [got[i]["verdict"] for i in range(len(urls))] == want
    assert got[0]["host"] == "site.org" and got[0]["path"] == "/es/1" and got[0]["rule"] == "site.org/es/"
    assert got[4]["host"] == "" and got[10]["path"] == "" and got[10]["rule"] is None


def test_url_patterns(spark):
    want = {"http://gov.spam.net/casino/": "block", "http://agency.gov/login/": "allow", "http://agency.gov": "allow",
            "https://www.agency.gov:8080/casino/": "allow", "http://x.net/?to=agency.gov/&login=1": "block",
            "http://x.net/casinova": "allow", "http://CASINO.x.net": "block", "http://x.net/a.PNG?w=1": "block",
            "http://my-gov.net/cart": "block", "http://x.net/essays/cart-horse": "block", "http://x.net/carthorse": "allow"}
    got = url_filter.filter_urls(spark.createDataFrame(list(enumerate(want)), "page_id long, url string"), []).collect()
    assert {r["url"]: r["verdict"] for r in got} == want
    # Looking rules up by token finds what trying each of them on each address finds.
    rng, parts = random.Random(14), ["gov", "login", "casino", "a", "feed", ".js", "search", "edu"]
    urls = ["http://" + "".join(rng.choice(parts) + rng.choice(["", ".", "/", "-", "?"]) for _ in range(5)) for _ in range(400)]
    rules = [url_filter._pattern_row(i, p) for i, p in enumerate(
        url_filter.read_patterns(url_filter.PATTERN_FILE.read_text()))]
    got = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), []).collect()
    for r in got:
        fits = {rule["verdict"] for rule in rules if re.search(rule["regex"], r["url"])}
        assert r["verdict"] == ("block" if fits == {"block"} else "allow")


def test_quality_metrics(spark):
    rng = random.Random(2)
    good = [(i, prose(rng, 120, 30)) for i in range(60)]
    junk = [(100 + i, " ".join(f"Q{rng.randrange(30)}!!" for _ in range(120))) for i in range(15)]
    odd = [(200, None), (201, ""), (202, "a b c a b c\n\na b c\na b c " * 30), (None, "x | y"), (203, " \t\n")]
    trusted = spark.createDataFrame([(i,) for i in range(0, 60, 2)], "doc_id long")
    rows = good + junk + odd
    got = {r["doc_id"]: r for r in quality.score_quality(docs_of(spark, rows), trusted).where("n_words >= 0").collect()}
    for i, text in rows:
        text = text or ""
        words, runs = WORD.findall(text), {}
        for k in range(len(words) - 2):
            runs.setdefault(tuple(words[k : k + 3]), []).append(k)
        inside = {k + j for at in runs.values() if len(at) > 1 for k in at for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)))
    assert all(got[i]["kept"] for i, _ in good) and not any(got[i]["kept"] for i, _ in junk)


def test_personal_data(spark):
    texts = ["mail a.b@mail.example.com_c@d.example, 10.0.0.255 1.2.3.999", "+1 (555) 555-0100 or 4111 1111 1111 1111",
             "é 4111-1111-1111-1112", None, "", "call (555) 555-0199 today", "7" * 30000, "a" * 30000 + "@", "+1+2+3"]
    got = {r["doc_id"]: r for r in pii.find_personal_data(docs_of(spark, list(enumerate(texts)))).collect()}
    spans = {i: [(pii.KINDS[s["kind"]], texts[i][s["start"]:s["end"]]) for s in r["base"]] for i, r in got.items()}
    assert spans[0] == [("email", "a.b@mail.example.com"), ("email", "_c@d.example"), ("ip", "10.0.0.255")]
    assert spans[1] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")]
    assert not any(spans[i] for i in (2, 3, 4, 5, 6, 7, 8))
    assert [(pii.KINDS[s["kind"]], texts[5][s["start"]:s["end"]]) for s in got[5]["added"]] == [
        ("phone", "(555) 555-0199")]


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for group in range(12):
        base = prose(rng, 90).split()
        for _ in range(rng.choice([1, 2, 15])):
            copy = list(base)
            for _ in range(rng.randint(0, 9)):
                copy[rng.randrange(90)] = f"w{rng.randrange(4000)}"
            rows.append((len(rows) + 1, " ".join(copy)))
    rows += [(1000, None), (1001, ""), (1002, "One"), (1003, "oNE"), (1004, " \n"), (None, rows[0][1])]
    sets = {}
    for i, text in rows[:-1]:
        w = WORD.findall((text or "").lower())
        sets[i] = {tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    got = near_duplicates.near_duplicates(docs_of(spark, rows), length=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == group
    assert {r["doc_id"]: r["n_shingles"] for r in got if r["doc_id"] is not None} == {i: len(s) for i, s in sets.items()}


def test_lines_that_recur_are_dropped_but_copies_keep_theirs(spark):
    rng = random.Random(4)
    notice = "All rights reserved by the made up press, printed in 2024 at home"
    own = {i: [prose(rng, 20) for _ in range(3)] for i in range(12)}
    rows = [(i, "\n".join([own[i][0], notice.replace("2024", str(2000 + i)), *own[i][1:]])) for i in own]
    rows += [(100 + i, "\n".join(prose(random.Random(9), 20) for _ in range(3))) for i in range(9)]
    rows += [(200, None), (201, ""), (None, notice)]
    table = docs_of(spark, [(i, t, "k", "v") for i, t in rows], "doc_id long, text string, templates string, of_doc string")
    got = {r["doc_id"]: r for r in line_dedup.drop_recurring_lines(table, count_as="lost").collect()}
    assert all(got[i]["text"] == "\n".join(own[i]) and got[i]["lost"] == 1 for i in own)
    assert all(got[i]["text"] == t for i, t in rows if i is not None and i >= 100)
    assert got[None]["text"] == "" and got[0]["templates"] == "k"


def test_lines_are_dropped_by_place_without_parsing_texts_again(spark):
    rng = random.Random(21)
    notice = "Printed by the made up press at home"
    own = [["", prose(rng, 20), " ", prose(rng, 9), ""] for _ in range(6)]
    rows = [(i // 2 if i < 4 else None, "\n".join([*lines[:i % 5], notice, *lines[i % 5:], notice]))
            for i, lines in enumerate(own)]
    result = line_dedup.drop_recurring_lines(docs_of(spark, [*rows, rows[0], (0, None), (9, notice)]), count_as="lost")
    got = [(r["doc_id"], r["text"], r["lost"]) for r in result.collect()]
    want = [(i, "\n".join(lines), 2) for (i, _), lines in zip(rows, own)]
    assert sorted(got, key=str) == sorted([*want, want[0], (0, None, 0), (9, "", 1)], key=str)
    assert "MapInArrow" not in result._jdf.queryExecution().toString()


def test_lines_that_only_open_alike_stay(spark):
    rng = random.Random(17)

    def letters(n):  # tokens with digits would count as variable
        return prose(rng, n).translate(str.maketrans("0123456789", "abcdefghij"))

    own = {i: f"In this article we are going to look at {letters(8)}\n{letters(60)}" for i in range(30)}
    notice = "You are reading a page of the made up press by {} Smith and all of its rights are reserved by them"
    rows = [(i, f"{text}\n{notice.format(letters(1))}") for i, text in own.items()]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(docs_of(spark, rows)).collect()}
    assert got == own


def test_passages_shared_by_unlike_documents_are_dropped(spark):
    rng = random.Random(10)
    passages = [prose(rng, 150) for _ in range(8)]
    own = {i: prose(rng, 50) for i in range(80)}
    rows = [(i, f"{passages[i % 8]}\n{text}") for i, text in own.items()]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(docs_of(spark, rows)).collect()}
    assert got == own


def test_copies_do_not_protect_a_passage_that_others_share(spark):
    rng = random.Random(11)
    passage, article = prose(rng, 60), prose(rng, 300).split()
    own = {i: prose(rng, 50) for i in range(5)}
    for i in range(5, 45):
        copy = list(article)
        copy[rng.randrange(300)] = f"edit{i}"
        own[i] = " ".join(copy)
    rows = [(i, f"{text}\n{passage}") for i, text in own.items()]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(docs_of(spark, rows)).collect()}
    assert got == own


def test_long_passages_recur_from_two_documents_on(spark):
    rng = random.Random(12)
    passage, short = prose(rng, 60), prose(rng, 20)
    own = {i: f"{prose(rng, 90)}\n{short}" for i in range(2)}
    rows = [(i, f"{passage}\n{text}") for i, text in own.items()]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(docs_of(spark, rows)).collect()}
    assert got == own


def test_heavily_edited_copies_keep_their_lines(spark):
    rng = random.Random(13)
    lines = [prose(rng, 40).split() for _ in range(4)]
    rows = []
    for i in range(30):
        copy = [list(line) for line in lines]
        for _ in range(15):
            copy[rng.randrange(3)][rng.randrange(40)] = f"w{rng.randrange(4000)}"
        rows.append((i, "\n".join(map(" ".join, copy))))
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_recurring_lines(docs_of(spark, rows)).collect()}
    assert got == dict(rows)


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(5)
    texts = [prose(rng, rng.randint(0, 60)) for _ in range(80)] + [
        None, "Été, ÉCOLE. don't <|endoftext|> x y İI ß.,", "same", "same", "a\tb\r\nc"]
    rows = packing.pack_documents(docs_of(spark, [(min(i, 82), t) for i, t in enumerate(texts)]), path, length=64).toPandas()
    assert len(rows) == sum(-(-(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1) // 64) for t in texts)
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = sequence["offset"] + sequence["length"]
        assert list(sequence["offset"]) == [0, *ends[:-1]] and ends.max() <= 64
    assert rows["sequence_id"].nunique() <= rows["length"].sum() / 64 * 1.05 + 1


def test_best_fit_rounds_merge_bins(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ITEMS", 8)
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(6)
    table = docs_of(spark, [(i, "a " * rng.randint(1, 50)) for i in range(200)])
    rows = packing.pack_documents(table, path, length=100).toPandas()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = sequence["offset"] + sequence["length"]
        assert list(sequence["offset"]) == [0, *ends[:-1]] and ends.max() <= 100
    assert len(rows) == 200


def test_toxicity_generalises_and_points_at_sentences(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        sentences = [prose(rng, 8, 300) for _ in range(6)]
        if i % 4 == 0:
            sentences[rng.randrange(6)] += " " + rng.choice(["zorgface", "blemhead", "vilkwit"])
        rows.append((i, ". ".join(sentences), int(i % 4 == 0)))
    table = docs_of(spark, rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.where("doc_id < 200").select("doc_id", "toxic"))
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(table, model).collect()}
    assert sum(got[i]["predicted"] == y for i, _, y in rows[200:]) >= 190
    hit = next(got[i] for i, _, y in rows[200:] if y and got[i]["predicted"])
    part = rows[hit["doc_id"]][1][hit["offending"][0]["start"]:hit["offending"][0]["end"]]
    assert re.search("zorgface|blemhead|vilkwit", part)
    empty = toxicity.score_toxicity(docs_of(spark, [(1, None), (2, "")]), model).collect()
    assert [r["score"] for r in empty] == [0.0, 0.0]


def test_main_text(spark):
    page = ("<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            "<div class='cookie-notice'><p>We use cookies.</p></div><article><h1>A &amp; B</h1><p>First  line<br>goes\non.<p>Second, "
            "with words that make a paragraph of some length.</p></article><div class=comments><p>Nice one, thanks for it.</p></div>"
            "<footer>&copy; us</footer>")
    pages = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<" * 5000), (5, "u", "<div>" * 3000 + "x")]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[1] == "A & B\n\nFirst line goes on.\n\nSecond, with words that make a paragraph of some length."
    assert got[2] == got[3] == "" and len(got) == 5


def test_main_text_after_elements_without_end_tags(spark):
    article = "<article><h1>Title</h1><p>Some words, that make a paragraph of a certain length.</p></article>"
    starts = ["<html><head><title>t</title><meta charset=utf-8><body>", "<head><style>p {}</style>",
              "<body><datalist><option>One<option value=2>Two</datalist>", "<body><button>", "<body><svg><svg>"]
    pages = [(i, "u", start + article) for i, start in enumerate(starts)] + [(9, "u", "<body><script>" + article)]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got.pop(9) == ""
    assert set(got.values()) == {"Title\n\nSome words, that make a paragraph of a certain length."}


def test_main_text_of_ordinary_pages(spark):
    first, second = "Some words, that make a paragraph of a certain length.", "More of them, in a second one."
    body = f"<h1>Title here</h1><p>{first}</p><p>{second}</p>"
    want = f"Title here\n\n{first}\n\n{second}"
    menu = "<ul><li><a href=/>Home</a></ul>"
    pages = {
        f'<body><article class="post comments-open">{body}</article>': want,
        f"<body><nav>{menu}</nav><article><header><h1>Title here</h1><p>By Ann</p></header><p>{first}</p></article>":
            f"Title here\n\nBy Ann\n\n{first}",
        f"<body><article><p data-x=don't>{first}</p><p>{second}</p></article>": f"{first}\n\n{second}",
        "<body><article><p>The sum <math><mi>a</mi><mo>+</mo><mi>b</mi></math> is known, and it is small.</p></article>":
            "The sum a+b is known, and it is small.",
        f'<body><a href="#main">Skip to content</a><header>{menu}</header><main id=main>{body}</main><footer>c</footer>': want,
        f'<body class="has-sidebar tag-cookies"><div class=wrap><div class="content">{body}<div class=comments><p>Nice one, '
        "thanks.</p></div></div></div>": want,
        f"<body><header><h1>My site</h1></header><article>{body}</article>": want,
    }
    got = html_text.extract_text(spark.createDataFrame(
        [(i, "u", page) for i, page in enumerate(pages)], "page_id long, url string, html string")).collect()
    assert [r["text"] for r in sorted(got)] == list(pages.values())


def test_clashing_columns_and_empty_tables(spark):
    names = ["is_trusted", "toxic", "taken_copies", "words", "score", "mark", "size", "row"]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names)
    rng = random.Random(15)
    rows = [(i, prose(rng, 30) if i % 5 else None, "ab"[i % 2], *names) for i in range(20)]
    rows += [rows[1], rows[1], (None, "some words", None, *names), (50, "", "", *[None] * len(names))]
    for table in (docs_of(spark, rows, schema), docs_of(spark, [], schema)):
        labels, n = table.select("doc_id", (table["doc_id"] % 2).cast("int").alias("toxic")), table.count()
        model = toxicity.train(table, labels, steps=2)
        for result in (quality.score_quality(table, labels), toxicity.score_toxicity(table, model),
                       mixing.mix_sources(table), line_dedup.drop_recurring_lines(table),
                       near_duplicates.near_duplicates(table), pii.find_personal_data(table)):
            assert result.count() == n
        for result in (toxicity.without_toxic(table, model), near_duplicates.without_near_duplicates(table),
                       mixing.mixed_documents(table), line_dedup.drop_recurring_lines(table)):
            assert result.columns == table.columns and bool(result.count()) == bool(n)


def test_embedding_links_against_all_pairs(spark):
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(size=(150, 8)), np.repeat(rng.normal(size=(3, 8)), 60, axis=0) + 0.25 * rng.normal(size=(180, 8))])
    x = x.astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    group = np.arange(len(x))
    for _ in range(len(x)):
        group = np.minimum(group, np.where(linked, group, len(x)).min(axis=1))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4), (904, [1.0])]
    got = embeddings.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), block_rows=64).toPandas()
    got = got.sort_values("vec_id").reset_index(drop=True)
    assert got["n_links"].tolist() == [*linked.sum(axis=1), 0, 0, 0, 0, 0]
    assert got["component_id"].tolist() == [*group, 900, 901, 902, 903, 904]


@pytest.mark.parametrize("spread", [0.05, 0.25, 0.4, 0.6])
def test_links_between_groups_of_any_width(spread):
    rng = np.random.default_rng(3)
    x = np.repeat(rng.normal(size=(4, 16)), 200, axis=0) + spread * rng.normal(size=(800, 16))
    x = embeddings._unit(x[rng.permutation(800)])
    one, two = (embeddings._Tree(part, embeddings._levels(part, np.arccos(0.9))) for part in (x[:500], x[500:]))
    linked = x[:500] @ x[500:].T >= 0.9
    links, _ = embeddings._links(one, two, False, 0.9)
    assert links.tolist() == [*linked.sum(axis=1), *linked.sum(axis=0)]
    links, label = embeddings._links(one, one, True, 0.9)
    linked = x[:500] @ x[:500].T >= 0.9
    assert links.tolist() == (linked.sum(axis=1) - 1).tolist()
    assert (label[np.nonzero(linked)[0]] == label[np.nonzero(linked)[1]]).all()


def test_unlike_vectors_are_ruled_out_about_as_fast_as_they_are_multiplied():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 64))
    x = embeddings._unit(np.concatenate([x, x[:1] + 0.9 * rng.normal(size=(60, 64))]))
    tree = embeddings._Tree(x, embeddings._levels(x, np.arccos(0.9)))

    def seconds(work):
        taken = []
        for _ in range(3):
            start = time.perf_counter()
            work()
            taken.append(time.perf_counter() - start)
        return min(taken)

    assert seconds(lambda: embeddings._links(tree, tree, False, 0.9)) < 10 * seconds(lambda: (x @ x.T >= 0.9).sum(axis=1))
