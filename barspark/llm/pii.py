"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Well-formed data is found by strict patterns and always reported. Looser
generators then propose further spans, which may overlap, for what people write
in other forms. Boosted trees judge each proposal by its format and by the
characters around it, and a threshold per kind, set on held-out examples, decides.
The trees learn from example phrases whose digits are filled in anew, and run as
a SQL expression inside the scan, so no text leaves the engine.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.llm import boosting
from barspark.llm.common import computed, literal_table

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and the look-behind keep each scan linear in long runs without changing what matches.
_STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"

# Generators: the kinds they propose, what a text must hold for them to run, and what they look for.
_LOOSE = (
    (("email",), r"(?i)@|[(\[]at[)\]]", r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+\x20?(?:@|\(at\)|\[at\])\x20?[a-z0-9-]{1,63}"
                 r"(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[a-z0-9-]{1,63}){1,8}"),
    (("card", "phone"), r"[0-9]", r"\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,22}"),
    (("ip",), r"(?i):[0-9a-f]{0,4}:", r"(?i)(?<![0-9a-z:])[0-9a-f]{1,4}(?::{1,2}[0-9a-f]{1,4}){3,7}(?![0-9a-z:])"),
)

# Phrases to learn from: what stands in them (or "none"), with 9 for any digit.
_EXAMPLES = [
    *[("phone", p) for p in (
        "call (999) 999-9999 today", "tel. 999-999-9999", "phone: 999.999.9999 ext", "mobile 0999 999 9999 or",
        "fax 099 9999 9999.", "reach me at 999 999 9999 after", "or (999) 999-9999 on", "Tel 09 99 99 99 99,",
        "his number is 999-999-9999 and", "whatsapp 0099 99 999 9999", "at 999-999-9999 any")],
    *[("card", p) for p in (
        "card 9999 9999 9999 9999 exp", "visa 9999-9999-9999-9999,", "paid with 9999.9999.9999.9999 on",
        "credit card no 9999999999999999", "card number: 9999/9999/9999/9999", "mastercard 9999  9999  9999  9999")],
    *[("email", p) for p in (
        "write to jo.doe(at)mail.example", "mail ann99 [at] site.example.com", "contact max (at) home (dot) example",
        "e-mail info [at] shop [dot] example", "ask kim @ work.example please")],
    *[("ip", p) for p in (
        "from 2999:db9:99:9:9:9:9:99 at", "host fe99::999:99ff:fe99:9999 is", "address 2999:9:9:9::99 port")],
    *[("none", p) for p in (
        "order 9999999999 shipped", "isbn 999-9-99-999999-9", "on 2099-99-99 99:99", "from 1999-2099 to 99.99",
        "invoice no. 99999999", "a total of 9999999 people", "$ 9999999.99 in", "id=99999999999999",
        "version 99.99.99.9999", "99/99/2099 and", "key a9999999999999f", "ref 9999-999999 of", "99.9999999, 99.9999999",
        "9 9 9 9 9 9 9 9 9", "in 9999 9999 9999 cases", "sum 999 999 999 999", "part 9999-9999-99", "at 99:99:99:99:99",
        "x = 9999999 / 99", "99999999999999999999 units", "token 99999999999999999999999", "see 99 (9999) 999-99",
        "look @ home. there", "meet @ noon. bring 9", "costs 9 @ 9.99 each", "bar 99999999")],
]
_COPIES = 40

_FEATURES = {
    "kind": "kind",
    "n_digits": "length(regexp_replace(hit, '[^0-9]', ''))",
    "n_chars": "length(hit)",
    "n_groups": "size(split(hit, '[^0-9]+'))",
    "longest_group": "array_max(transform(split(hit, '[^0-9]+'), g -> length(g)))",
    "has_bracket": "int(hit rlike '[(][0-9]+[)]')",
    "n_dots": "length(hit) - length(replace(hit, '.', ''))",
    "leads_zero": "int(hit rlike '^[(]?0')",
    "like_date": r"int(hit rlike '(^|[^0-9])(19|20)[0-9][0-9]([^0-9]|$)')",
    "spelled_out": r"int(lower(hit) rlike '[\\[(](at|dot)[\\])]')",
    "spaced": "int(hit like '% %')",
    "joined_before": "int(before rlike '[A-Za-z0-9=_$#.:-]$')",
    "joined_after": "int(after rlike '^[A-Za-z0-9=_%:/-]')",
    "says_phone": r"int(lower(before) rlike 'tel|phone|call|fax|mobile|whatsapp|number|reach')",
    "says_card": "int(lower(before) rlike 'card|visa|credit|paid')",
    "says_mail": "int(lower(before) rlike 'mail|write|contact|ask')",
    "says_other": r"int(lower(before) rlike 'order|invoice|isbn|version|ref|total|[$]|id|sum|part|key|token')",
}


def _spans(text: Column, pattern: str) -> tuple[Column, Column]:
    """The matches of ``pattern`` and the pieces of text between them."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern)


def _placed(hits: str, gaps: str) -> Column:
    """Matches with their code-point positions, from matches and the pieces between them."""
    return F.expr(f"""aggregate({hits},
        named_struct('at', 0, 'n', 0, 'found', cast(array() as array<struct<start:int,end:int,hit:string>>)),
        (s, h) -> named_struct('at', s.at + length(get({gaps}, s.n)) + length(h), 'n', s.n + 1, 'found',
            array_append(s.found, named_struct('start', s.at + length(get({gaps}, s.n)),
                                               'end', s.at + length(get({gaps}, s.n)) + length(h), 'hit', h))),
        s -> s.found)""")


def _strict_spans(docs: DataFrame, *columns: str) -> DataFrame:
    """Adds ``base``: an array of (kind, start, end) by kind and start."""
    nothing = F.array().cast("array<string>")
    may_hold = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+"))}
    pieces = {}
    for kind, pattern in _STRICT.items():
        for name, value in zip(("hits", "gaps"), _spans(F.col("text"), pattern), strict=True):
            pieces[f"{kind}_{name}"] = F.when(may_hold.get(kind, F.col("digits")), value).otherwise(nothing)
    found = computed(computed(docs, *columns, digits=F.rlike("text", F.lit("[0-9]"))), *columns, **pieces)
    digits = "regexp_replace(x.hit, '[^0-9]', '')"
    luhn = f"""aggregate(sequence(1, length({digits})), 0, (s, i) -> s + if(i % 2 = 1,
        int(substr({digits}, -i, 1)), int(substr('0246813579', int(substr({digits}, -i, 1)) + 1, 1)))) % 10 = 0"""
    valid = {
        "email": "true", "ip": rf"x.hit rlike '^{_BYTE}(\\.{_BYTE}){{3}}$'",
        "card": f"length({digits}) between 16 and 19 and {luhn}", "phone": f"length({digits}) between 8 and 15"}
    placed = computed(found, *columns, **{k: _placed(f"{k}_hits", f"{k}_gaps") for k in KINDS})
    kept = [f"transform(filter({k}, x -> {valid[k]}), x -> named_struct('kind', {i}, 'start', x.start, 'end', x.end))"
            for i, k in enumerate(KINDS)]
    return computed(placed, *columns, base=F.expr(f"concat({', '.join(kept)})"))


def _proposals(docs: DataFrame, *columns: str) -> DataFrame:
    """Adds ``proposed``: loose candidates with their features, without those that touch a strict span."""
    nothing = F.array().cast("array<string>")
    pieces = {}
    for i, (_, needs, pattern) in enumerate(_LOOSE):
        for name, value in zip(("hits", "gaps"), _spans(F.col("text"), pattern), strict=True):
            pieces[f"{name}{i}"] = F.when(F.rlike("text", F.lit(needs)), value).otherwise(nothing)
    found = computed(docs, *columns, **pieces)
    placed = computed(found, *columns, **{f"found{i}": _placed(f"hits{i}", f"gaps{i}") for i in range(len(_LOOSE))})
    proposed = [f"""transform(found{i}, x -> named_struct('kind', {KINDS.index(k)}, 'start', x.start, 'end', x.end,
        'hit', x.hit, 'before', substr(text, greatest(x.start - 15, 1), least(x.start, 16)),
        'after', substr(text, x.end + 1, 2)))""" for i, (kinds, *_) in enumerate(_LOOSE) for k in kinds]
    free = "filter(p, x -> not exists(base, b -> b.start < x.end and x.start < b.end))"
    return computed(computed(placed, *columns, p=F.expr(f"concat({', '.join(proposed)})")), *columns,
                    proposed=F.expr(free))


def train(spark: SparkSession, precision: float = 0.95) -> tuple[boosting.BoostedTrees, list[float]]:
    """Fit the trees to the example phrases; per kind, the lowest log-odds that keep ``precision`` on held-out ones."""
    rows = [{"truth": kind, "phrase": phrase} for kind, phrase in _EXAMPLES]
    filled = F.array_join(F.transform(F.split("phrase", ""), lambda c, i: F.when(
        c == "9", F.pmod(F.xxhash64("phrase", "copy", i), F.lit(10)).cast("string")).otherwise(c)), "")
    texts = (literal_table(spark, rows, "truth string, phrase string")
             .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(_COPIES)))))
    texts = computed(texts, "truth", "copy", text=filled).withColumn(
        "base", F.expr("cast(array() as array<struct<start:int,end:int>>)"))
    seen = _proposals(texts, "truth", "copy", "text", "base").select("truth", "copy", F.inline("proposed"))
    table = seen.select("truth", "copy", *[F.expr(f"double({sql})").alias(n) for n, sql in _FEATURES.items()]).collect()
    x = np.array([r[2:] for r in table])
    y = np.array([r["truth"] == KINDS[int(r["kind"])] for r in table], dtype=float)
    held = np.array([r["copy"] % 4 == 0 for r in table])
    trees = boosting.fit(x[~held], y[~held])
    odds, limits = trees.log_odds(x), []
    for kind in range(len(KINDS)):
        rows = held & (x[:, 0] == kind)
        order = np.argsort(-odds[rows], kind="stable")
        right = np.cumsum(y[rows][order]) / np.arange(1, order.size + 1)
        good = np.flatnonzero(right >= precision)
        # Never below even odds, however clean the examples are.
        limits.append(max(0.0, float(odds[rows][order][good[-1]])) if good.size else float("inf"))
    return trees, limits


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All personal data in the whole text of every row of ``docs`` (doc_id, text).

    Returns doc_id, base (strict finds) and added (accepted proposals), both
    arrays of (kind, start, end) with kind an index into ``KINDS``, positions in
    code points and the end exclusive. Strict finds of different kinds may
    overlap; added spans overlap nothing. A null text counts as empty. Equal rows
    get equal results; an empty table gives no rows.
    """
    trees, limits = train(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = _proposals(_strict_spans(texts, "doc_id", "text"), "doc_id", "text", "base")
    names = list(_FEATURES)
    struct = ", ".join(f"'{n}', double({_on(_FEATURES[n])})" for n in names)
    scored = computed(found, "doc_id", "base", rated=F.expr(
        f"transform(proposed, c -> named_struct('start', c.start, 'end', c.end, 'kind', c.kind, 'f', "
        f"named_struct({struct})))"))
    scored = computed(scored, "doc_id", "base", rated=F.expr(
        f"transform(rated, c -> named_struct('start', c.start, 'end', c.end, 'kind', c.kind, "
        f"'odds', {trees.sql([f'c.f.{n}' for n in names])}))"))
    limit = "case c.kind " + " ".join(
        f"when {i} then {v if v < 1e300 else 1e300!r}D" for i, v in enumerate(limits)) + " end"
    # From left to right, of proposals that overlap the likelier one stays.
    best = """aggregate(array_sort(accepted), cast(array() as array<struct<start:int,end:int,kind:int,odds:double>>),
        (s, c) -> if(size(s) = 0 or element_at(s, -1).end <= c.start, array_append(s, c),
                     if(element_at(s, -1).odds >= c.odds, s, array_append(slice(s, 1, size(s) - 1), c))))"""
    accepted = computed(scored, "doc_id", "base", accepted=F.expr(f"filter(rated, c -> c.odds >= {limit})"))
    return computed(accepted, "doc_id", "base", added=F.expr(
        f"transform({best}, c -> named_struct('kind', c.kind, 'start', c.start, 'end', c.end))"))


def _on(sql: str) -> str:
    """A feature's expression over a proposal named c."""
    return re.sub(r"\b(kind|hit|before|after)\b", r"c.\1", sql)
