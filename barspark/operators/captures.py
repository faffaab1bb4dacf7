"""Recorded feed responses: framing, bar extraction, repair and status.

A capture is one recorded response: its chunks, numbered by ``seq``, each
holding one or more frames ``~m~<length>~m~<payload>``. Payloads are JSON
``{"m": method, "p": [...]}``; bar data sits in a ``data`` frame as
``{"s": [{"i": n, "v": [time, open, high, low, close, volume]}, ...]}``.

Every step is a DataFrame expression (split, regexp, from_json, higher-order
array functions); the only shuffle is by ``capture_id``, and one capture is a
single bounded response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMPLETED = "series_completed"
FRAME_RE = r"~m~(\d+)~m~"
# Stands for a bare NaN while JSON is parsed, which would turn it into a string: a number that no feed sends.
_NAN = "910019700424242191700910019"
PRICE_FIELDS = ["open", "high", "low", "close", "volume"]
PARSED_COLS = ["capture_id", "symbol", "interval", "pos", "n_values", "datetime", *PRICE_FIELDS]
BAR_COLS = ["capture_id", "symbol", "interval", "pos", "datetime", *PRICE_FIELDS]


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _completed(chunk="chunk"):
    return F.col(chunk).contains(COMPLETED)


def with_cut(captures: DataFrame) -> DataFrame:
    """Add ``cut``: the smallest seq of a chunk reporting the series complete."""
    w = Window.partitionBy("capture_id")
    return captures.withColumn("cut", F.min(F.when(_completed(), F.col("seq"))).over(w))


def trim_captures(captures: DataFrame) -> DataFrame:
    """Chunks up to and including the first completion chunk, each seq once.

    Repeated chunks are exact copies, so ``distinct`` removes them with a hash
    aggregate that combines copies map-side; only then are a capture's chunks
    brought together for the window, so a massively repeated chunk never
    reaches one task in bulk.
    """
    c = with_cut(captures.distinct())
    return c.where(F.col("cut").isNull() | (F.col("seq") <= F.col("cut"))).drop("cut")


def frames(chunks: DataFrame, keep=("capture_id", "seq")) -> DataFrame:
    """One row per frame of each chunk.

    A frame is '~m~', a decimal length, '~m~' and a payload running to the next
    frame header or the end of the chunk; text before the first header is
    ignored. ``length_ok`` compares the payload's length in characters with
    the declared one.
    """
    lengths = F.regexp_extract_all(F.col("chunk"), F.lit(FRAME_RE), 1)
    pieces = F.split(F.col("chunk"), r"~m~\d+~m~", -1)
    payloads = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    zipped = F.arrays_zip(lengths.alias("len"), payloads.alias("payload"))
    f = chunks.select(*keep, F.posexplode(zipped).alias("pos", "fr"))
    # Only a payload that is one whole JSON object has a method: Spark's parser
    # would otherwise accept an object followed by trailing text.
    body = F.trim(F.col("payload"))
    readable = F.regexp_replace(F.col("payload"), r"\bNaN\b", _NAN)
    parsed = F.when(body.startswith("{") & body.endswith("}"), F.from_json(readable, "m string, p string"))
    return (
        f.select(*keep, F.col("pos").cast("int").alias("pos"),
                 F.col("fr.len").try_cast("int").alias("declared_length"),
                 F.col("fr.payload").alias("payload"))
        .withColumn("length_ok", F.coalesce(F.length("payload") == F.col("declared_length"), F.lit(False)))
        .withColumn("heartbeat", F.col("payload").startswith("~h~"))
        .withColumn("_j", parsed)
        .withColumn("method", F.replace(F.col("_j.m"), F.lit(_NAN), F.lit("NaN")))
        .withColumn("params", F.when(F.col("_j.p").isNotNull(), F.coalesce(
            _written_params(body), F.replace(F.col("_j.p"), F.lit(_NAN), F.lit("NaN")))))
        .drop("_j")
    )


def _written_params(body):
    # The parameters as the frame writes them, spaces included, if they are all that follows the method.
    last = F.regexp_extract(body, r'(?s)^\{\s*"m"\s*:\s*"[^"\\]*"\s*,\s*"p"\s*:\s*([\[{].*[\]}])\s*\}$', 1)
    keys = F.json_object_keys(F.regexp_replace(body, r"\bNaN\b", "null"))
    return F.when((last != "") & (F.size(keys) == 2), last)


def decode_messages(captures: DataFrame) -> DataFrame:
    """Chunks (each (capture_id, seq) once) split into framed messages."""
    chunks = captures.select("capture_id", "seq", "chunk").distinct()
    return frames(chunks).select("capture_id", "seq", "pos", "declared_length", "length_ok",
                                 "heartbeat", "method", "params", "payload")


def _series_of(params):
    # The "s" array (as element texts) of the first object in params holding one.
    elems = F.from_json(params, "array<string>")
    found = F.filter(F.transform(elems, lambda e: F.get_json_object(e, "$.s")),
                     lambda s: s.startswith("["))
    return F.from_json(F.get(found, 0), "array<string>")


def capture_series(captures: DataFrame) -> DataFrame:
    """Per capture, the bar array of its first data frame (by seq, then pos).

    Only trimmed chunks count, and later series are ignored. Captures with
    no series are absent.
    """
    trimmed = trim_captures(captures)
    fr = frames(trimmed, keep=("capture_id", "symbol", "interval", "seq"))
    fr = fr.where(F.col("method") == "data").withColumn("series", _series_of(F.col("params")))
    fr = fr.where(F.col("series").isNotNull())
    return fr.groupBy("capture_id").agg(
        F.first("symbol").alias("symbol"), F.first("interval").alias("interval"),
        F.min_by("series", F.struct("seq", "pos")).alias("series"))


def _number(v, i):
    return F.get(v, i).try_cast("double")


def parse_series(series: DataFrame, values_key: str = "v") -> DataFrame:
    """One typed row per element of each capture's series; bad values are NULL.

    ``values_key`` names the element's list of [time, open, high, low, close,
    volume] values.
    """
    e = series.select("capture_id", "symbol", "interval", F.posexplode("series").alias("pos", "elem"))
    v = F.from_json(F.col("elem"), f"`{values_key}` array<string>").getField(values_key)
    e = e.withColumn("_v", v)
    t0 = _number(F.col("_v"), 0)
    micros = F.when(~F.isnan(t0), F.round(t0 * F.lit(1_000_000)).try_cast("long"))
    out = e.select(
        "capture_id", "symbol", "interval", F.col("pos").cast("int").alias("pos"),
        F.coalesce(F.size("_v"), F.lit(0)).cast("int").alias("n_values"),
        F.timestamp_add("MICROSECOND", micros, _epoch()).alias("datetime"),
        *[_number(F.col("_v"), i + 1).alias(name) for i, name in enumerate(PRICE_FIELDS)],
    )
    return out


def parse_bars(captures: DataFrame, values_key: str = "v") -> DataFrame:
    """Bar elements of every capture's first series, typed, bad values NULL."""
    return parse_series(capture_series(captures), values_key).select(*PARSED_COLS)


def _well_formed():
    return F.col("datetime").isNotNull() & (F.col("n_values") >= 4)


def fill_missing_bars(parsed: DataFrame) -> DataFrame:
    """Default repair: drop malformed elements, missing volume 0.0, bad prices stay NULL."""
    return (parsed.where(_well_formed())
            .withColumn("volume", F.coalesce(F.col("volume"), F.lit(0.0)))
            .select(*BAR_COLS))


def fill_missing_compat(parsed: DataFrame) -> DataFrame:
    """The compatibility repair: NULL fields become 0.0, and from the first
    NULL field on, every volume of the capture is 0.0 (NaN counts as a number).

    A running ``bool_or`` over the capture's elements by position; one window
    partition is one response.
    """
    ok = parsed.where(_well_formed())
    bad = F.lit(False)
    for c in PRICE_FIELDS:
        bad = bad | F.col(c).isNull()
    w = Window.partitionBy("capture_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    ok = ok.withColumn("_off", F.bool_or(bad).over(w))
    out = ok
    for c in PRICE_FIELDS[:4]:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    out = out.withColumn("volume", F.when(F.col("_off"), F.lit(0.0)).otherwise(F.col("volume")))
    return out.select(*BAR_COLS)


def fill_missing(parsed: DataFrame, compat: bool = False) -> DataFrame:
    """Usable bars from parsed elements: the default rule, or the compatibility rule with ``compat``."""
    return fill_missing_compat(parsed) if compat else fill_missing_bars(parsed)


def capture_status(captures: DataFrame, parsed: DataFrame | None = None,
                   series: DataFrame | None = None) -> DataFrame:
    """One row per capture: usable bar count and the first status that applies.

    no_data (no series), malformed (an element dropped), incomplete (no
    completion chunk), else ok.
    """
    if series is None:
        series = capture_series(captures)
    if parsed is None:
        parsed = parse_series(series)
    base = captures.groupBy("capture_id").agg(
        F.first("symbol").alias("symbol"), F.first("interval").alias("interval"),
        F.bool_or(_completed()).alias("_done"))
    has = series.select("capture_id", F.lit(True).alias("_has"))
    counts = parsed.groupBy("capture_id").agg(
        F.count_if(_well_formed()).alias("_bars"), F.count_if(~_well_formed()).alias("_bad"))
    j = base.join(has, "capture_id", "left").join(counts, "capture_id", "left")
    status = (
        F.when(F.col("_has").isNull(), "no_data")
        .when(F.coalesce(F.col("_bad"), F.lit(0)) > 0, "malformed")
        .when(~F.col("_done"), "incomplete")
        .otherwise("ok")
    )
    return j.select("capture_id", "symbol", "interval",
                    F.coalesce(F.col("_bars"), F.lit(0)).cast("long").alias("bars"), status.alias("status"))


def capture_chunk_anomalies(captures: DataFrame) -> DataFrame:
    """Per capture: repeated chunks, missing chunk numbers, out-of-order
    arrivals, frames with a wrong declared length, chunks after completion."""
    rows = captures.groupBy("capture_id").agg(
        F.count("*").alias("_rows"), F.count_distinct("seq").alias("_distinct"))
    distinct = with_cut(captures.distinct())
    w = Window.partitionBy("capture_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    d = distinct.withColumn("_prev_max", F.max("received_at").over(w))
    per = d.groupBy("capture_id").agg(
        F.max("seq").alias("_max"),
        F.count_if((F.col("seq") >= 0)).alias("_nonneg"),
        F.count_if(F.col("received_at") < F.col("_prev_max")).alias("out_of_order"),
        F.count_if(F.col("cut").isNotNull() & (F.col("seq") > F.col("cut"))).alias("after_completion"),
    )
    bad = frames(distinct).groupBy("capture_id").agg(F.count_if(~F.col("length_ok")).alias("bad_length_frames"))
    j = rows.join(per, "capture_id").join(bad, "capture_id", "left")
    missing = F.greatest(F.col("_max") + 1 - F.col("_nonneg"), F.lit(0))
    return j.select(
        "capture_id",
        (F.col("_rows") - F.col("_distinct")).alias("repeated_chunks"),
        F.when(F.col("_max") >= 0, missing).otherwise(F.lit(0)).cast("long").alias("missing_seqs"),
        F.col("out_of_order").cast("long"),
        F.coalesce(F.col("bad_length_frames"), F.lit(0)).cast("long").alias("bad_length_frames"),
        F.col("after_completion").cast("long"),
    )


def captured_quotes(captures: DataFrame) -> DataFrame:
    """The newest value of every quote field per symbol, folded from partial updates.

    An update is a frame with method ``qsd`` whose second parameter names a symbol
    ``n`` and holds the fields that changed in an object ``v``, of any names and
    types. A field that later updates leave out keeps its value; a JSON null
    replaces it. Values are text: strings bare, all else as JSON. Newest goes by the
    time the chunk was received, then capture_id, seq and place in the chunk.
    """
    chunks = captures.select("capture_id", "seq", "received_at", "chunk").distinct()
    updates = frames(chunks, keep=("capture_id", "seq", "received_at")).where("method = 'qsd'")
    readable = F.regexp_replace("params", r"\bNaN\b", _NAN)
    update = F.get(F.from_json(readable, "array<string>"), F.lit(1))
    updates = updates.withColumn("update", update)
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("update"), "$.n", "variant"))
    fields = (updates.where(kind == "STRING")
              .withColumn("q", F.from_json("update", "n string, v map<string, string>"))
              .select(F.col("q.n").alias("symbol"), F.explode("q.v").alias("field", "value"),
                      F.struct("received_at", "capture_id", "seq", "pos").alias("at")))
    fields = fields.select("at", *[F.replace(c, F.lit(_NAN), F.lit("NaN")).alias(c) for c in ("symbol", "field", "value")])
    return fields.groupBy("symbol", "field").agg(
        F.max_by("value", "at").alias("value"), F.max("at")["received_at"].alias("updated_at"),
        F.count("*").alias("updates"))
