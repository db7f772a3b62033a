"""Personal data in texts: fixed patterns, and identifiers that their contexts give away.

Four kinds have a fixed form: e-mail addresses, IP addresses, card numbers and
phone numbers.  All of them seed a bootstrap for identifiers of unknown form.  The
words before a value are its pattern; patterns and values form a graph.  In
each pass a pattern is worth the mean score of its values, and a value the
score of its best pattern, with the seeds held at 1.  Values of unknown form
behind patterns that stay close to 1 are reported as ``id``.  They in turn vouch
for further patterns, as long as the mean score of those is high enough.

Everything runs in DataFrame functions.  Positions are code points, with the
end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecast.llm.tables import saved

# The quantifiers are possessive and start at the beginning of a run, which
# finds the same matches without deep recursion or repeated scans.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
OTHER = "id"
LEAST_DIGITS = 5
#: Identifier-like values: whole words with so many digits.
_VALUE = rf"(?<!\S)(?:[^\s\d]*+\d){{{LEAST_DIGITS}}}\S*+"
#: The last two words of a text, or its only one.
_LAST_WORDS = r"(?<!\S)(?:\S++\s++)?\S++\s*+$"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
PASSES = 3
#: What a pattern needs: so many different seeds or values discovered before, and so high a mean score.
LEAST_SEEDS = 5
LEAST_SCORE = 0.8
#: Characters of a text that are cut at once.
BLOCK = 64
SPAN = "array<struct<start:int,rank:int,kind:string,end:int,value:long>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled, sum to a multiple of 10."""
    size = F.length(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int") * F.when((size - place) % 2 == 1, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), size), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(12, 19), _passes_luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array, the combination of all elements up to it.

    Each pass doubles how far back the elements reach, so a text with many
    matches takes a few more passes rather than one copy of the array per match.
    """

    def further(reached: Column, step: Column) -> Column:
        return F.transform(reached, lambda value, place: F.when(place >= step, combine(F.get(reached, place - step), value)).otherwise(value))

    steps = F.array(*[F.lit(1 << power) for power in range(31)])
    return _bound(values, lambda start: F.aggregate(F.filter(steps, lambda step: step < F.size(start)), start, further))


def _gaps(text: Column, pattern: str, matches: Column) -> Column:
    """The text before each match, from the match before it on."""
    return F.slice(F.split(text, pattern, -1), 1, F.size(matches))


def _located(text: Column, pattern: str, matches: Column) -> Column:
    """Matches with their places: the texts between them tell how far apart they are."""
    lengths = F.zip_with(_gaps(text, pattern, matches), matches, lambda gap, value: F.length(gap) + F.length(value))
    ends = _running(lengths, lambda before, length: before + length)
    found = F.zip_with(ends, matches, lambda end, value: F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")))
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _replaced(text: Column, spans: Column, mark: Callable[[Column, Column], Column]) -> Column:
    """The text with ``mark(span, at)`` in place of each span; ``at`` is where the spans before it end.

    ``spans`` are in order of their starts and may overlap.  Pieces of the text are
    taken from short blocks of it, as reaching into a long string takes time in
    proportion to the place.
    """

    def cut(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        count = F.greatest(F.ceil(end / BLOCK).cast("int") - first, F.lit(0))
        return F.substring(F.array_join(F.slice(blocks, first + 1, count), ""), start - first * BLOCK + 1, F.greatest(end - start, F.lit(0)))

    def build(parts: Column) -> Column:
        def piece(span: Column, place: Column) -> Column:
            at = F.when(place > 0, F.get(parts["ends"], place - 1)).otherwise(0)
            return F.concat(cut(parts["blocks"], at, span["start"]), mark(span, at))

        rest = cut(parts["blocks"], F.element_at(parts["ends"], -1), F.length(text))
        return F.concat(F.array_join(F.transform(parts["spans"], piece), ""), rest)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    ends = _running(F.transform(spans, lambda span: span["end"]), F.greatest)
    return F.when(F.size(spans) > 0, _bound(F.struct(blocks.alias("blocks"), spans.alias("spans"), ends.alias("ends")), build)).otherwise(text)


def text_key(documents: DataFrame) -> Column:
    """A hash that rows share only if both their ids and their texts are equal."""
    return F.xxhash64(documents["doc_id"].cast("long"), documents["text"].cast("string"))


def _spans_of(rank: int, kind: str) -> Column:
    """Valid spans of one kind, from its matches in the column ``<kind>_values``."""
    found = F.filter(_located(F.col("text"), PATTERNS[kind], F.col(f"{kind}_values")), lambda span: _valid(kind, span["value"]))
    return F.transform(
        found, lambda span: F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), span["end"].alias("end"), F.xxhash64(span["value"]).alias("value"))
    )


def _with_spans(rows: DataFrame) -> DataFrame:
    """Add ``base``: the spans of the four fixed kinds in ``text``, by start and kind."""
    rows = rows.withColumns({f"{kind}_values": F.regexp_extract_all("text", F.lit(pattern), F.lit(0)) for kind, pattern in PATTERNS.items()})
    spans = [_spans_of(rank, kind) for rank, kind in enumerate(KINDS)]
    return rows.withColumn("base", F.array_sort(F.concat(*spans)).cast(SPAN)).drop(*[f"{kind}_values" for kind in KINDS])


def _texts(documents: DataFrame) -> DataFrame:
    text = F.coalesce(documents["text"].cast("string"), F.lit("")).alias("text")
    return documents.select(documents["doc_id"].cast("long").alias("doc_id"), text_key(documents).alias("key"), text)


def _discovered(spark: SparkSession, found: DataFrame) -> DataFrame:
    """Spans of identifiers that reliable patterns give away: rows ``(key, more)``."""
    each = found.select("key", F.explode("values").alias("found")).select("key", "found.*")
    each = each.withColumn("pattern", F.trim(F.lower(F.regexp_replace("context", r"[\s\p{Punct}]+", " ")))).drop("context")
    each = saved(spark, each.where(F.col("pattern") != ""), "identifiers")
    # The graph has one edge for each pattern and value, however often they meet.
    edges = saved(spark, each.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "patterns")
    scores = edges.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("score"))
    for _ in range(PASSES):
        patterns = edges.join(scores, "value").groupBy("pattern").agg(F.avg("score").alias("worth"), F.count_if("seed").alias("seeds"))
        patterns = saved(spark, patterns, "patterns")
        scores = edges.join(patterns.where(F.col("seeds") >= LEAST_SEEDS), "pattern", "left").groupBy("value").agg(
            F.when(F.max("seed"), 1.0).otherwise(F.coalesce(F.max("worth"), F.lit(0.0))).alias("score")
        )
    trusted = patterns.where((F.col("seeds") >= LEAST_SEEDS) & (F.col("worth") >= LEAST_SCORE)).select("pattern", "worth")
    # Discovered values vouch for further patterns with their score, until no pattern is added.
    while True:
        scores = edges.join(trusted, "pattern", "left").groupBy("value").agg(F.when(F.max("seed"), 1.0).otherwise(F.coalesce(F.max("worth"), F.lit(0.0))).alias("score"))
        patterns = edges.join(scores, "value").groupBy("pattern").agg(F.avg("score").alias("worth"), F.count_if(F.col("score") > 0).alias("known"))
        further = patterns.where((F.col("known") >= LEAST_SEEDS) & (F.col("worth") >= LEAST_SCORE)).select("pattern", "worth")
        further = saved(spark, further.join(trusted, "pattern", "left_anti"), "patterns")
        if further.isEmpty():
            break
        trusted = trusted.unionAll(further)
    trusted = trusted.select("pattern")
    span = F.struct("start", F.lit(len(KINDS)).alias("rank"), F.lit(OTHER).alias("kind"), "end", "value")
    return each.where("not seed").join(trusted, "pattern").groupBy("key").agg(F.collect_set(span).cast(SPAN).alias("more"))


def _covered() -> Column:
    """The text with zeros in place of its base spans, which makes each span one word of the same length."""
    return _replaced(F.col("text"), F.col("base"), lambda span, at: F.repeat(F.lit("0"), F.greatest(span["end"] - F.greatest(span["start"], at), F.lit(0))))


def _contexts(text: Column, matches: Column) -> Column:
    """For each identifier-like value, the nearest two words before it that are none themselves."""
    words = F.transform(_gaps(text, _VALUE, matches), lambda gap: F.regexp_extract(gap, _LAST_WORDS, 0))
    return _running(words, lambda before, last: F.regexp_extract(F.concat_ws(" ", before, last), _LAST_WORDS, 0))


def _unknown(value: Column, context: Column) -> Column:
    """An identifier-like value as an entry ``(at, rank, start, end, value, context)``, without signs at both ends."""
    left = F.regexp_replace(value["value"], r"^[^\p{L}\d]++", "")
    core = F.regexp_replace(left, r"(?<![^\p{L}\d])[^\p{L}\d]++$", "")
    start = value["end"] - F.length(left)
    fields = {"at": value["start"], "rank": F.lit(-1), "start": start, "end": start + F.length(core), "value": F.xxhash64(core), "context": context}
    return F.struct(*[field.alias(name) for name, field in fields.items()])


def _identifiers() -> Column:
    """Seeds and values of unknown form, ``(start, end, value, seed, context)``.

    In order of their places, each value comes just before the base spans inside
    it.  A covered span holds no white space, so it lies inside one value, and the
    context of that value is its own.  A value with spans is known by them.
    """
    values = F.zip_with(_located(F.col("covered"), _VALUE, F.col("matches")), _contexts(F.col("covered"), F.col("matches")), _unknown)
    none = F.lit(None).cast("string").alias("context")
    spans = F.transform("base", lambda span: F.struct(span["start"].alias("at"), span["rank"].alias("rank"), span["start"].alias("start"), span["end"].alias("end"), span["value"].alias("value"), none))

    def with_contexts(entries: Column) -> Column:
        contexts = _running(F.transform(entries, lambda entry: entry["context"]), lambda before, own: F.coalesce(own, before))
        known = F.transform(entries, lambda entry, place: (entry["rank"] < 0) & (F.coalesce(F.get(entries, place + 1)["rank"], F.lit(-1)) >= 0))
        found = F.zip_with(
            entries, F.arrays_zip(contexts.alias("context"), known.alias("known")),
            lambda entry, more: F.struct(entry["start"].alias("start"), entry["end"].alias("end"), entry["value"].alias("value"), (entry["rank"] >= 0).alias("seed"), more["context"].alias("context"), more["known"].alias("known")),
        )
        return F.filter(found, lambda entry: ~entry["known"])

    found = _bound(F.array_sort(F.concat(values, spans)), with_contexts)
    return F.when(F.size("matches") > 0, found).otherwise(F.array().cast("array<struct<start:int,end:int,value:long,seed:boolean,context:string,known:boolean>>"))


def _scanned(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Base spans and identifiers of every text, without the text."""
    rows = _with_spans(_texts(documents)).withColumn("covered", _covered()).withColumn("matches", F.regexp_extract_all("covered", F.lit(_VALUE), F.lit(0)))
    return saved(spark, rows.select("doc_id", "key", "base", _identifiers().alias("values")), "personal")


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")


def find_personal_data(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Personal data in every whole text.

    Returns ``doc_id``, the number of spans of each fixed kind, ``base_sha256``
    (digest of their list) and ``spans`` (all spans as ``kind:start:end``, by
    start and kind).  NULL and empty texts have none.  Spans of different kinds
    may overlap.
    """
    found = _scanned(spark, documents)
    rows = found.select("doc_id", "key", "base").join(_discovered(spark, found), "key", "left")
    everything = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(SPAN))))
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS]
    return rows.select("doc_id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(everything).alias("spans"))


def mask_personal_data(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, and each span in ``text`` replaced by ``<KIND>``.

    Where spans overlap, one mark stands for all of them.  NULL stays NULL.
    """
    more = _discovered(spark, _scanned(spark, documents))
    rows = documents.select(F.struct(*[documents[f"`{name}`"] for name in documents.columns]).alias("row"), text_key(documents).alias("key"), documents["text"].cast("string").alias("text"))
    rows = _with_spans(rows).join(more, "key", "left")
    spans = F.array_sort(F.concat(F.coalesce("base", F.array().cast(SPAN)), F.coalesce("more", F.array().cast(SPAN))))

    def mask(span: Column, at: Column) -> Column:
        return F.when(span["start"] >= at, F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))).otherwise("")

    text = _replaced(F.col("text"), F.col("spans"), mask)
    rows = rows.withColumn("spans", spans)
    return rows.select(*[text.alias("text") if name == "text" else F.col("row")[name].alias(name) for name in documents.columns])
