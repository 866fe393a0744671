"""Find personal data, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern and check digit. They are the protected entities. A word that shares texts with
an entity can reveal it even when the entity itself is masked, such as the name of an
e-mail address's owner. How much it reveals is estimated from the corpus: the pointwise
mutual information of word and entity, as a share of all the information that
naming the entity would give. Words above one threshold are generalised to a
placeholder, words above a higher one are removed, in every text that holds them.

All of it is column expressions and aggregates. An entity that occurs in a large
share of the documents is counted by partial sums and never gathered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlytics.llm.common import filter_bit, filter_slot, materialise, set_bit

#: The kinds in the order in which spans are listed. Each pattern finds leftmost
#: matches that do not overlap; possessive repeats and the look-behind keep the
#: search linear in long runs of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
BASE_KINDS = tuple(PATTERNS)
TERM_KINDS = ("term", "removed")
#: A character without which a kind cannot occur; texts that lack it are not searched.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
WORD = r"(?<!\p{L})\p{L}{3,}(?!\p{L})"
#: The type of a span in a text.
SPAN = "struct<kind:string,start:int,end:int,value:string>"
#: How many results are appended to one array before the next one is begun.
RUN = 256
#: Characters in a block of text that is cut on its own.
BLOCK = 4096
#: Texts with an entity that must hold a word before its share is estimated.
MIN_TEXTS = 2
GENERALISE_FROM = 0.6
REMOVE_FROM = 0.9


def _no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def _walk(items: Column, out_type: str, after: Callable, make: Callable, keep: Callable) -> Column:
    """Go through an array with a running position and collect what ``make`` gives for the items to ``keep``.

    All three functions take the position before an item and the item. Appending copies an
    array, so results are collected in short runs; the time stays in proportion to the
    number of items.
    """
    nothing = F.array().cast(f"array<{out_type}>")

    def walk(items: Column) -> Column:
        def step(seen: Column, item: Column) -> Column:
            made = F.array_append(seen["out"], make(seen["at"], item))
            return F.struct(
                after(seen["at"], item).alias("at"), F.when(keep(seen["at"], item), made).otherwise(seen["out"]).alias("out")
            )

        def run(done: Column, first: Column) -> Column:
            start = F.struct(F.coalesce(F.try_element_at(done, F.lit(-1))["at"], F.lit(0)).alias("at"), nothing.alias("out"))
            return F.array_append(done, F.aggregate(F.slice(items, first, RUN), start, step))

        firsts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(RUN)), lambda first: first <= F.size(items))
        runs = F.aggregate(firsts, F.array().cast(f"array<struct<at:int,out:array<{out_type}>>>"), run)
        return F.flatten(F.transform(runs, lambda done: done["out"]))

    # The items become a variable of the lambda function; as an expression they would be computed for every run.
    return F.get(F.transform(F.array(items), walk), F.lit(0))


def _matches(text: Column, pattern: Column, kind: str) -> Column:
    """The matches that pass the check of their kind, as an array of (kind, start, end, value); offsets in characters, end exclusive."""
    pieces = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"),
    )
    start = lambda at, piece: at + piece["gap"]
    end = lambda at, piece: at + piece["gap"] + F.coalesce(F.length(piece["value"]), F.lit(0))
    span = lambda at, piece: F.struct(
        F.lit(kind).alias("kind"), start(at, piece).alias("start"), end(at, piece).alias("end"), piece["value"].alias("value")
    )
    passes = lambda at, piece: F.coalesce(_holds(kind, piece["value"]), F.lit(False))
    found = _walk(pieces, SPAN, end, span, passes)
    return F.when(F.regexp_like(text, pattern), found).otherwise(_no_spans())


def _holds(kind: str, value: Column) -> Column:
    """Whether a match of the pattern passes the check of its kind; null if there is no match."""
    if kind in TERM_KINDS:
        return value.isNotNull()
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": value.isNotNull(),
        "ip": F.regexp_like(value, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def entity_spans(text: Column) -> Column:
    """Personal data in a text, by kind and then by start, as (kind, start, end, value)."""

    def of_kind(kind: str) -> Column:
        spans = _matches(text, F.lit(PATTERNS[kind]), kind)
        return F.when(F.contains(text, F.lit(NEEDS[kind])), spans).otherwise(_no_spans()) if kind in NEEDS else spans

    return F.concat(*(of_kind(kind) for kind in BASE_KINDS))


def count_kind(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _words(text: Column) -> Column:
    """The distinct words of a text, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def revealing_terms(found: DataFrame, generalise_from: float = GENERALISE_FROM) -> DataFrame:
    """The words that disclose an entity: ``term`` and ``disclosure`` (0 to 1), the highest over all entities.

    ``found`` has ``doc_id``, ``text`` and ``spans``. A word counts if at least two
    different texts hold it together with the entity, in different documents, so neither
    copies of a text nor repeats within one prove anything.
    """
    holders = materialise(
        found.filter(F.size("spans") > 0).select(
            "doc_id",
            F.xxhash64("text").alias("mark"),
            F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"]))).alias("entities"),
            _words(F.col("text")).alias("words"),
        ),
        "entity-holders",
    )
    held = holders.select("doc_id", "mark", F.explode("entities").alias("entity"))
    entities = (
        held.groupBy("entity")
        .agg(F.count_distinct("mark").alias("n_texts"), F.count_distinct("doc_id").alias("n_docs"))
        .filter((F.col("n_texts") >= MIN_TEXTS) & (F.col("n_docs") >= MIN_TEXTS))
    )
    pairs = held.groupBy("entity", "mark").agg(F.min("doc_id").alias("first_in")).join(entities.select("entity"), "entity")
    together = (
        pairs.join(holders.select("mark", "words").dropDuplicates(["mark"]), "mark")
        .select("entity", "first_in", F.explode("words").alias("term"))
        .groupBy("entity", "term")
        .agg(F.count("*").alias("n_together"), F.min("first_in").alias("low"), F.max("first_in").alias("high"))
        .filter((F.col("n_together") >= MIN_TEXTS) & (F.col("low") < F.col("high")))
    )
    terms = found.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    n_all = F.lit(found.count())
    information = F.log(F.col("n_together") / F.col("n_texts") * n_all / F.col("n_term"))
    whole = F.log(n_all / F.col("n_docs"))
    return (
        together.join(entities, "entity")
        .join(terms, "term")
        .withColumn("disclosure", F.when(whole > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), information / whole))).otherwise(0.0))
        .filter(F.col("disclosure") >= generalise_from)
        .groupBy("term")
        .agg(F.max("disclosure").alias("disclosure"))
    )


def _holding(words: DataFrame, strong: DataFrame) -> DataFrame:
    """The distinct rows of ``words`` whose ``term`` is in ``strong``, with its disclosure.

    A bit filter of fixed size leaves out nearly all other words before the shuffle.
    """
    hashed = F.xxhash64("term")
    bits = strong.groupBy(filter_slot(hashed).alias("slot")).agg(F.bit_or(set_bit(hashed)).alias("bits"))
    likely = words.withColumn("slot", filter_slot(hashed)).join(F.broadcast(bits), "slot").filter(F.getbit("bits", filter_bit(hashed)) == 1)
    return likely.drop("slot", "bits").join(strong, "term").distinct()


def _cut(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text in blocks; only the blocks they lie in are read."""
    first = F.floor(start / BLOCK).cast("int")
    near = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
    return F.substring(F.array_join(near, ""), start - first * BLOCK + 1, end - start)


def _sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; removed words leave nothing."""

    def cut_up(blocks: Column) -> Column:
        def part(at: Column, span: Column) -> Column:
            mask = F.when(span["kind"].isin("removed", "end"), "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
            return F.concat(_cut(blocks, at, span["start"]), mask)

        parts = _walk(by_start, "string", lambda at, span: F.greatest(at, span["end"]), part, lambda at, span: span["start"] >= at)
        return F.array_join(parts, "")

    # A last span without length brings what follows the others.
    last = F.struct(F.length(text).alias("start"), F.length(text).alias("end"), F.lit("end").alias("kind"))
    ordered = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    by_start = F.array_append(F.array_sort(ordered), last)
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.get(F.transform(F.array(blocks), cut_up), F.lit(0))


def sanitise(docs: DataFrame, generalise_from: float = GENERALISE_FROM, remove_from: float = REMOVE_FROM) -> DataFrame:
    """``doc_id``, ``base_spans``, ``spans`` and ``sanitised`` text for every row of ``docs``.

    ``base_spans`` holds the personal data itself; ``spans`` adds the revealing words,
    as kind ``term`` (generalised) or ``removed``, except where they touch a base span.
    A null text counts as empty. Other columns of ``docs`` are ignored.
    """
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("spans", entity_spans(F.col("text")))
    strong = materialise(revealing_terms(found, generalise_from), "revealing-terms")
    terms = (
        _holding(found.select("doc_id", F.explode(_words(F.col("text"))).alias("term")), strong)
        .groupBy(F.col("doc_id").alias("revealed_in"))
        .agg(
            *(
                F.array_join(F.array_sort(F.collect_list(F.when(chosen, F.col("term")))), "|").alias(kind)
                for kind, chosen in (
                    ("term", F.col("disclosure") < remove_from),
                    ("removed", F.col("disclosure") >= remove_from),
                )
            )
        )
    )
    known = found.join(terms, F.col("doc_id").eqNullSafe(F.col("revealed_in")), "left")

    def added(kind: str) -> Column:
        pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col(kind), F.lit(r")(?!\p{L})"))
        apart = F.filter(
            _matches(F.col("text"), pattern, kind),
            lambda t: ~F.exists("base_spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])),
        )
        return F.when(F.length(kind) > 0, apart).otherwise(_no_spans())

    spans = known.withColumnRenamed("spans", "base_spans").select(
        "doc_id", "text", "base_spans", F.concat("base_spans", *(added(k) for k in TERM_KINDS)).alias("spans")
    )
    return spans.select("doc_id", "base_spans", "spans", _sanitised(F.col("text"), F.col("spans")).alias("sanitised"))
