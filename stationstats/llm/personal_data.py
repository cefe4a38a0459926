"""Find personal data: known forms first, then what stands where they stand.

Addresses, numbers of cards and phones and the like are found by their form.
The two words before each of them are a lexical pattern. Patterns that
introduced several different identifiers are counted in the whole corpus, and
looked up before every word that looks like an identifier. This gives a graph of
patterns and the instances they introduce. Patterns too weak to discover
anything stay in it, since they make instances of others likelier. Scores go
back and forth over it: a pattern is as good as the share of its instances
that are identifiers, and an instance is as likely an identifier as its
patterns are good together. Patterns that stay good discover identifiers
whose form nobody listed, such as badge or account numbers. Wherever a discovered
identifier stands, the words before it count as a pattern that introduced one,
and the search starts again with these patterns too, until it discovers
nothing new.

Defined results for odd rows: a null text is empty; documents without an id
have spans of known forms only; repeated rows are searched as often as they
occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationstats.llm.staging import stage

KINDS = ("email", "ip", "card", "phone")

#: Possessive forms and the start conditions keep long runs of word
#: characters from being tried again at each of their characters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Patterns, at most, whose list is sent to every task; 12 bytes each.
MAX_BROADCAST_PATTERNS = 1_000_000

SPAN = "array<struct<start:int,end:int>>"


def spans_of(text: Column, form: str, valid: Column | None = None, trigger: str = "[0-9]") -> Column:
    """Code point ranges of the matches of ``form`` that are ``valid`` (a function of the match)."""
    pieces = F.arrays_zip(F.split(text, form, -1).alias("gap"), F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("hit"))

    def add(found: Column, piece: Column) -> Column:
        start = found["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        more = F.concat(found["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))
        kept = F.when(F.coalesce(valid(piece["hit"]), F.lit(False)), more).otherwise(found["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    none = F.array().cast(SPAN)
    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda found: found["spans"])
    return F.when(text.rlike(trigger), spans).otherwise(none)


def known_forms(text: Column) -> dict[str, Column]:
    """The spans of each kind of :data:`KINDS`."""
    digits = lambda hit: F.regexp_replace(hit, "[^0-9]", "")
    return {
        "email": spans_of(text, EMAIL, lambda hit: hit.isNotNull(), "@"),
        "ip": spans_of(text, IP, lambda hit: hit.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), r"[0-9]\.[0-9]"),
        "card": spans_of(
            text, CARD, lambda hit: F.length(digits(hit)).between(13, 19) & F.call_function("luhn_check", digits(hit)), "[0-9](?:[ -]?[0-9]){12}"
        ),
        "phone": spans_of(text, PHONE, lambda hit: F.length(digits(hit)).between(9, 15), r"\+[0-9]"),
    }


def find_personal_data(
    docs: DataFrame, min_instances: int = 3, min_score: float = 0.7, rounds: int = 3
) -> DataFrame:
    """``doc_id, base, found`` for every row ``doc_id, text``.

    Both are arrays of ``kind, start, end``: the spans of known forms by kind
    and start, and those that patterns discovered beside them. A pattern must
    introduce ``min_instances`` different identifiers of known form, and a
    span is discovered if its pattern scores at least ``min_score``.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    forms = docs.select("doc_id", "text", *[spans.alias(kind) for kind, spans in known_forms(F.col("text")).items()])

    def seed(kind: str) -> Column:
        def context(span: Column) -> Column:
            words = F.split(_spaced(F.substring(F.col("text"), F.greatest(span["start"] - 126, F.lit(1)), F.least(span["start"], F.lit(127)))), " ")
            n = F.size(words)
            whole = (n >= 3) & (F.get(words, n - 1) == "")
            return F.when(whole, _pattern(F.get(words, n - 3), F.get(words, n - 2)))

        return F.transform(
            kind,
            lambda s: F.struct(
                F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), context(s).alias("pattern"),
                F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]).alias("value"),
            ),
        )

    base = stage(forms.select("doc_id", F.concat(*[seed(kind) for kind in KINDS]).alias("seeds")), "known-identifiers")
    seeds = base.select("doc_id", F.inline("seeds"))
    apart = lambda span, spans: ~F.exists(spans, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
    while True:
        found = stage(_discovered(docs, _patterns(seeds, min_instances), seeds, rounds, min_score), "discovered-identifiers")
        unknown = found.join(seeds, "value", "left_anti").join(base, "doc_id").where(apart(F.struct("start", "end"), F.col("seeds")))
        values = unknown.groupBy("value").agg(F.min("kind").alias("kind"))
        values = stage(values, "new-identifiers")
        if values.isEmpty():
            break
        seeds = seeds.unionByName(stage(_places(docs, values), "places-of-new-identifiers"))
    spans = F.struct("kind", "start", "end")
    found = found.groupBy(F.col("doc_id").alias("found_in")).agg(F.sort_array(F.collect_set(spans)).alias("new"))
    joined = base.join(found, base.doc_id == found.found_in, "left")
    known = F.transform("seeds", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    new = F.coalesce("new", F.array().cast("array<struct<kind:int,start:int,end:int>>"))
    new = F.filter(new, lambda span: apart(span, F.col("base")))
    return joined.withColumn("base", known).select(base.doc_id, "base", new.alias("found"))


def _spaced(text: Column) -> Column:
    """The text with a space for every white space character, as long as before."""
    return F.translate(text, "\t\n\r\x0b\x0c", "     ")


def _pattern(first: Column, second: Column) -> Column:
    """The key of the pattern that two words form."""
    return F.xxhash64(F.lower(first), F.lower(second))


def _patterns(seeds: DataFrame, min_instances: int) -> DataFrame:
    """``pattern, kind, sure``: the patterns of ``min_instances`` different identifiers, and how often they introduce one."""
    seeds = seeds.where("pattern is not null")
    patterns = seeds.groupBy("pattern").agg(F.countDistinct("value").alias("n"), F.mode("kind", True).alias("kind"))
    sure = seeds.groupBy("pattern").agg(F.count(F.lit(1)).alias("sure"))
    return stage(patterns.where(F.col("n") >= min_instances).join(sure, "pattern").select("pattern", "kind", "sure"), "patterns")


def _introduced_words(docs: DataFrame) -> DataFrame:
    """``doc_id, words, i, word, pattern``: every word with two words before it."""
    words = docs.where("doc_id is not null").select("doc_id", F.split(_spaced(F.col("text")), " ").alias("words"))
    placed = words.select("doc_id", "words", F.posexplode("words").alias("i", "word"))
    pattern = _pattern(F.get("words", F.col("i") - 2), F.get("words", F.col("i") - 1))
    return placed.withColumn("pattern", pattern).where("i >= 2")


def _like_identifiers(placed: DataFrame) -> DataFrame:
    """The longer words with a digit, with the ``value``, ``start`` and ``end`` of the identifier in them, or nulls.

    An identifier has a digit and five more letters, digits or joining signs.
    """
    value = F.regexp_extract("word", r"[\p{L}\p{N}](?:\S*[\p{L}\p{N}])?", 0)
    alike = value.rlike("[0-9]") & (F.length(value) >= 6)
    start = F.length(F.array_join(F.slice("words", 1, F.col("i")), " ")) + F.regexp_instr("word", F.lit(r"[\p{L}\p{N}]"))
    others = [name for name in placed.columns if name not in ("words", "i", "word")]
    like = placed.where((F.length("word") >= 6) & F.col("word").rlike("[0-9]"))
    like = like.select(*others, F.when(alike, value).alias("value"), F.when(alike, start).cast("int").alias("start"))
    return like.withColumn("end", (F.col("start") + F.length("value")).cast("int"))


def _places(docs: DataFrame, values: DataFrame) -> DataFrame:
    """Every place of ``value, kind`` in the texts, as seeds of further patterns."""
    found = _like_identifiers(_introduced_words(docs)).join(values, "value")
    return found.select("doc_id", "kind", "start", "end", "pattern", "value")


def _discovered(docs: DataFrame, patterns: DataFrame, seeds: DataFrame, rounds: int, min_score: float) -> DataFrame:
    """``doc_id, kind, value, start, end`` of what patterns introduce that score at least ``min_score``."""
    small = lambda table: F.broadcast(table) if table.count() <= MAX_BROADCAST_PATTERNS else table
    placed = _introduced_words(docs)
    # Other words count in a pattern's total, but are no instances.
    total = placed.groupBy("pattern").agg(F.count(F.lit(1)).alias("total"))
    patterns = stage(total.join(small(patterns), "pattern"), "counted-patterns")
    met = _like_identifiers(placed.join(small(patterns.select("pattern", "kind")), "pattern"))
    met = stage(met, "pattern-instances").where("value is not null")
    certain = seeds.join(patterns, "pattern", "left_semi").select("value").distinct()
    edges = met.groupBy("pattern", "value").agg(F.count(F.lit(1)).alias("n")).join(certain, "value", "left_anti")
    scores = patterns.select("pattern", "total", "sure", F.least(F.col("sure") / F.col("total"), F.lit(1.0)).alias("score"))
    for _ in range(rounds):
        doubt = F.sum(F.log(F.greatest(1 - F.col("score"), F.lit(1e-9))))
        instances = edges.join(scores, "pattern").groupBy("value").agg((1 - F.exp(doubt)).alias("likely"))
        gained = edges.join(instances, "value").groupBy("pattern").agg(F.sum(F.col("n") * F.col("likely")).alias("gained"))
        score = F.least((F.col("sure") + F.coalesce("gained", F.lit(0.0))) / F.col("total"), F.lit(1.0))
        scores = scores.join(gained, "pattern", "left").select("pattern", "total", "sure", score.alias("score"))
        scores = stage(scores, "pattern-scores")
    good = scores.where(F.col("score") >= min_score).select("pattern")
    return met.join(good, "pattern", "left_semi").select("doc_id", "kind", "value", "start", "end")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
