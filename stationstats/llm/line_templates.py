"""Drop lines that recur across documents, whatever their variable fields.

Lines go down a tree of fixed depth: by number of words, then by their
leading words, with every word that holds a digit counted as a variable
field. A leaf holds any number of templates: its most widespread line takes all
lines that agree with it in most places, the most widespread of those left takes
its own, and so on until no two lines left are alike. Places where the lines of
a template differ are variable fields too. A template found in several documents is boilerplate: its first
line, by document and position, stays, and all others are dropped. No text
is thus lost from the corpus, even if whole documents recur.

Short lines recur by chance, so the fewer words a line has beside its variable
fields, the more documents must share it; it recurs only word for word. A line
of variable fields alone has nothing else to know it by, so its fields count as
they are. Defined results for odd rows: a null text stays null; blank lines
stay; documents without an id keep all lines; repeated rows lose the same lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationstats.llm.staging import stage

FIELD = "<*>"

#: How many times more documents a short line needs for each word it lacks.
SHORT_LINE_FACTOR = 3

#: Leaves, at most, whose list is sent to every task; 8 bytes each.
MAX_BROADCAST_LEAVES = 1_000_000


def single_spaced(line: Column) -> Column:
    """The line's words with one space between."""
    return F.when(line.rlike(r"[^\S ]|^ |  | $"), F.trim(F.regexp_replace(line, r"\s+", " "))).otherwise(line)


def masked(plain: Column) -> Column:
    """A single-spaced line, its words with a digit as variable fields."""
    return F.when(plain.rlike("[0-9]"), F.regexp_replace(plain, r"[^ 0-9]*+[0-9][^ ]*+", FIELD)).otherwise(plain)


def count_of(text: Column, char: str) -> Column:
    """How often a character occurs in a text."""
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def drop_recurring_lines(
    docs: DataFrame, min_docs: int = 2, min_words: int = 5, leading_words: int = 3, similarity: float = 0.8
) -> DataFrame:
    """``docs`` with recurring lines dropped from ``text``, and ``n_lines, n_dropped``.

    ``min_docs`` documents make a template recurring if it has ``min_words``
    words that are not variable fields; each word less takes
    :data:`SHORT_LINE_FACTOR` times as many.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.withColumn("plain", single_spaced(F.col("line"))).where("plain != ''")
    lines = lines.withColumn("line", masked(F.col("plain"))).withColumn("n_words", count_of(F.col("line"), " ") + 1)
    fields = F.when(F.contains("line", F.lit(FIELD)), F.regexp_count("line", F.lit("<\\*>"))).otherwise(0)
    lines = lines.withColumn("missing", F.greatest(min_words - F.col("n_words") + fields, F.lit(0)).cast("tinyint"))
    long = F.col("missing") == 0
    leaf = F.xxhash64("n_words", F.substring_index("line", " ", leading_words))
    keyed = lines.select(
        "doc_id",
        "line_no",
        F.when(long, F.col("line")).alias("line"),
        F.when(long, leaf).alias("leaf"),
        F.xxhash64(F.when(F.col("missing") < min_words, F.col("line")).otherwise(F.col("plain"))).alias("template"),
        "missing",
    )
    candidates = stage(keyed.where("doc_id is not null"), "line-templates")
    merged = _generalised(candidates.where("leaf is not null"), leading_words, similarity)
    placed = (
        candidates.join(merged, "template", "left")
        .select("doc_id", "line_no", F.coalesce("general", "template").alias("template"), "missing")
    )
    placed = stage(placed, "placed-lines")
    recurring = (
        placed.groupBy("template", "doc_id")
        .agg(F.min("line_no").alias("line_no"), F.min("missing").alias("missing"))
        .groupBy("template")
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.min(F.struct("doc_id", "line_no")).alias("first"),
            F.min("missing").alias("missing"),
        )
        .where(F.col("n_docs") >= min_docs * F.pow(F.lit(SHORT_LINE_FACTOR), F.col("missing")))
        .select("template", "first")
    )
    recurring = stage(recurring, "recurring-templates")
    dropped = (
        placed.join(recurring, "template")
        .where(F.struct("doc_id", "line_no") != F.col("first"))
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.sort_array(F.collect_set("line_no")).alias("_dropped"))
    )
    joined = docs.join(dropped, docs.doc_id == dropped._id, "left")
    joined = joined.withColumn("_lines", F.when(F.col("_dropped").isNotNull(), F.split("text", "\n")))
    kept = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(_without(F.col("_lines"), F.col("_dropped")))
    return joined.select(
        *[kept.alias("text") if name == "text" else docs[name] for name in docs.columns],
        F.coalesce(count_of(F.col("text"), "\n") + 1, F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def _without(lines: Column, dropped: Column) -> Column:
    """The lines without those at the ``dropped`` places, which are in order.

    What lies between two dropped places is kept as a slice, so that the cost
    follows the number of lines.
    """
    edges = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    gaps = F.transform(
        F.sequence(F.lit(1), F.size(edges) - 1),
        lambda i: F.slice(lines, F.get(edges, i - 1) + 2, F.get(edges, i) - F.get(edges, i - 1) - 1),
    )
    return F.array_join(F.flatten(gaps), "\n")


def _generalised(candidates: DataFrame, leading_words: int, similarity: float) -> DataFrame:
    """``template, general``: lines that fall under a more widespread line of their leaf."""
    mixed = candidates.groupBy("leaf").agg(F.min("template").alias("a"), F.max("template").alias("b"))
    mixed = stage(mixed.where("a != b").select("leaf"), "mixed-leaves")
    if mixed.count() <= MAX_BROADCAST_LEAVES:
        mixed = F.broadcast(mixed)
    variants = (
        candidates.join(mixed, "leaf", "left_semi")
        .groupBy("leaf", "template")
        .agg(F.first("line").alias("line"), F.count(F.lit(1)).alias("n"))
    )
    variants = stage(variants, "line-variants")
    keyed = stage(_keyed(variants, leading_words, similarity), "line-keys")
    shared = keyed.groupBy("key").count().where("count > 1")
    left = stage(keyed.join(shared, "key", "left_semi"), "lines-left")
    merged = variants.select("template", F.col("template").alias("general")).where(F.lit(False))
    first = 1
    while not left.isEmpty():
        # Lines compare with the first ones of each key, twice as many each time.
        by_use = Window.partitionBy("key").orderBy(F.desc("n"), F.desc("template"))
        usual = left.withColumn("place", F.row_number().over(by_use)).where(F.col("place") <= first)
        usual = stage(usual.select("key", F.struct("n", "template").alias("usual")), "usual-lines")
        pairs = left.join(usual, "key").where(F.struct("n", "template") < F.col("usual")).select("template", "usual").distinct()
        alike = stage(_alike(pairs, variants, similarity), "lines-alike")
        # A line settles once it is among the first of all its keys and like none before it.
        unseen = left.join(usual.select("key", "usual.template"), ["key", "template"], "left_anti")
        waiting = stage(alike.select("template").union(unseen.select("template")).distinct(), "lines-waiting")
        taken = (
            alike.join(waiting.select(F.col("template").alias("other")), F.col("usual.template") == F.col("other"), "left_anti")
            .groupBy("template")
            .agg(F.max("usual").alias("usual"))
            .select("template", F.col("usual.template").alias("general"))
        )
        taken = stage(taken, "lines-taken")
        merged = merged.unionByName(taken)
        left = stage(left.join(waiting, "template", "left_semi").join(taken, "template", "left_anti"), "lines-left")
        first *= 2
    return merged


def _keyed(variants: DataFrame, leading_words: int, similarity: float) -> DataFrame:
    """``template, n, key``: lines that are alike have at least one key in common.

    The words after the leading ones are cut into one run more than there may
    be differing words, so at least one run is the same in both lines.
    """
    split = variants.withColumn("words", F.split("line", " ")).withColumn("size", F.size("words"))
    runs = (F.floor(F.col("size") * (1 - similarity) + 1e-9) + 1).cast("int")
    rest = F.greatest(F.col("size") - leading_words, F.lit(0))
    edge = lambda i: F.floor(i * rest / runs).cast("int")
    key = lambda i: F.xxhash64("leaf", i, F.slice("words", edge(i) + leading_words + 1, edge(i + 1) - edge(i)))
    return split.select("template", "n", F.explode(F.transform(F.sequence(F.lit(0), runs - 1), key)).alias("key"))


def _alike(pairs: DataFrame, variants: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``template, usual`` whose lines agree in enough places."""
    lines = variants.select("template", "line")
    others = variants.select(F.col("template").alias("other"), F.col("line").alias("usual_line"))
    same = F.zip_with(F.split("line", " "), F.split("usual_line", " "), lambda a, b: (a == b).cast("int"))
    agreeing = F.aggregate(same, F.lit(0), lambda total, x: total + x)
    both = pairs.join(lines, "template").join(others, F.col("usual.template") == F.col("other"))
    return both.where(agreeing >= similarity * F.size(same)).select("template", "usual")
