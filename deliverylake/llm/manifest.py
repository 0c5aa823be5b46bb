"""A Merkle manifest of a corpus, and the check of a received copy against it.

A document's place among its source's documents comes from bitmaps, not from a
sort: the ids of a source are bits, 64 to a word, and only words with a set bit
are kept.  Running bit counts of pages and words turn an id into its rank.
Ranks then key the slots of arrays that reduce several levels of a tree at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from deliverylake.operators.keys import running_sum, with_dense_key
from deliverylake.session import materialize

#: Nodes that become one, and levels that one array of slots reduces.
RUN, STEPS = 3, 6
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: The word of documents without an id, before all others.
NO_ID = -(1 << 60)


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _written(name: str) -> Column:
    value = F.col(name).cast("string")
    return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))


def leaves(documents: DataFrame, as_name: str = "leaf") -> DataFrame:
    """``(source, doc_id, leaf)``: the digest of each document's fields, with their lengths."""
    return documents.select("source", F.col("doc_id").cast("long").alias("doc_id"), _digest(*map(_written, FIELDS)).alias(as_name))


def ranked(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``entries(source, doc_id, ...)``, no id twice in a source, with ``tree`` and ``place``; and per tree its ``size`` and its ``place`` among the trees.

    ``tree`` stands for the source and ``place`` is the id's rank in it, from 0.
    Null sources and null ids come first.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    entries = entries.withColumns({"tree": tree, "word": F.coalesce(F.shiftright("doc_id", 6), F.lit(NO_ID)),
                                   "bit": F.coalesce(F.col("doc_id").bitwiseAND(63), F.lit(0)).cast("int")})
    words = entries.groupBy("tree", "word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("bits"))
    words = words.withColumns({"page": F.shiftright("word", 10), "n": F.bit_count("bits").cast("long")})
    pages = words.groupBy("tree", "page").agg(F.sum("n").alias("n")).withColumn("at", F.struct("tree", "page"))
    pages = running_sum(pages, "at", "n", "through").select("tree", "page", "n", (F.col("through") - F.col("n")).alias("before"))
    trees = pages.groupBy("tree").agg(F.min("before").alias("first"), F.sum("n").alias("size"))
    trees = with_dense_key(trees, ["tree"], "place").withColumn("place", F.col("place") - 1)

    # a page has at most 1024 words
    earlier = F.expr("coalesce(sum(n) over (partition by tree, page order by word rows between unbounded preceding and 1 preceding), 0)")
    directory = (words.withColumn("within", earlier).join(pages.select("tree", "page", "before"), ["tree", "page"]).join(trees.select("tree", "first"), "tree")
                 .select("tree", "word", "bits", (F.col("before") - F.col("first") + F.col("within")).alias("start")))
    lower = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("bit")))))
    found = entries.join(directory, ["tree", "word"]).withColumn("place", F.col("start") + lower)
    return found.drop("word", "bit", "bits", "start"), trees.select("tree", "size", "place")


def _height(size: Column) -> Column:
    """Levels above the leaves of a tree."""
    return F.size(F.filter(F.array(*[F.lit(RUN ** k).cast("long") for k in range(40)]), lambda power: power < size))


def climb(nodes: DataFrame, height: int) -> tuple[DataFrame, DataFrame]:
    """Roots ``(tree, digest)``, and per run of siblings ``(tree, run, families)``: the runs of nodes met on the way up, its own first.

    ``nodes(tree, place, digest, height)`` are the leaves of trees of at most
    ``height`` levels.  Each array holds the slots of RUN ** STEPS neighbours.
    """
    steps = F.least(F.lit(STEPS), "height")

    def level_above(levels: Column) -> Column:
        below = F.element_at(levels, -1)
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / RUN).cast("int"))
        return F.transform(runs, lambda run: _digest(F.array_join(F.slice(below, run * RUN + 1, RUN), "")))

    slots = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda slot: slot["digest"])
    built = materialize(
        nodes.groupBy("tree", "height", F.floor(F.col("place") / RUN ** STEPS).alias("block")).agg(slots.alias("slots"))
        .withColumn("levels", F.aggregate(F.slice(F.array(*map(F.lit, range(STEPS))), 1, steps), F.array("slots"),
                                          lambda levels, _: F.concat(levels, F.array(level_above(levels))))).drop("slots"))
    tops = built.select("tree", F.col("block").alias("place"), F.element_at(F.element_at("levels", -1), 1).alias("digest"), (F.col("height") - steps).alias("height"))
    if height <= STEPS:
        roots, blocks = tops.select("tree", "digest"), built.withColumn("above", F.array().cast("array<array<string>>"))
    else:
        roots, above = climb(tops, height - STEPS)
        above = above.select("tree", F.col("run").alias("_run"), F.col("families").alias("above"))
        blocks = built.withColumn("_run", F.floor(F.col("block") / RUN)).join(above, ["tree", "_run"])
    runs = F.sequence(F.lit(0), F.floor((F.size(F.element_at("levels", 1)) - 1) / RUN).cast("int"))
    own = F.transform(F.slice("levels", 1, steps), lambda level, k: F.slice(level, F.floor(F.col("_at") / F.pow(F.lit(RUN), k)).cast("int") * RUN + 1, RUN))
    paths = blocks.withColumn("_at", F.explode(runs)).select("tree", (F.col("block") * RUN ** (STEPS - 1) + F.col("_at")).alias("run"), F.concat(own, "above").alias("families"))
    return roots, paths


def _around(family: Column, place: Column, node: Column) -> Column:
    """The digests of a run as one text, ``node`` in place of the one at ``place``."""
    at = F.pmod(place, F.lit(RUN)).cast("int")
    return F.concat(F.array_join(F.slice(family, 1, at), ""), node, F.array_join(F.slice(family, at + 2, RUN), ""))


def _up(families: str, place: str, start: Column, step) -> Column:
    """Carry ``start`` up the tree by ``step(value, family, place)``."""
    state = F.struct(start.alias("value"), F.col(place).cast("long").alias("place"))
    return F.aggregate(F.col(families), state, lambda s, family: F.struct(
        step(s["value"], family, s["place"]).alias("value"), F.floor(s["place"] / RUN).alias("place")))["value"]


def check_copy(documents: DataFrame, received: DataFrame) -> DataFrame:
    """The manifest of ``documents``, and whether each document of the ``received`` copy still belongs to it.

    Both have the columns ``doc_id, source, lang, n_chars, text``.  A leaf is the
    digest of a document's fields.  Three neighbours in the order of ids become
    one node, up to the source's ``subroot``; the subroots become ``root`` in
    the same way.  ``proof_sha256`` is the digest of all siblings on the way.
    ``folded_root`` is the root that follows from the received document and
    those siblings, null if it was not received; ``verified`` says whether it is
    the root.

    Null sources and null ids are values of their own and come first.  Rows of a
    source that share an id count as one document, whose leaf is the smallest
    of theirs.  An empty table has an empty manifest.
    """
    both = leaves(documents).withColumn("found", F.lit(None).cast("string")).unionByName(leaves(received, "found").withColumn("leaf", F.lit(None).cast("string")))
    entries = materialize(both.groupBy("source", "doc_id").agg(F.min("leaf").alias("leaf"), F.min("found").alias("found")).where("leaf is not null"))
    entries, trees = ranked(entries)
    entries = materialize(entries)
    tallest, of_trees = trees.agg(F.max(_height(F.col("size"))), F.max(_height(F.col("place") + 1))).first()
    heights = trees.select("tree", _height(F.col("size")).alias("height"))
    subroots, paths = climb(entries.select("tree", "place", F.col("leaf").alias("digest")).join(heights, "tree"), tallest or 0)

    top = trees.join(subroots.withColumnRenamed("digest", "subroot"), "tree").select("tree", F.col("place").alias("source_place"), "subroot")
    root, ways = climb(top.select(F.lit(0).alias("tree"), F.col("source_place").alias("place"), F.col("subroot").alias("digest"), F.lit(of_trees or 0).alias("height")), of_trees or 0)
    ways = ways.select("run", F.col("families").alias("source_families"))
    top = top.withColumn("run", F.floor(F.col("source_place") / RUN)).join(ways, "run").drop("run").crossJoin(F.broadcast(root.select(F.col("digest").alias("root"))))

    def fold(node: Column, family: Column, place: Column) -> Column:
        return _digest(_around(family, place, node))

    def gather(text: Column, family: Column, place: Column) -> Column:
        return F.concat(text, _around(family, place, F.lit("")))

    met = entries.withColumn("run", F.floor(F.col("place") / RUN)).join(paths, ["tree", "run"]).join(top, "tree")
    siblings = _up("source_families", "source_place", _up("families", "place", F.lit(""), gather), gather)
    folded = _up("source_families", "source_place", _up("families", "place", F.col("found"), fold), fold)
    return (met.select("source", "doc_id", "leaf", "subroot", "root", _digest(siblings).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
