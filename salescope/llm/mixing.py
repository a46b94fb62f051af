"""Mix sources to target weights, in whole documents, by Spark SQL functions alone.

Each source gets a target number of words. Its documents are dealt into blocks; the mix
takes all of a source's blocks as often as the target allows and then, in a random order,
as many more as fit, the last of them in part. Where long documents do not fit what is left
of a target, others fill it, again if need be. That fixes how many blocks each source gives.

A splitting tree then deals the blocks to output shards. A node holds the number of blocks
of each source; half of them, drawn without replacement, go left and the rest right. These
numbers follow the multivariate hypergeometric distribution, so every shard is a fair sample
of the mix, and together they give each source's exact number. Each shard takes the next
blocks of a source's random order, so none is drawn twice, and shuffles its documents.

All randomness is hashing with a seed: a run again gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.common import WORD, stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
#: Words of one output shard, about.
SHARD_WORDS = 4_000_000
#: Documents of a block: the square root of a source's number, within these bounds.
BLOCK_DOCUMENTS = (64, 4096)
#: A source that lacks no more than this share of its target is full.
FULL = 0.001


def _hash(seed: int, *columns: str | Column) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in columns])


def _source_key(source_col: str) -> Column:
    """Text that equals for equal sources; a null source has one of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add `target` to one row per source (key, documents, source_size).

    Sources in code point order, the null source last, take the weights in turn and share
    the words of all. No target exceeds `max_repeats` times its source; what that cuts off
    is shared by the others. In order of the level at which they reach their limit, the
    first source that stays below it fixes the level for all that follow.
    """
    order, every = Window.orderBy((F.col("key") == "").asc(), "key"), Window.partitionBy()
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn])
    limit = F.col("source_size") * max_repeats
    by_limit = Window.orderBy(limit / F.col("weight"), "key")
    before = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    following = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumns({
        "level": (F.sum("source_size").over(every) - before) / following, "place": F.row_number().over(by_limit)})
    open_levels = F.when(F.col("level") <= limit / F.col("weight"), F.struct("place", "level"))
    level = F.min(open_levels).over(every)["level"]
    return levels.withColumn("shared", level).withColumn(
        "target", F.least(limit.cast("double"), F.col("shared") * F.col("weight"))).drop(
        "level", "place", "shared", "weight")


def _draw_half(seed: int) -> Column:
    """How many blocks of each source the left child of a node gets.

    Sources are drawn one after another, each from the hypergeometric distribution that the
    earlier ones leave. Its probabilities follow from each other by a simple ratio, so they
    are summed from 12 standard deviations below the mean, beyond which nothing is left in
    double precision, until a uniform number is reached.
    """
    spread = ("(12 * sqrt(a.take * a.kind * (a.rest - a.kind) * (a.rest - a.take)"
              " / greatest(a.rest * a.rest * (a.rest - 1), 1D)) + 1)")
    ratio = "((d.kind - k) * (d.take - k) / ((k + 1D) * (d.rest - d.kind - d.take + k + 1)))"
    draw = f"""
      transform(transform(array(named_struct(
          'rest', s.rest, 'take', s.take, 'kind', cast(quotas[i] as double))), a ->
        named_struct('rest', a.rest, 'take', a.take, 'kind', a.kind,
          'low', cast(greatest(0, a.take - a.rest + a.kind, floor(a.take * a.kind / greatest(a.rest, 1D)
                      - {spread})) as bigint),
          'high', cast(least(a.take, a.kind, ceil(a.take * a.kind / greatest(a.rest, 1D)
                      + {spread})) as bigint))), d ->
        aggregate(sequence(d.low, d.high),
          named_struct('w', 1D, 'sum', 0D, 'pick', d.low,
            'goal', (pmod(xxhash64({seed}L, node, i), 1000003) + 0.5D) / 1000003 *
              aggregate(sequence(d.low, d.high), named_struct('w', 1D, 'sum', 0D),
                (t, k) -> named_struct('w', t.w * {ratio}, 'sum', t.sum + t.w), t -> t.sum)),
          (t, k) -> named_struct('w', t.w * {ratio}, 'sum', t.sum + t.w,
            'pick', if(t.sum < t.goal, k, t.pick), 'goal', t.goal), t -> t.pick))[0]"""
    return F.expr(f"""
      aggregate(sequence(0, size(quotas) - 1),
        named_struct('rest', cast(aggregate(quotas, 0L, (x, y) -> x + y) as double),
                     'take', cast(aggregate(quotas, 0L, (x, y) -> x + y) div 2 as double),
                     'left', cast(array() as array<bigint>)),
        (s, i) -> transform(array({draw}), x -> named_struct(
            'rest', s.rest - quotas[i], 'take', s.take - x, 'left', concat(s.left, array(x))))[0],
        s -> s.left)""")


def deal_to_shards(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split each source's number of blocks (key, blocks) over 2**levels shards.

    Returns (key, shard, n) with n > 0; a source's n add up to its blocks.
    """
    nodes = quotas.select(F.array_sort(F.collect_list(F.struct("key", "blocks"))).alias("all")).select(
        F.lit(1).cast("long").alias("node"), F.col("all.key").alias("keys"), F.col("all.blocks").alias("quotas"))
    nodes = nodes.where(F.size("quotas") > 0)
    for _ in range(levels):
        right = F.zip_with("quotas", "left", lambda a, b: a - b)
        children = F.array(F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("quotas")),
                           F.struct((F.col("node") * 2 + 1).alias("node"), right.alias("quotas")))
        nodes = stored(nodes.withColumn("left", _draw_half(seed)).select("keys", F.explode(children).alias("c"))
                       .select("c.node", "keys", "c.quotas"), "mix-shards")
    dealt = nodes.select((F.col("node") - (1 << levels)).alias("shard"),
                         F.explode(F.arrays_zip("keys", "quotas")).alias("q"))
    return dealt.select(F.col("q.keys").alias("key"), "shard", F.col("q.quotas").alias("n")).where("n > 0")


def _blocks(documents: Column) -> Column:
    """Number of blocks of a source with so many documents."""
    smallest, largest = BLOCK_DOCUMENTS
    each = F.least(F.greatest(F.ceil(F.sqrt(documents)), F.lit(smallest)), F.lit(largest))
    return F.ceil(documents / each)


def _fitting(units: DataFrame, seed: int) -> DataFrame:
    """Documents (key, unit) that fill the part of a block that the mix still takes.

    `units` has key, block, unit, words, room. In random order each document is taken that
    fits what is left, so that less is left than the smallest one left out has.
    """
    ordered = F.array_sort(F.collect_list(F.struct(_hash(seed, "unit").alias("place"), "unit", "words")))
    filled = F.aggregate(
        "all", F.struct(F.col("room").alias("room"), F.array().cast("array<long>").alias("taken")),
        lambda s, d: F.when(d["words"] > s["room"], s).otherwise(F.struct(
            (s["room"] - d["words"]).alias("room"), F.concat(s["taken"], F.array(d["unit"])).alias("taken"))),
        lambda s: s["taken"])
    return (units.groupBy("key", "block", "room").agg(ordered.alias("all"))
            .select("key", F.explode(filled).alias("unit")))


def _fill(copies: DataFrame, max_repeats: int, seed: int) -> Iterator[DataFrame]:
    """Further documents (key, block, unit, round) for sources that lack more than FULL allows.

    `copies` has key, target, block, unit, words and how often a document is taken so far. Each
    pass takes documents that fit what a source lacks, those taken least often first, block by
    block in random order. It ends when every source is full or has nothing left that fits.
    """
    first = -1
    while True:
        lacking = copies.groupBy("key", "target").agg(
            (F.col("target") - F.sum(F.col("words") * F.col("copies"))).alias("lack")).where(F.col("lack") > FULL * F.col("target"))
        spare = copies.join(lacking.drop("target"), "key").where(
            (F.col("copies") < max_repeats) & (F.col("words") > 0) & (F.col("words") <= F.col("lack")))
        blocks = spare.groupBy("key", "lack", "copies", "block").agg(F.sum("words").alias("sum"))
        random = Window.partitionBy("key").orderBy("copies", _hash(seed, F.lit(first), "block"), "block")
        before = F.sum("sum").over(random.rowsBetween(Window.unboundedPreceding, 0)) - F.col("sum")
        open_blocks = blocks.withColumn("room", F.col("lack") - before).where("room > 0").select("key", "copies", "block", "room")
        taken = _fitting(spare.join(open_blocks, ["key", "copies", "block"]), seed)
        more = stored(copies.join(taken, ["key", "unit"]).select(
            "key", "block", "unit", (first - F.col("copies")).cast("int").alias("round")), "mix-fill")
        if more.isEmpty():
            return
        yield more
        first -= max_repeats + 1
        again = more.select("key", "unit", F.lit(1).alias("again"))
        copies = stored(copies.join(again, ["key", "unit"], "left").withColumn(
            "copies", F.col("copies") + F.coalesce("again", F.lit(0))).drop("again"), "mix-copies-so-far")


def mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
            weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
            shard_words: int = SHARD_WORDS, seed: int = 7) -> DataFrame:
    """One row per row of `docs`: id_col, key, size, source_size, target, shards.

    `shards` lists the output shard of each copy that the mix takes of the document: none,
    one or up to `max_repeats`. Sizes count words; a null text has none. Rows that repeat an
    id within a source are taken together. No rows give no rows.
    """
    rows = stored(docs.select(
        F.col(id_col).alias("id"), _source_key(source_col).alias("key"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        _hash(seed, F.col(id_col)).alias("unit")), "mix-sizes")
    # First by source and unit, so that a source with most of the rows is summed in many tasks.
    units = stored(rows.groupBy("key", "unit").agg(F.sum("size").alias("words")), "mix-units")
    sources = units.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.sum("words").alias("source_size"))
    sources = stored(source_targets(sources, weights, max_repeats).withColumns({
        "rounds": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0),
        "n_blocks": _blocks(F.col("documents"))}), "mix-sources")
    units = units.join(sources.select("key", "n_blocks"), "key").withColumn(
        "block", F.pmod(_hash(seed, "unit", F.lit("block")), "n_blocks"))

    random = Window.partitionBy("key").orderBy(_hash(seed, "block", F.lit("order")), "block")
    blocks = units.groupBy("key", "block").agg(F.sum("words").alias("words"))
    before = F.sum("words").over(random.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")
    room = F.col("target") - F.col("rounds") * F.col("source_size") - F.col("before")
    blocks = stored(blocks.withColumn("before", before).join(sources, "key").withColumn("room", room)
                    .select("key", "block", "words", "rounds", "room"), "mix-blocks")

    whole = F.when(F.col("rounds") > 0, F.sequence(F.lit(1), F.col("rounds").cast("int"))).otherwise(
        F.array().cast("array<int>"))
    last = F.when((F.col("room") > 0) & (F.col("words") > 0), F.array(F.lit(0))).otherwise(F.array().cast("array<int>"))
    drawn = blocks.select("key", "block", "room", "words", F.explode(F.concat(whole, last)).alias("round"))
    drawn = stored(drawn.withColumn("partial", (F.col("round") == 0) & (F.col("words") > F.col("room"))), "mix-rounds")

    # What the last round takes of the block that the target cuts, then what fills the rest.
    candidates = units.join(drawn.where("partial").select("key", "block", "room"), ["key", "block"])
    fitting = stored(_fitting(candidates, seed).withColumn("round", F.lit(0)), "mix-cut")
    last = units.join(drawn.where("round = 0").select("key", "block", "partial"), ["key", "block"]).join(
        fitting, ["key", "unit"], "left").where("not partial or round = 0").select("key", "unit", F.lit(1).alias("last"))
    copies = stored(units.join(last, ["key", "unit"], "left").join(sources.select("key", "target", "rounds"), "key").select(
        "key", "target", "block", "unit", "words", (F.col("rounds") + F.coalesce("last", F.lit(0))).cast("int").alias("copies")),
        "mix-copies-so-far")
    drawn = drawn.select("key", "block", "round", "partial")
    for more in _fill(copies, max_repeats, seed):
        drawn = drawn.unionByName(more.select("key", "block", "round").distinct().withColumn("partial", F.lit(True)))
        fitting = fitting.unionByName(more.select("key", "unit", "round"))
    place = Window.partitionBy("key").orderBy(_hash(seed, "round", "block"), "round", "block")
    drawn = stored(drawn.withColumn("draw", F.row_number().over(place).cast("long")), "mix-draws")

    words = sources.agg(F.sum("target")).first()[0] or 0
    levels = max(0, int(-(-words // shard_words)) - 1).bit_length()
    quotas = drawn.groupBy("key").agg(F.count(F.lit(1)).alias("blocks"))
    up_to = F.sum("n").over(Window.partitionBy("key").orderBy("shard"))
    slots = deal_to_shards(quotas, levels, seed).withColumn("up_to", up_to).select(
        "key", "shard", F.explode(F.sequence(F.col("up_to") - F.col("n") + 1, F.col("up_to"))).alias("draw"))
    placed = drawn.join(slots, ["key", "draw"])

    fitting = fitting.withColumn("fits", F.lit(True))
    copies = (units.join(placed.select("key", "block", "round", "partial", "shard"), ["key", "block"])
              .join(fitting, ["key", "unit", "round"], "left").where("not partial or fits")
              .groupBy("key", "unit").agg(F.sort_array(F.collect_list("shard")).alias("shards")))
    return (rows.join(sources.select("key", "source_size", "target"), "key")
            .join(copies, ["key", "unit"], "left")
            .select(F.col("id").alias(id_col), "key", "size", "source_size", "target",
                    F.coalesce("shards", F.array().cast("array<long>")).alias("shards")))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", seed: int = 7, **settings) -> DataFrame:
    """The mix itself: rows of `docs`, each as often as the mix takes it, by shard and shuffled."""
    plan = mixture(docs, id_col, text_col, source_col, seed=seed, **settings).select(
        F.col(id_col).alias("__id"), F.col("key").alias("__key"), "shards").distinct()
    copies = stored(plan.select("__id", "__key", F.posexplode("shards").alias("__copy", "__shard")), "mix-copies")
    same = docs[id_col].eqNullSafe(copies["__id"]) & (_source_key(source_col) == copies["__key"])
    return (docs.join(copies, same).repartition("__shard")
            .sortWithinPartitions("__shard", _hash(seed, "__id", "__copy")).select(*[docs[c] for c in docs.columns]))
