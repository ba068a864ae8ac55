"""Mix sources to target weights, in blocks of words.

The documents of a source, one after another, are a stream of words cut into
blocks of equal length. Each output shard draws how many blocks it takes of
every source; the n-th block drawn of a source is found by a pseudorandom
permutation of the block numbers, one for each pass through the source. So
every block is taken equally often, up to one time more or less, and any
number of tasks can fill the shards without seeing one another's draws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrlens.session import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 128
SHARD_BLOCKS = 4096
#: Documents whose places in their source are worked out together, and slots drawn together.
_TOGETHER = 2000
#: Primes; no block count below 4e18 is a multiple of two of them.
_PRIMES = (2147483647, 2147483629, 2147483587)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Per source of ``sizes`` (``source``, ``size``): its number ``k``, ``n_docs``, ``source_size`` and ``target``.

    Sources in the order of their names' code points, null last, get the
    weights in turn and share the size of all of them by weight. No target
    exceeds ``most_repeats`` times its source; what is left over goes to the
    others by weight, until none is above.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    sources = sources.withColumn("k", F.row_number().over(by_name)).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    # Sources fill up in the order of limit / weight; "level" is the share per weight once all before a source are full.
    limit = F.col("source_size") * F.lit(float(most_repeats))
    fill = Window.orderBy(limit / F.col("weight"), "k")
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.sum(limit).over(fill) + limit
    sources = sources.withColumn("level", left / (F.sum("weight").over(everything) - F.sum("weight").over(fill) + F.col("weight")))
    level = F.max(F.when(limit > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    return sources.select("source", "k", "n_docs", "source_size", F.least(limit, F.coalesce(level * F.col("weight"), limit)).alias("target"))


def _permuted(i: Column, n: Column, *key: Column) -> Column:
    """Place of i in a permutation of 0 to n - 1 that ``key`` picks: a multiple of i plus an offset, modulo n."""
    coprime = F.filter(F.array(*map(F.lit, _PRIMES)), lambda p: n % p != 0)
    factor = F.element_at(coprime, (F.pmod(F.xxhash64(*key), F.size(coprime)) + 1).cast("int"))
    wide = i.cast("decimal(20,0)") * (factor % n).cast("decimal(18,0)") + F.pmod(F.xxhash64(*key, F.lit(1)), n)
    return (wide % n).cast("long")


def plan_mixture(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS, block_words: int = BLOCK_WORDS, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Where each document's words go: all documents with their sources' targets, and the pieces of the mixture.

    The first table has a row per row of ``docs`` (``doc_id``, ``source``,
    ``text``): ``row`` (a key of its own), ``doc_id``, ``digest`` (of the text),
    ``size`` in words, ``source_size`` and ``target``. The second one has the
    pieces: ``shard``, ``slot``, ``row``, ``first_word`` and ``n_words``.

    Null and empty texts have no words and are in no piece; null is a source
    like any other. Rows that repeat an id are documents of their own. The
    same rows give the same mixture, in whatever order they come.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("digest"), size.alias("size")), "sizes")
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.least(blocks * most_repeats, F.round(F.col("target") * blocks / F.col("source_size")).cast("long"))
    sources = stored(
        source_targets(sizes, weights, most_repeats).withColumn("n_blocks", blocks).withColumn("n_slots", F.when(F.col("source_size") > 0, slots).otherwise(0)), "sources"
    )

    # A document's place in its source: sums within groups of documents, after those of the groups before.
    group = F.pmod(F.xxhash64("doc_id", "digest"), F.ceil(F.col("n_docs") / _TOGETHER))
    placed = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).drop("source").withColumn("g", group)
    within = Window.partitionBy("k", "g").orderBy("doc_id", "digest")
    up_to = within.rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("k").orderBy("g").rowsBetween(Window.unboundedPreceding, -1)
    groups = placed.groupBy("k", "g").agg(F.sum("size").alias("sum")).select("k", "g", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("group_start"))
    placed = stored(
        placed.withColumn("n", F.row_number().over(within))
        .withColumn("start", F.coalesce(F.sum("size").over(up_to), F.lit(0)))
        .join(groups, ["k", "g"])
        .select(F.struct("k", "g", "n").alias("row"), "doc_id", "digest", "size", "source_size", "target", (F.col("start") + F.col("group_start")).alias("start")),
        "places",
    )

    # Each of a source's slots falls on a random shard: a multinomial draw of its counts.
    total = F.sum("n_slots").over(Window.partitionBy(F.lit(0)))
    chunks = (
        sources.withColumn("shards", F.ceil(total / SHARD_BLOCKS))
        .where("n_slots > 0")
        .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), (F.col("n_slots") - 1).cast("long"), F.lit(_TOGETHER).cast("long"))))
        .repartition("k", "chunk")
    )
    drawn = chunks.withColumn("i", F.explode(F.sequence("chunk", F.least(F.col("chunk") + _TOGETHER, F.col("n_slots")) - 1)))
    counts = drawn.groupBy("k", "n_blocks", F.pmod(F.xxhash64("i", "k", F.lit(seed)), F.col("shards")).alias("shard")).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("k").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    of_shard = Window.partitionBy("shard").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    numbered = counts.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0))).withColumn("slot", F.coalesce(F.sum("n").over(of_shard), F.lit(0)))
    taken = numbered.select("k", "n_blocks", "shard", "first", "slot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("i")).select(
        "k",
        "shard",
        (F.col("slot") + F.col("i")).alias("slot"),
        _permuted((F.col("first") + F.col("i")) % F.col("n_blocks"), F.col("n_blocks"), F.col("k"), F.floor((F.col("first") + F.col("i")) / F.col("n_blocks")), F.lit(seed)).alias("block"),
    )

    end = F.col("start") + F.col("size")
    pieces = placed.where("size > 0").select(
        "row", "start", "size", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"), F.col("row.k").alias("k")
    )
    low = F.greatest("start", F.col("block") * block_words)
    pieces = pieces.select("k", "block", "row", (low - F.col("start")).alias("first_word"), (F.least(end, (F.col("block") + 1) * block_words) - low).alias("n_words"))
    # Few rows stand for many drawn blocks, so their size tells nothing about what a broadcast would send.
    return placed.drop("start"), taken.hint("merge").join(pieces, ["k", "block"]).select("shard", "slot", "row", "first_word", "n_words")


def words_taken(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """``placed`` with ``taken``: how many words the mixture takes of each document, repeats counted."""
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return placed.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: ``shard``, ``slot``, ``first_word``, ``doc_id`` and ``text``, a row per piece of a block.

    A slot's pieces, ordered by document and first word, fill one block. The
    options are those of ``plan_mixture``.
    """
    placed, pieces = plan_mixture(docs, **options)
    wanted = pieces.join(placed.select("row", "doc_id", "digest"), "row")
    wanted = wanted.groupBy("doc_id", "digest").agg(F.collect_list(F.struct("shard", "slot", "first_word", "n_words")).alias("pieces"))
    same_text = Window.partitionBy("doc_id", "digest").orderBy(F.lit(0))
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text").withColumn("copy", F.row_number().over(same_text)).where("copy = 1")
    joined = texts.alias("t").join(wanted.alias("w"), F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("t.digest") == F.col("w.digest")))
    words = joined.select("t.doc_id", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"), "pieces")
    cut = F.transform("pieces", lambda p: F.struct(p["shard"].alias("shard"), p["slot"].alias("slot"), p["first_word"].alias("first_word"), F.array_join(F.slice("words", p["first_word"].cast("int") + 1, p["n_words"].cast("int")), " ").alias("text")))
    return words.select("doc_id", F.explode(cut).alias("p")).select("p.shard", "p.slot", "p.first_word", "doc_id", "p.text")
