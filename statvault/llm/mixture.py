"""Mixes sources to target weights, block by block.

Each source's words stand in one long row, cut into blocks of fixed length. The number of
blocks that an output shard takes from each source is a multinomial draw, given that all
shards together meet the targets. A source's slots go through pseudorandom permutations of its
block numbers, one for each pass over the source, so no block comes a second time before all
have come once. Slots and packed blocks are then joined by number, which gives the mix.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statvault.llm.draws import deal, permuted, running_total
from statvault.llm.tables import text_key, written

WEIGHTS = (5, 2, 1)
SPACE = r"\x20\x09-\x0D"
_WORD = f"(?:[^{SPACE}]++[{SPACE}]*+)"  # with the white space after it
_SLICE = 4096  # slots made from one row at a time
_TASK_SLOTS = 1 << 20
_RUN = 512  # slots of a shard that stay together in one file


def targets(sizes: list[int], share: float = 1.5, most: float = 2.0,
            weights: tuple[int, ...] = WEIGHTS) -> list[float]:
    """Words to take from each source: ``share`` of all words, dealt by repeating ``weights``.

    No source gives more than ``most`` times its size; what it can't give is dealt to the
    others by weight, until none is above.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    found, free, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while free:
        unit = left / sum(weight[i] for i in free)
        full = {i for i in free if unit * weight[i] > most * sizes[i]}
        for i in full or free:
            found[i] = most * sizes[i] if full else unit * weight[i]
        left -= sum(found[i] for i in full)
        free = free - full if full else set()
    return found


def place(docs: DataFrame, share: float, most: float, weights: tuple[int, ...],
          kept: list[str] | None = None) -> tuple[DataFrame, DataFrame, list[tuple]]:
    """Documents with their place in the row of their source, without and with their columns.

    The first table has doc_id, text_key, size, number (of the source), source_size, target and
    start (the words before; null without words). The second has number, source_size, target,
    size, start and row (the columns ``kept`` of ``docs``, or all) for documents with words; they are
    shuffled with it. The list has source, size and target by number.
    """
    spark = docs.sparkSession
    columns = [F.col("doc_id"), text_key(F.col("text")).alias("text_key"),
               F.col("source").cast("string").alias("source"),
               F.coalesce(F.regexp_count("text", F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")
               .alias("size")]
    sized = written(docs.select(*columns), "document-sizes")
    sources = sorted(((r.source, r.size) for r in
                      sized.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                     key=lambda x: (x[0] is None, x[0] or ""))
    target = targets([size for _, size in sources], share, most, weights)
    found = [(source, size, t) for (source, size), t in zip(sources, target, strict=True)]
    plan = F.broadcast(spark.createDataFrame(
        [(i, *x) for i, x in enumerate(found)],
        "number int, _source string, source_size long, target double"))

    def numbered(df: DataFrame) -> DataFrame:
        return df.join(plan, df["source"].eqNullSafe(plan["_source"])).drop("source", "_source")

    order = [F.col("doc_id"), F.col("text_key")]
    short = numbered(sized)
    worded = short.where("size > 0")
    row = F.struct(*[F.col(f"`{c}`") for c in kept or docs.columns])
    full = numbered(docs.select(*columns, row.alias("row"))).where("size > 0")
    laid = running_total(worded, "number", order, F.col("size"), "start")
    return (laid.unionByName(short.where("size = 0").withColumn("start", F.lit(None).cast("long"))),
            running_total(full, "number", order, F.col("size"), "start", narrow=worded), found)


def _block_key(seed: int, turn: Column) -> tuple[Column, ...]:
    """What chooses the order of a source's blocks in pass ``turn`` over them."""
    return F.lit(seed), F.col("number"), turn.cast("long")


def deal_slots(sources: list[tuple], slots: list[int], block: int, shards: int, seed: int) -> list[tuple]:
    """Deal each source's ``slots`` to shards of equal length.

    Returns a range for each shard and source with slots in it: shard, length (of the shard), shift
    (from a source's turns to the shard's slots), source, number, blocks, first and last turn.
    """
    total = sum(slots)
    lengths = [total // shards + (i < total % shards) for i in range(shards)]
    first, ranges = [0] * len(slots), []
    for shard, counts in enumerate(deal(Random(seed), lengths, slots)):
        before = 0
        for i, n in enumerate(counts):
            if n:
                ranges.append((shard, lengths[shard], before - first[i], sources[i][0], i,
                               -(-sources[i][1] // block), first[i], first[i] + n - 1))
            first[i] += n
            before += n
    return ranges


RANGES = ("shard int, length long, shift long, source string, number int, blocks long, a long, b long")


def _slot(turn: Column, seed: int) -> Column:
    """The place in its shard of a source's ``turn``, which lies in a range of :func:`deal_slots`."""
    return permuted(turn + F.col("shift"), F.col("length"), F.lit(seed), F.lit("slot"), F.col("shard"))


def draw_slots(spark: SparkSession, sources: list[tuple], most: float, block: int, shards: int,
               seed: int) -> DataFrame:
    """One row for each block that the mix takes: shard, slot (place in it), source, number, block."""
    blocks = [-(-size // block) for _, size, _ in sources]
    slots = [min(int(most * n), round(n * t / size)) if size else 0
             for n, (_, size, t) in zip(blocks, sources, strict=True)]
    ranges, total = deal_slots(sources, slots, block, shards, seed), sum(slots)
    # A long range is cut before its slots are made.
    # The number of tasks is set by these slots: Spark would go by the few rows they come from.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // _TASK_SLOTS)
    kept = ["shard", "length", "shift", "source", "number", "blocks"]
    turns = (spark.createDataFrame(ranges, RANGES)
             .select(*kept, "b", F.explode(F.sequence("a", "b", F.lit(_SLICE))).alias("a"))
             .repartition(tasks, "shard", "number", "a")
             .select(*kept, F.explode(F.sequence(
                 "a", F.least(F.col("b"), F.col("a") + _SLICE - 1))).alias("turn")))
    turn, blocks_ = F.col("turn"), F.col("blocks")
    return turns.select(
        "shard", _slot(turn, seed).alias("slot"), "source", "number",
        permuted(turn % blocks_, blocks_, *_block_key(seed, F.floor(turn / blocks_)))
        .alias("block"))


def cut_blocks(text: Column, block: int) -> Column:
    """``text`` in pieces, one for each block of its source's row that it has words in."""
    # A document's first piece fills up the block in which it starts.
    return F.regexp_extract_all(text, F.concat(
        F.lit(f"^[{SPACE}]*+{_WORD}{{1,"), (block - F.col("start") % block).cast("string"),
        F.lit(f"}}+|{_WORD}{{1,{block}}}+")), F.lit(0))


def pack_blocks(rows: DataFrame, block: int, taken: Column) -> DataFrame:
    """The blocks of all sources for which ``taken`` (of columns of ``rows`` and block) holds.

    Returns number, block, words and parts.

    ``words`` is the text of the block, documents apart by a line end. ``parts`` has for each
    document in it the start of the document in its source's row and its words in the block.
    """
    start, end, at = F.col("start"), F.col("start") + F.col("size"), F.col("block") * block
    pieces = (rows.select("number", "start", "size", "source_size", "target", F.posexplode(
        cut_blocks(F.col("row.text"), block)).alias("piece", "text"))
        .withColumn("block", F.floor(start / block) + F.col("piece")).where(taken)
        .select("number", "block", F.struct(
            "start", (F.least(at + block, end) - F.greatest(at, start)).alias("size"), "text")
            .alias("part")))
    return (pieces.groupBy("number", "block").agg(F.sort_array(F.collect_list("part")).alias("parts"))
            .select("number", "block", F.array_join("parts.text", "\n").alias("words"),
                    F.transform("parts", lambda x: F.struct(x["start"], x["size"])).alias("parts")))


def mix_blocks(docs: DataFrame, share: float = 1.5, most: float = 2.0,
               weights: tuple[int, ...] = WEIGHTS, block: int = 128, shards: int = 64,
               seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """A mix of ``share`` times all words, and the documents' places in their sources' rows.

    The mix is written and has one row for each block taken: shard, slot (0 and up in each
    shard), source, words (the text), number (of the source) and parts (see
    :func:`pack_blocks`). The other table is the first of :func:`place`.
    """
    laid, rows, sources = place(docs.select("doc_id", "text", "source"), share, most, weights, ["text"])
    slots = draw_slots(docs.sparkSession, sources, most, block, shards, seed)
    # A source whose target is below its size gives the blocks that come first in its first pass.
    # The others are left out before their text is moved; one more may stay, for rounding.
    blocks = F.ceil(F.col("source_size") / block)
    first = permuted(F.col("block"), blocks, *_block_key(seed, F.lit(0)), back=True)
    taken = F.when(F.col("target") < F.col("source_size"),
                   first <= F.ceil(blocks * F.col("target") / F.col("source_size"))).otherwise(True)
    # As many slots as the mix has blocks, which Spark takes for few and would broadcast.
    mix = pack_blocks(rows, block, taken).join(slots.hint("merge"), ["number", "block"]).select(
        "shard", "slot", "source", "words", "number", "parts")
    # The mix is written once and kept, so it is packed more tightly than by default.
    return written(mix, "mixed-blocks", compression="zstd", **{"parquet.compression.codec.zstd.level": "9"}), laid


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """How many words of each document the mix of :func:`mix_blocks` has.

    ``docs`` has doc_id, text and source; other columns are ignored. Sources are taken in the
    order of their code points, null last, when ``weights`` are dealt. Returns one row per row
    of ``docs``: doc_id, text_key, size (words), source_size, target (of the source) and taken
    (repeats counted, at most ``most`` times the size). Texts without words, null ones too,
    have size 0 and are never taken. Only a row for each source passes through the driver.
    """
    mix, laid = mix_blocks(docs, **options)
    taken = (mix.select("number", F.explode("parts").alias("part"))
             .groupBy("number", F.col("part.start").alias("start"))
             .agg(F.sum("part.size").alias("taken")))
    return laid.join(taken, ["number", "start"], "left").select(
        "doc_id", "text_key", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def repeat_to_targets(docs: DataFrame, share: float = 1.5, most: float = 2.0,
                      weights: tuple[int, ...] = WEIGHTS, block: int = 128, shards: int = 64,
                      seed: int = 1) -> DataFrame:
    """The mix of :func:`mix_blocks` as rows like those of ``docs``, in the order of shards and slots.

    A row is what one document has in one block taken: ``text`` is that piece, the other columns stay
    as they are. Each source meets its target to the word, for which its last block is cut. A file
    holds whole runs of a shard's slots, so what is read together is mixed as the shard is.
    """
    _, rows, sources = place(docs, share, most, weights)
    spark, slots, passes = docs.sparkSession, [], []
    for number, (_, size, target) in enumerate(sources):
        blocks, goal = -(-size // block), round(target)
        turns = -(-goal // size) if size else 0
        passes += [(number, i, size, blocks, goal) for i in range(turns)]
        # The last block may be short in every pass, so one more may be needed for each.
        slots.append(min(turns * blocks, -(-goal // block) + turns))
    blocks = F.col("blocks")

    def place_of(number: Column) -> Column:
        return permuted(number, blocks, *_block_key(seed, F.col("pass")), back=True)

    turns = F.broadcast(spark.createDataFrame(passes, "number int, pass long, all long, blocks long, goal long")
                        .withColumn("short", place_of(blocks - 1)))
    ranges = F.broadcast(spark.createDataFrame(deal_slots(sources, slots, block, shards, seed), RANGES)
                         .drop("source", "blocks"))
    row = F.col("row").withField("text", F.lit(None).cast("string"))  # the whole text isn't copied to each piece
    pieces = (rows.select("number", "start", "size", row.alias("row"), cut_blocks(F.col("row.text"), block).alias("texts"))
              .select("number", "start", "size", "row", F.posexplode("texts").alias("piece", "text")))
    start, turn, first = F.col("start"), F.col("turn"), F.col("block") * block
    # Words that the source has given before a turn: whole blocks, but for the short ones among them.
    given = turn * block - (F.col("pass") + (F.col("short") < F.col("place")).cast("long")) * (blocks * block - F.col("all"))
    taken = (pieces.withColumn("block", F.floor(start / block) + F.col("piece")).join(turns, "number")
             .withColumn("place", place_of(F.col("block"))).withColumn("turn", F.col("pass") * blocks + F.col("place"))
             .withColumn("left", F.col("goal") - given - F.greatest(start - first, F.lit(0))).where("left > 0")
             .join(ranges, "number").where("turn between a and b"))
    words = F.least(start + F.col("size"), first + block) - F.greatest(start, first)
    cut = F.regexp_substr("text", F.concat(F.lit(f"^[{SPACE}]*+{_WORD}{{"), F.col("left").cast("string"), F.lit("}+")))
    text = F.when(F.col("left") < words, cut).otherwise(F.col("text"))
    return (taken.select("shard", _slot(turn, seed).alias("slot"), "start", "row", text.alias("text"))
            .repartition("shard", F.floor(F.col("slot") / _RUN)).sortWithinPartitions("shard", "slot", "start")
            .select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))
