"""Mixing sources to target weights by drawing fixed-length blocks.

The words of a source, document after document, are cut into blocks of equal
length. The plan gives each source as many draws of a block as its target asks
for. Every draw falls into one of the output shards with equal chance: how many
a shard gets of a source is a multinomial count, and over all shards the source
still meets its target. The draws of a source are mapped to its blocks through a
pseudorandom permutation of their indexes, a new one each time round, so no
block is drawn twice before all are drawn once. Joining draws and blocks by
index gives the text of every shard, and says what the mix takes of every
document.

All randomness is hashing of names and numbers, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.staging import staged
from salesmart.llm.text_keys import text_or_empty

WORD = r"[^\x20\x09-\x0D]+"
CHUNK_ROWS = 20_000
CHUNK_DRAWS = 10_000
TASK_DRAWS = 200_000
SHARD_DRAWS = 100_000  # on average; the number of shards grows with the mix
ROUNDS = 8
LEFT_OUT = "\uffff"  # no character; marks words not taken until the passages are put together


def permuted(index: Column, n: Column, *key: Column) -> Column:
    """A pseudorandom permutation of 0..n-1, chosen by ``key`` (swap or not: each round pairs up all indexes and swaps some pairs)."""

    def turn(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(F.lit("pair"), r, *key), n) - x, n)
        return F.when(F.xxhash64(F.lit("swap"), r, *key, F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.array(*[F.lit(r) for r in range(ROUNDS)]), index.cast("long"), turn)


def source_plan(sized: DataFrame, weights: Sequence[float], share: float, most: float, block_words: int) -> DataFrame:
    """One row per source: its number in code-point order (null last), words, target, blocks and draws.

    ``weights`` repeat over the sources and share out ``share`` times all words.
    A target stops at ``most`` times its source's words and the excess is shared
    again by weight. Taken by the words a source has for each unit of weight,
    the sources that stop come first, so the final amount for a unit of weight
    is the largest of what is left over from the sources before.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(cycle, F.col("source_no") % len(weights)))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)))
        .withColumn("before", F.sum("limit").over(by_limit) - F.col("limit"))
        .withColumn("weight_left", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("unit", F.max((F.col("total") - F.col("before")) / F.col("weight_left")).over(Window.partitionBy()))
        .withColumn("target", F.least("limit", F.col("unit") * F.col("weight")))
        .withColumn("blocks", F.ceil(F.col("source_size") / F.lit(block_words)))
        .withColumn("draws", F.when(F.col("source_size") > 0, F.round(F.col("target") * F.col("blocks") / F.col("source_size"))).otherwise(0).cast("long"))
        .select("source", "source_no", "source_size", "target", "blocks", "draws")
    )


def draw_blocks(plan: DataFrame, shard_draws: int = SHARD_DRAWS) -> DataFrame:
    """One row per draw: output shard, source number and block index.

    Long runs of draws are dealt out in chunks. The number of tasks is set by
    the number of draws: by its few small rows, Spark would take the table of
    chunks for one task's work, whatever it is worth.
    """
    total = plan.agg(F.sum("draws")).first()[0] or 0
    tasks, shards = total // TASK_DRAWS + 1, total // shard_draws + 1
    chunks = plan.where("draws > 0").select(
        "source_no", "blocks", "draws", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(draws - 1) div {CHUNK_DRAWS}"))).alias("chunk")
    )
    draw = F.sequence(F.col("chunk") * CHUNK_DRAWS, F.least("draws", (F.col("chunk") + 1) * CHUNK_DRAWS) - 1)
    return (
        chunks.repartition(tasks, "source_no", "chunk")
        .select("source_no", "blocks", F.explode(draw).alias("draw"))
        .select(
            F.pmod(F.xxhash64(F.lit("shard"), "source_no", "draw"), F.lit(shards)).alias("shard"),
            "source_no",
            permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), F.col("source_no"), F.expr("draw div blocks")).alias("block"),
        )
    )


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """What identifies a document, and its number of words. Rows equal in id, text and source are one document."""
    text = text_or_empty(F.col(text_col))
    return docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.xxhash64(text).alias("text_hash"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size")
    )


def _parts(docs: DataFrame, weights: Sequence[float], share: float, most: float, block_words: int, id_col: str, text_col: str, source_col: str) -> tuple[DataFrame, DataFrame]:
    """The plan by source, and one row for each document's part of a block; its ``block`` is null for a document without words."""
    sized = staged(_sized(docs, id_col, text_col, source_col).distinct(), "document_sizes")
    plan = staged(source_plan(sized, weights, share, most, block_words), "source_plan")

    # Places in the source are summed up in chunks of documents and over chunks, so a large source is no single task.
    chunks = sized.count() // CHUNK_ROWS + 1
    chunked = sized.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(chunks)))
    earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunked.groupBy("source", "chunk").agg(F.sum("size").alias("words")).select("source", "chunk", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "chunk").orderBy("doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    same_source = F.col("p.source").eqNullSafe(F.col("o.source"))
    placed = (
        chunked.withColumn("place", F.sum("size").over(within) - F.col("size")).alias("p")
        .join(offsets.alias("o"), same_source & (F.col("p.chunk") == F.col("o.chunk")))
        .select("p.*", (F.col("place") + F.col("offset")).alias("start"))
        .alias("p")
        .join(plan.select("source", "source_no").alias("o"), same_source)
        .select("doc_id", "text_hash", "p.source", "source_no", "size", "start")
    )
    last = F.expr(f"(start + size - 1) div {block_words}")
    return plan, placed.select("*", F.explode_outer(F.when(F.col("size") > 0, F.sequence(F.expr(f"start div {block_words}"), last))).alias("block")).select(
        "doc_id", "text_hash", "source", "source_no", "size", "start", "block",
        F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)).alias("word_from"),
        F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size")).alias("word_to"),
    )


def _mix(docs: DataFrame, *options: object) -> tuple[DataFrame, DataFrame]:
    """As ``_parts``, with the number of ``times`` that each part is drawn."""
    plan, parts = _parts(docs, *options)
    drawn = draw_blocks(plan).groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("times"))
    # The draws come from a small table and grow with the corpus, so their size is misjudged: they must not be broadcast.
    return plan, parts.join(drawn.hint("merge"), ["source_no", "block"], "left").withColumn("times", F.coalesce("times", F.lit(0)))


def mixture(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, block_words: int = 64,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """What the mix takes of every document: doc_id, source, size, source_size, target (its source's) and taken, in words.

    Null texts have no words and nothing is taken of them; a null source is a
    source like any other. Other columns are not read.
    """
    plan, parts = _mix(docs, weights, share, most, block_words, id_col, text_col, source_col)
    taken = parts.groupBy("doc_id", "text_hash", "source_no").agg(
        F.first("size").alias("size"), F.coalesce(F.sum((F.col("word_to") - F.col("word_from")) * F.col("times")), F.lit(0)).alias("taken")
    )
    return taken.join(plan, "source_no").select("doc_id", "source", "size", "source_size", "target", "taken")


def mixed_blocks(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, block_words: int = 64,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", shard_draws: int = SHARD_DRAWS,
) -> DataFrame:
    """The mix as training text in output shards: shard, source, block and text, a row for each draw.

    A block holds ``block_words`` words of its source, the last one what is left,
    with an empty line where a document ends and the next begins. Texts without
    words are in no block.
    """
    plan, parts = _parts(docs, weights, share, most, block_words, id_col, text_col, source_col)
    by_document = parts.where("block IS NOT NULL").groupBy("doc_id", "text_hash", "source_no").agg(
        F.first("source").alias("source"), F.collect_list(F.struct("block", "start", "word_from", "word_to")).alias("parts")
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("of"), F.col(text_col).cast("string").alias("text")).distinct()
    same = (F.xxhash64(text_or_empty(F.col("text"))) == F.col("text_hash")) & F.col("id").eqNullSafe(F.col("doc_id")) & F.col("of").eqNullSafe(F.col("source"))
    split = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))

    def pieces(words: Column) -> Column:
        def piece(p: Column) -> Column:
            own = F.slice(words, (p["word_from"] + 1).cast("int"), (p["word_to"] - p["word_from"]).cast("int"))
            return F.struct(p["block"].alias("block"), (p["start"] + p["word_from"]).alias("place"), F.regexp_replace(F.array_join(own, ""), r"[\x20\x09-\x0D]+\z", "").alias("piece"))

        return F.transform("parts", piece)

    cut = texts.join(by_document, same).select("source_no", "source", F.explode(F.get(F.transform(F.array(split), pieces), F.lit(0))).alias("p"))
    ordered = F.array_sort(F.collect_list(F.struct("p.place", "p.piece")))  # a block has no more pieces than words
    blocks = cut.groupBy("source_no", F.col("p.block").alias("block")).agg(F.first("source").alias("source"), F.array_join(ordered["piece"], "\n\n").alias("text"))
    return draw_blocks(plan, shard_draws).hint("merge").join(blocks, ["source_no", "block"]).select("shard", "source", "block", "text")


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, block_words: int = 64,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each time that words of a document are taken.

    The first row of a document holds the words drawn at least once, the second
    those drawn at least twice. Where that is the whole text, it is unchanged;
    otherwise the words taken keep their order and the white space behind them,
    and an empty line stands wherever words between them were not taken.
    Texts without words have no place in a mix by words, and stay once.
    """
    _, parts = _mix(docs, weights, share, most, block_words, id_col, text_col, source_col)
    part = F.struct("word_from", "word_to", "times")
    takes = parts.groupBy("doc_id", "text_hash", "source").agg(
        F.first("size").alias("size"), F.max("times").alias("most"), F.min("times").alias("least"), F.sort_array(F.collect_list(part)).alias("parts")
    )
    columns = docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(columns))]).distinct()
    doc_id, text, source = (F.col(f"c{columns.index(c)}") for c in (id_col, text_col, source_col))
    same = (F.xxhash64(text_or_empty(text)) == F.col("text_hash")) & doc_id.eqNullSafe(F.col("doc_id")) & source.eqNullSafe(F.col("source"))
    rounds = F.when(F.col("size") == 0, F.array(F.lit(0).cast("long"))).when(F.col("most") > 0, F.sequence(F.lit(1).cast("long"), F.col("most")))
    words = F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))

    def passages(words: Column) -> Column:
        def taken(p: Column) -> Column:
            own = F.slice(words, (p["word_from"] + 1).cast("int"), (p["word_to"] - p["word_from"]).cast("int"))
            return F.when(p["times"] >= F.col("round"), F.array_join(own, "")).otherwise(LEFT_OUT)

        return F.regexp_replace(F.btrim(F.array_join(F.transform("parts", taken), ""), F.lit(LEFT_OUT)), f"{LEFT_OUT}+", "\n\n")

    # As the only item of an array, the words are split once and not again for every part.
    some = F.get(F.transform(F.array(words), passages), F.lit(0))
    return (
        plain.join(takes, same)
        .withColumn("round", F.explode(rounds))
        .withColumn("mixed", F.when(F.col("least") >= F.col("round"), text).otherwise(some))
        .select(*[F.col("mixed") if c == text_col else F.col(f"c{i}") for i, c in enumerate(columns)])
        .toDF(*columns)
    )
