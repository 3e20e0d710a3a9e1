"""Products kept under different ids whose descriptions are nearly the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODE_POINTS = 2**21  # more than Unicode has


def _pieces(text: Column) -> Column:
    """Distinct runs of three characters, made from three copies of the text's characters, each one further on.

    A run is kept as one number, its three code points of 21 bits side by side.
    """
    letters = F.transform(F.split(text, ""), lambda c: F.ascii(c).cast("bigint"))
    length = F.greatest(F.char_length(text) - 2, F.lit(0))
    shifted = F.arrays_zip(*[F.slice(letters, i + 1, length).alias(c) for i, c in enumerate("abc")])
    return F.array_distinct(F.transform(shifted, lambda p: (p["a"] * CODE_POINTS + p["b"]) * CODE_POINTS + p["c"]))


def lookalikes(store_products: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of product ids whose descriptions share ``percent`` of their pieces or more, with the similarity.

    Case and runs of white space don't matter. Two texts that are similar enough
    share one of their rarest pieces: if each lists its pieces from the rarest
    on, the first few of both lists must overlap. Only those are joined, and
    then whole texts are compared, so no pair is missed and few are looked at in
    vain. Equal descriptions are compared once for all their products. An id
    with several descriptions counts by the most similar pair.

    A digest stands for each text, as some are thousands of characters long.
    """
    text = F.btrim(F.regexp_replace(F.lower("ProductDesc"), r"[ \t\r\n]+", " "), F.lit(" ")).alias("text")
    named = store_products.select("ProductID", text).where("char_length(text) >= 3").distinct().withColumn("id", F.unhex(F.sha2("text", 256)))
    texts = named.select("id", "text").distinct().select("id", _pieces(F.col("text")).alias("pieces"))
    similar = _compared(_candidates(_rarest(texts, percent), percent), texts, percent)

    same = named.groupBy("id").agg(F.count(F.lit(1)).alias("ids")).where("ids > 1").select("id", F.col("id").alias("other"), F.lit(1.0).alias("similarity"))
    ids = named.select("id", "ProductID")
    pairs = similar.unionByName(same).join(ids.withColumnRenamed("ProductID", "one"), "id").join(ids.toDF("other", "two"), "other")
    # Products of the same text meet both ways, others once.
    return (
        pairs.where("one != two").groupBy(F.least("one", "two").alias("ProductID"), F.greatest("one", "two").alias("LookalikeID")).agg(F.max("similarity").alias("similarity"))
    )


def _rarest(texts: DataFrame, percent: int) -> DataFrame:
    """The first pieces of each text from the rarest on, one of which every similar text has, with how many are rarer."""
    single = texts.select("id", F.size("pieces").alias("size"), F.explode("pieces").alias("piece"))
    known = single.groupBy("piece").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    # Each piece turns one of 64 bits over, so texts differ in at least as many pieces as bits.
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash("piece"), F.lit(64)))
    ordered = F.sort_array(F.collect_list(F.struct("texts", "piece")))
    listed = single.join(known, "piece").groupBy("id", "size").agg(ordered.alias("common"), F.bit_xor(bit).alias("bits"))
    # Pieces of one text alone match nothing but count as its rarest, so the list starts after them.
    alone = F.col("size") - F.size("common")
    # A similar text shares at least percent of the pieces, so it can't miss more than the others and one.
    first = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    rarest = F.slice("common", F.lit(1), F.greatest(first - alone, F.lit(0)).cast("int"))
    return listed.select("id", "size", "bits", alone.alias("alone"), F.posexplode(rarest).alias("place", "key")).select("id", "size", "bits", (F.col("alone") + F.col("place")).alias("rarer"), "key.piece")


def _candidates(keys: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts with a rare piece in common, without those that can't be similar enough."""
    other = keys.select("piece", *[F.col(c).alias(f"other_{c}") for c in ("id", "size", "bits", "rarer")])
    both = F.col("size") + F.col("other_size")
    # From the first shared piece on, the shorter rest is the most that both can share.
    most = F.least(F.col("size") - F.col("rarer"), F.col("other_size") - F.col("other_rarer"))
    differ = F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits")))
    possible = (most * (100 + percent) >= both * percent) & (differ * (100 + percent) <= both * (100 - percent))
    return keys.join(other, "piece").where(possible & (F.col("id") < F.col("other_id"))).select("id", F.col("other_id").alias("other")).distinct()


def _compared(candidates: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those pairs of texts that are similar enough, with the similarity of their whole pieces."""
    both = candidates.join(texts, "id").join(texts.toDF("other", "other_pieces"), "other")
    shared = F.size(F.array_intersect("pieces", "other_pieces"))
    counted = both.select("id", "other", shared.alias("shared"), (F.size("pieces") + F.size("other_pieces") - shared).alias("either"))
    return counted.where(F.col("shared") * 100 >= F.col("either") * percent).select("id", "other", (F.col("shared") / F.col("either")).alias("similarity"))
