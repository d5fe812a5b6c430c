"""SimHash fingerprints of documents, and all fingerprints within a radius.

Terms are pairs of neighbouring words; each votes on the 64 bits with its hash
as often as it occurs.  Two fingerprints are as alike as the share of bits they
agree on.  To find all fingerprints within ``radius`` bits, the 64 bits are cut
into ``radius + 2`` blocks: any such pair agrees in full on two of them, so
there is a table for each two blocks, keyed by their bits, and a pair is
checked in the first table that holds it.

Everything is a DataFrame operation.  The votes are sums, two bits to a
number, made where the text lies.  Equal fingerprints are one row in the
tables, so copies don't multiply.

Null and empty texts have the fingerprint zero.  A null id comes before all
others.  Repeated rows stay as they are; each one's next document is the row
after it.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordergate.llm.common import read, written

LOW_OF_PAIR = (1 << 32) + 1


def terms(text: Column) -> Column:
    """The hashes of all pairs of neighbouring words, the last word standing alone."""
    return F.transform(
        F.array(F.filter(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), lambda word: word != "")),
        lambda words: F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda one, two: F.xxhash64(one, two)),
    )[0]


def votes() -> list[Column]:
    """Over rows with a ``term``: their number, and for each bit and the one
    32 places above it how many terms have them, both in one sum."""
    term = F.coalesce("term", F.lit(0))
    pairs = [F.sum(F.shiftrightunsigned(term, bit).bitwiseAND(F.lit(LOW_OF_PAIR))).alias(f"votes{bit}") for bit in range(32)]
    return [F.count("term").alias("terms"), *pairs]


def decided() -> Column:
    """The fingerprint that :func:`votes` elect: the bits that over half of the terms have."""
    result = F.lit(0).cast("long")
    for bit in range(32):
        both = F.col(f"votes{bit}")
        for at, count in ((bit, both.bitwiseAND(F.lit((1 << 32) - 1))), (bit + 32, F.shiftrightunsigned(both, 32))):
            result = result.bitwiseOR(F.when(2 * count > F.col("terms"), F.shiftleft(F.lit(1).cast("long"), at)).otherwise(0))
    return result


def likeness(one: Column, other: Column) -> Column:
    return 1 - F.bit_count(one.bitwiseXOR(other)) / 64


def count_near(prints: DataFrame, queries: DataFrame, radius: int = 3) -> DataFrame:
    """For each distinct ``print`` in ``queries``, how many rows of ``prints``
    have one within ``radius`` bits, itself included, as ``n_near``."""
    edges = [64 * block // (radius + 2) for block in range(radius + 3)]
    blocks = [sum(1 << bit for bit in range(low, high)) for low, high in zip(edges, edges[1:], strict=False)]
    masks = [one | other for one, other in combinations(blocks, 2)]
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]

    def tables(rows: DataFrame, name: str, *more: str) -> DataFrame:
        keys = F.array(*[F.struct(F.lit(at).alias("table"), F.col("print").bitwiseAND(F.lit(mask)).alias("key")) for at, mask in enumerate(masks)])
        return rows.select(F.col("print").alias(name), *more, F.explode(keys).alias("in")).select(name, *more, "in.*")

    apart = F.col("one").bitwiseXOR(F.col("other"))
    first = F.lit(len(masks))
    for at in reversed(range(len(masks))):
        first = F.when(apart.bitwiseAND(F.lit(masks[at])) == 0, at).otherwise(first)
    counted = prints.groupBy("print").agg(F.count("*").alias("rows"))
    return (
        tables(queries.select("print").distinct(), "one")
        .join(tables(counted, "other", "rows"), ["table", "key"])
        .where((F.bit_count(apart) <= radius) & (F.col("table") == first))
        .groupBy(F.col("one").alias("print"))
        .agg(F.sum("rows").alias("n_near"))
    )


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The texts in stretches of ascending ids, ``stretch`` and place ``at``,
    with the next document's text; a last row with ``guest`` set repeats the
    first document of the stretch after it, for the last stretch of all of them.
    """
    spark = docs.sparkSession
    lowest = F.lit(-(1 << 63)).cast("long")
    texts = docs.select(F.coalesce(F.col(id_col), lowest).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Like range partitioning: quantiles of the ids bound the stretches.
    stretches = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [share / stretches for share in range(1, stretches)]
    bounds = sorted(set(texts.agg(F.percentile_approx("key", shares, 100 * stretches)).first()[0] or []))
    above = F.filter(F.array(*[F.lit(bound) for bound in bounds]).cast("array<bigint>"), lambda bound: bound < F.col("key"))
    stretch = F.size(above)
    starts = sorted(texts.select("key", stretch.alias("stretch")).groupBy("stretch").agg(F.min("key").alias("key")).collect())
    before = [(row.key, starts[at - 1].stretch) for at, row in enumerate(starts)]
    guests = F.broadcast(spark.createDataFrame(before, "key bigint, before int"))
    own = F.struct(F.lit(False).alias("guest"), stretch.alias("stretch"))
    copy = F.struct(F.lit(True).alias("guest"), F.col("before").alias("stretch"))
    rows = texts.join(guests, "key", "left").select(
        "key", "text", F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy))).alias("in")
    )
    order = Window.partitionBy("stretch").orderBy("guest", "key", "text")
    return rows.select("key", "text", "in.*").select(
        "*", F.row_number().over(order).alias("at"), F.coalesce(F.lead("text").over(order), F.lit("")).alias("next")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far fingerprints follow the text: each document against itself with
    its last quarter replaced from the next document, and against that one.

    ``n_near`` counts the documents within three bits, for ids divisible by 20.
    """
    n = F.length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next", F.lit(1), cut))
    about = ["stretch", "at", "guest", "key", "n_chars", "edited_sha256"]
    votes_by_text = (
        with_next(read(spark, data_dir, "documents"), "doc_id", "text")
        .select("stretch", "at", "guest", "key", n.cast("long").alias("n_chars"), "text", edited.alias("edited"))
        .select("*", F.sha2("edited", 256).alias("edited_sha256"))
        .select(*about, F.posexplode(F.array("text", "edited")).alias("version", "text"))
        .select(*about, "version", F.explode_outer(terms(F.col("text"))).alias("term"))
        .groupBy(*about, "version")
        .agg(*votes())
    )
    order = Window.partitionBy("stretch").orderBy("at")
    prints = written(
        votes_by_text.select(*about, "version", decided().alias("print"))
        .groupBy(*about)
        .agg(F.max(F.when(F.col("version") == 0, F.col("print"))).alias("print"), F.max(F.when(F.col("version") == 1, F.col("print"))).alias("edited"))
        .select("*", F.lead("print").over(order).alias("next"))
        .where("not guest"),
        "fingerprints",
    )
    lowest = F.lit(-(1 << 63)).cast("long")
    asked = F.col("key") % 20 == 0
    near = count_near(prints.select("print"), prints.where(asked).select("print"))
    digits = lambda column: F.lower(F.lpad(F.hex(column), 16, "0"))
    return prints.join(near, "print", "left").select(
        F.when(F.col("key") != lowest, F.col("key")).alias("doc_id"),
        "n_chars",
        "edited_sha256",
        digits("print").alias("fingerprint"),
        digits("edited").alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited")).alias("near_edited"),
        likeness(F.col("print"), F.col("next")).alias("near_next"),
        F.when(asked, F.col("n_near")).alias("n_near"),
    )
