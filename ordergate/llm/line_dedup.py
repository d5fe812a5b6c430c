"""Lines repeated across documents, dropped everywhere but in one document.

Boilerplate such as menus, notices and copied passages shows as the same line
in many documents.  Every line is reduced to a key (outer blanks stripped, A-Z
lower-cased) and its hash; documents are counted per hash, and a key found in
enough documents keeps its lines only in the document with the largest id.
The remaining lines are put together again in their order.

All steps are DataFrame operations.  The hashes are written once and read for
both the counts and the lines to drop.  Lines are first grouped with their
document, then by key alone, so that a line which a third of all documents
share is summed up before it is shuffled.  Texts move once, to meet the
positions of their dropped lines.

Defined results: a null or empty text is one empty line.  Rows that share an id
count as one document, and each loses its own repeated lines.  A null id counts
as one document, smaller than any other.  Other columns pass through unread,
whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm.common import BLANKS, read, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased and nothing else; pure ASCII takes the fast built-in way."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 20,
    min_docs: int = 3,
) -> DataFrame:
    """Every row of ``docs`` as ``row``, its ``text_col`` rid of repeated lines.

    A line counts if its key has at least ``min_chars`` code points; it is
    repeated if at least ``min_docs`` documents hold it.  ``lines.n_lines`` and
    ``lines.n_dropped`` are the document's line counts before and lost.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    doc_id, text = F.col("row").getField(id_col), F.coalesce(F.col("row").getField(text_col), F.lit(""))
    texts = docs.select(row.alias("row")).select("row", doc_id.alias("doc"), F.xxhash64(text).alias("version"), text.alias("text"))

    lines = written(
        texts.select("doc", "version", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
        .select("doc", "version", "at", F.btrim("line", F.lit(BLANKS)).alias("line"))
        .where(F.length("line") >= min_chars)
        .select("doc", "version", "at", ascii_lower(F.col("line")).alias("key"))
        .select("doc", "version", "at", F.xxhash64("key").alias("key"), F.hash("key").alias("check")),
        "line-keys",
    )
    repeated = (
        lines.groupBy("key", "check", "doc")
        .agg(F.lit(1).alias("one"))
        .groupBy("key", "check")
        .agg(F.count("*").alias("docs"), F.max("doc").alias("keeper"))
        .where(F.col("docs") >= min_docs)
        .select("key", "check", "keeper")
    )
    dropped = (
        lines.join(repeated, ["key", "check"])
        .where(F.col("doc").isNull() | (F.col("doc") < F.col("keeper")))
        .groupBy("doc", "version")
        .agg(F.array_sort(F.collect_set("at")).alias("gone"))
    )

    # What is kept are the runs of lines between two dropped ones.
    gone = F.coalesce("gone", F.array().cast("array<int>"))
    runs = F.zip_with(
        F.concat(F.array(F.lit(-1)), "gone"),
        F.concat("gone", F.array(F.size("line"))),
        lambda before, after: F.slice("line", before + 2, after - before - 1),
    )
    kept = F.when(F.size("gone") == 0, F.col("text")).otherwise(F.array_join(F.flatten(runs), "\n"))
    same = texts["doc"].eqNullSafe(dropped["doc"]) & (texts["version"] == dropped["version"])
    counts = F.struct(F.size("line").cast("long").alias("n_lines"), F.size("gone").cast("long").alias("n_dropped"))
    return (
        texts.join(dropped, same, "left")
        .select("row", "text", gone.alias("gone"), F.split("text", "\n", -1).alias("line"))
        .select(F.col("row").withField(f"`{text_col}`", kept).alias("row"), counts.alias("lines"))
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what is left."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "row.doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("row.text", 256).alias("kept_sha256")
    )
