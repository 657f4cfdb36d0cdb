"""Exact deduplication of documents by content-defined chunk recipes.

Each normalised text is cut where its own content says so, and every chunk is
named by its SHA-256.  ``chunk_store`` keeps each chunk once and makes sure that
no two share an identifier; ``rebuilt`` restores the texts from it.  A document
becomes the ordered list of its chunk identifiers, its recipe, and documents are
equal when their recipes are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackfold.llm.storage import ascii_lower, read, written

#: A chunk has 256 to 8,192 characters (a text's last one may be shorter) and
#: ends after a break followed by one of a few letters, about once in 500 characters.
CHUNK = r"(?s).{256,8191}?(?:(?<=[hnrst][\s\p{Punct}][d-gw])|\z)|.{1,8192}"

#: Most bits, as a power of two, of the filter for texts that have copies; a table of 2**20 rows.
FILTER_BITS = 26


def normalised(text: Column) -> Column:
    """The form in which texts are compared: A-Z lower-cased, null as empty."""
    return ascii_lower(F.coalesce(text, F.lit("")))


def chunks(text: Column) -> Column:
    """The chunks of a text in order; joined, they are the text.  An empty text has none."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def identifier(chunk: Column) -> Column:
    """The name of a chunk."""
    return F.unhex(F.sha2(chunk, 256))


def recipes(docs: DataFrame) -> DataFrame:
    """Per document: ``recipe`` (its ordered chunk identifiers) and ``text_sha256`` (hex, of the normalised text)."""
    texts = docs.select("doc_id", normalised(F.col("text")).alias("_text"))
    return texts.select(
        "doc_id",
        F.transform(chunks(F.col("_text")), identifier).alias("recipe"),
        F.sha2("_text", 256).alias("text_sha256"),
    )


def chunk_store(docs: DataFrame) -> DataFrame:
    """Every distinct chunk once: ``chunk_id`` and ``chunk``.  Fails if two chunks have one identifier."""
    parts = docs.select(F.explode(chunks(normalised(F.col("text")))).alias("chunk")).distinct()
    store = written(parts.select(identifier(F.col("chunk")).alias("chunk_id"), "chunk"), "chunks")
    n_chunks, n_ids = store.agg(F.count("*"), F.count_distinct("chunk_id")).first()
    if n_chunks != n_ids:
        raise ValueError(f"{n_chunks} different chunks have only {n_ids} identifiers")
    return store


def rebuilt(recipe_table: DataFrame, store: DataFrame) -> DataFrame:
    """The normalised text of every recipe, put together from the chunk store."""
    parts = recipe_table.select("doc_id", F.posexplode_outer("recipe").alias("place", "chunk_id"))
    ordered = parts.join(store, "chunk_id", "left").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("place", "chunk"))).alias("parts"))
    return ordered.select("doc_id", F.array_join(F.transform("parts", lambda p: p["chunk"]), "").alias("text"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """For every document, the copy that stays: of equal texts the one with the largest ``doc_id``.

    Null and empty texts are equal to each other.  Rows that repeat one
    ``doc_id`` and text share their decision.  A row without ``doc_id`` stays
    only if no equal text has one.  Other columns are ignored.
    """
    chunk_store(docs)  # from here on, equal identifiers are equal chunks
    table = written(recipes(docs), "recipes")
    # written, so that the join below deals out both sides itself and can split a large group of copies
    groups = written(table.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "recipe-groups")
    return table.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The decision on every document of the corpus."""
    return exact_copies(read(spark, base_dir, "documents"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row for each text: of equal ones that with the largest ``doc_id``, or one of those without.

    A bitmap of the texts that have copies finds the documents concerned; all
    others stay where they are.  Of those found, each task sends on one row for
    each text.  So neither long texts nor large groups of copies move.
    """
    copied = written(exact_copies(docs).where("group_size > 1").select(F.xxhash64("text_sha256").alias("_hash")).distinct(), "copied-texts")
    # 16 bits for each text, and at most 2**FILTER_BITS, so that the cells of 64 bits are few enough to broadcast
    bits = min(FILTER_BITS, max(6, math.ceil(math.log2(16 * max(1, copied.count())))))
    place = F.shiftrightunsigned("_hash", 64 - bits)
    cell, bit = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(63).cast("int"))
    cells = copied.groupBy(cell.alias("_cell")).agg(F.bit_or(bit).alias("_bits"))
    table = docs.withColumn("_text_id", F.sha2(normalised(F.col("text")), 256)).withColumn("_hash", F.xxhash64("_text_id")).withColumn("_cell", cell)
    table = table.join(F.broadcast(cells), "_cell", "left").withColumn("_found", F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False)))
    first = F.row_number().over(Window.partitionBy("_text_id").orderBy(F.desc_nulls_last("doc_id"), "text"))
    kept = table.where("_found").withColumn("_place", first).where("_place = 1")
    return table.where("not _found").select(docs.columns).union(kept.select(docs.columns))
