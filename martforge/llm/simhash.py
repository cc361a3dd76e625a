"""SimHash fingerprints of documents, and the search for close ones.

Every pair of neighbouring words votes with its hash on 128 bits, weighted by the
pair's length, so that joints of short common words count little.  Texts with
much in common get fingerprints that differ in few bits.  Everything is built
from Spark's own expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import materialize

_HALVES = 0x0000000100000001
DIGITS = 32


def _word_pairs(text: Column) -> Column:
    """Neighbouring words of a text; the last one stands with none."""
    words = F.array_remove(F.split(F.translate(F.lower(text), "\t\n\r\f\v", "     "), " "), "")
    return F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b"))


def fingerprints(texts: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """``keys`` and ``fingerprint`` (32 hexadecimal digits) of each text; the
    keys must tell the texts apart.  A text that is NULL or has no word has
    all digits 0.

    Votes are counted two bits to a number: each 64-bit sum holds the counts of
    one bit of a hash's lower half and one of its upper half, 32 bits each.
    """
    pairs = texts.select(*keys, F.explode_outer(_word_pairs(F.col(text_col))).alias("pair")).select(
        *keys,
        F.coalesce(F.length("pair.a") + F.coalesce(F.length("pair.b"), F.lit(0)), F.lit(0)).cast("long").alias("weight"),
        F.xxhash64("pair.a", "pair.b").alias("h0"),
        F.xxhash64("pair.b", "pair.a", F.lit(1)).alias("h1"),
    )
    sums = [
        F.sum(F.shiftrightunsigned(h, bit).bitwiseAND(F.lit(_HALVES)) * F.col("weight")).alias(f"{h}_{bit}")
        for h in ("h0", "h1")
        for bit in range(32)
    ]
    votes = pairs.groupBy(*keys).agg(F.sum("weight").alias("total"), *sums)

    def half(name: str) -> Column:
        value = F.lit(0).cast("long")
        for bit in range(32):
            count = F.col(f"{name}_{bit}")
            for shift, votes_for in ((bit, count.bitwiseAND(F.lit(0xFFFFFFFF))), (bit + 32, F.shiftrightunsigned(count, 32))):
                value = value.bitwiseOR(F.when(2 * votes_for > F.col("total"), F.shiftleft(F.lit(1).cast("long"), shift)).otherwise(0))
        return F.lpad(F.hex(value), 16, "0")

    return votes.select(*keys, F.concat(half("h0"), half("h1")).alias("fingerprint"))


def distance(left: Column | str, right: Column | str) -> Column:
    """Number of bits in which two fingerprints differ."""
    part = lambda c, at: F.conv(F.substring(c, at, 8), 16, 10).cast("long")
    return sum((F.bit_count(part(left, at).bitwiseXOR(part(right, at))) for at in range(1, DIGITS, 8)), F.lit(0))


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimated cosine of two texts' weighted word pairs, from 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(F.lit(3.141592653589793) * distance(left, right) / F.lit(4.0 * DIGITS)))


def close_fingerprints(queries: DataFrame, known: DataFrame, radius: int = 3) -> DataFrame:
    """``query, match`` for every fingerprint of ``known`` that differs from one
    of ``queries`` in at most ``radius`` bits; both tables have a column
    ``fingerprint`` and count once each that they repeat.

    The digits are cut into ``radius + 2`` blocks.  Two fingerprints that close
    agree in two blocks at least, so a table for each pair of blocks, keyed by
    the digits in them, finds all of them.
    """
    cuts = [DIGITS * i // (radius + 2) for i in range(radius + 3)]
    spans = [(a + 1, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]
    keys = F.array(*(
        F.concat(F.lit(f"{i}.{j}:"), F.substring("fingerprint", *spans[i]), F.substring("fingerprint", *spans[j]))
        for i, j in combinations(range(radius + 2), 2)
    ))
    side = lambda df, name: df.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), F.explode(keys).alias("key"))
    joined = side(queries, "query").join(side(known, "match"), "key")
    return joined.where(distance("query", "match") <= radius).select("query", "match").distinct()


def _with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """Rows of ``doc_id, text`` with ``next_text``, that of the next row by
    descending id (equal ids by text hash, rows without an id last); the last is
    followed by the first.

    The ids are cut into ranges that are ordered apart from each other.  Each
    range also gets the first row of the one behind it.
    """
    bounds = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0] or []
    bounds = sorted(set(bounds))
    low = F.coalesce(F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<long>"), lambda x: x < F.col("doc_id"))), F.lit(0))
    rows = docs.withColumns({"part": F.greatest(low, F.lit(0)), "tie": F.xxhash64("text")})
    order = F.struct("doc_id", "tie")
    firsts = rows.groupBy("part").agg(F.max(order).alias("first")).orderBy(F.desc("part")).collect()
    # One short row a range: the range before it gets its first row too.
    before = {r["part"]: firsts[i - 1]["part"] for i, r in enumerate(firsts)}
    heads = docs.sparkSession.createDataFrame(
        [(before[r["part"]], r["first"]["doc_id"], r["first"]["tie"]) for r in firsts], "to_part int, head_id long, head_tie long"
    )
    same = F.col("doc_id").eqNullSafe(F.col("head_id")) & (F.col("tie") == F.col("head_tie"))
    borrowed = rows.join(F.broadcast(heads), same).select("doc_id", "text", F.col("to_part").alias("part"), "tie", F.lit(True).alias("borrowed"))
    borrowed = borrowed.dropDuplicates(["part"])
    every = rows.select("doc_id", "text", "part", "tie", F.lit(False).alias("borrowed")).union(borrowed)
    ordered = Window.partitionBy("part").orderBy("borrowed", F.desc_nulls_last("doc_id"), F.desc("tie"))
    return every.withColumn("next_text", F.lead("text").over(ordered)).where("not borrowed").select("doc_id", "text", "next_text")


def edit_robustness(docs: DataFrame, radius: int = 3, queried: Column | None = None) -> DataFrame:
    """How well fingerprints tell an edited text from a different one.

    The edited text of a document has its last third replaced by the beginning of
    the next document's text (as many code points, or all there are), documents
    being taken by descending id.  Returns for each row ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next`` and
    ``n_close``: for the documents ``queried``, how many documents have
    fingerprints within ``radius`` bits, else NULL.  A NULL text counts as empty.
    """
    spark = docs.sparkSession
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    paired = _with_next(plain, max(2, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    count = F.length("text")
    third = F.floor(count / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), count - third), F.substring("next_text", F.lit(1), third))
    rows = paired.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        count.cast("long").alias("n_chars"),
        F.unhex(F.md5("text")).alias("text_key"),
        F.unhex(F.md5("next_text")).alias("next_key"),
        "text",
        edited.alias("edited"),
    ).withColumn("edited_sha256", F.unhex(F.sha2("edited", 256)))
    keys = ["row", "doc_id", "n_chars", "text_key", "next_key", "edited_sha256"]
    both = rows.select(*keys, F.posexplode(F.array("text", "edited")).alias("version", "words"))
    found = fingerprints(both, [*keys, "version"], "words").groupBy(*keys).agg(
        F.max(F.when(F.col("version") == 0, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("version") == 1, F.col("fingerprint"))).alias("edited_fingerprint"),
    )
    found = materialize(found)
    following = found.groupBy(F.col("text_key").alias("next_key")).agg(F.first("fingerprint").alias("next_fingerprint"))
    sizes = found.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("documents"))
    wanted = F.lit(True) if queried is None else queried
    close = close_fingerprints(found.where(wanted), sizes, radius).join(sizes.withColumnRenamed("fingerprint", "match"), "match")
    close = close.groupBy(F.col("query").alias("fingerprint")).agg(F.sum("documents").alias("n_close"))
    return (
        found.join(following, "next_key", "left")
        .join(close, "fingerprint", "left")
        .select(
            "doc_id",
            "n_chars",
            F.lower(F.hex("edited_sha256")).alias("edited_sha256"),
            "fingerprint",
            "edited_fingerprint",
            likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
            likeness("fingerprint", "next_fingerprint").alias("near_next"),
            F.when(wanted, F.col("n_close")).alias("n_close"),
        )
    )
