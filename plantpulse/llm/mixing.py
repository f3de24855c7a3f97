"""Mix sources to target weights: random order by hash, cut where each budget ends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.session import stage_table

WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
# Ranges of the random key per source; only the one that holds the cut is sorted.
KEY_RANGES = 1024
_KEY_SPAN = 1 << 40

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def _key(doc_id: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(_KEY_SPAN))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take per source, from rows ``source, size``.

    The sources, by code point with null last, weigh 3, 1, 2, repeating. They share
    150% of all words; no target exceeds twice its source, and what is cut off goes
    to the others by weight. Sorted by the level at which they fill up, the sources'
    common level follows from two running sums, over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    weighed = (totals.withColumn("rank", F.row_number().over(order))
               .withColumn("weight", F.get(weights, (F.col("rank") - 1) % len(WEIGHTS)).cast("double"))
               .withColumn("most", F.col("source_size") * float(MAX_EPOCHS))
               .withColumn("fills_at", F.col("most") / F.col("weight")))
    everything = Window.partitionBy()
    filled = Window.orderBy("fills_at", "rank").rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) * MIX_SHARE - F.coalesce(F.sum("most").over(filled), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))))
    # The first source that does not fill up at the level of the rest sets the common level.
    return (weighed.withColumn("level", level)
            .withColumn("common", F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "rank", "level")))
                        .over(everything)["level"])
            .select("source", "source_size",
                    F.least("most", F.coalesce(F.col("weight") * F.col("common"), "most")).alias("target")))


def mixing_plan(sizes: DataFrame, seed: int = 0) -> DataFrame:
    """Where each source's budget ends, from rows ``doc_id, source, size``.

    Documents are taken in the order of a random key, whole epochs first. The plan
    has a row per source: ``epochs``, then the key and id of the document in which
    the last epoch ends and how many words it still gives. Key ranges are summed
    first, so only the range with the cut is sorted, whatever a source's size.
    """
    keyed = (sizes.withColumn("key", _key(F.col("doc_id"), seed))
             .withColumn("range", F.floor(F.col("key") / (_KEY_SPAN // KEY_RANGES))))
    targets = (source_targets(sizes).withColumn("budget", F.round("target").cast("long"))
               .withColumn("epochs", F.when(F.col("source_size") > 0, F.expr("budget div source_size")).otherwise(0))
               .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("source_size")))
    before = Window.partitionBy("source").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (keyed.groupBy("source", "range").agg(F.sum("size").alias("words"))
              .withColumn("before", F.coalesce(F.sum("words").over(before.orderBy("range")), F.lit(0)))
              .alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source"))
              .where("before <= rest AND rest < before + words")
              .select("r.source", "range", "before", "rest"))
    cuts = (keyed.alias("k").join(ranges.alias("r"), F.expr("k.source <=> r.source AND k.range = r.range"))
            .groupBy("k.source", "key", "doc_id", "before", "rest")
            .agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
            .withColumn("before", F.col("before") + F.coalesce(
                F.sum("words").over(before.orderBy("key", "doc_id")), F.lit(0)))
            .where("before <= rest AND rest < before + words")
            .select("source", F.col("key").alias("cut_key"), F.col("doc_id").alias("cut_id"),
                    F.expr("(rest - before) div rows").alias("cut_words")))
    return (targets.alias("t").join(cuts.alias("c"), F.expr("t.source <=> c.source"), "left")
            .select("t.source", "source_size", "target", "epochs", "cut_key", "cut_id", "cut_words"))


def _part(doc_id: Column, seed: int) -> tuple[Column, Column]:
    """Whether a document lies before its source's cut, and whether it holds the cut."""
    key = _key(doc_id, seed)
    at_cut = F.coalesce((key == F.col("cut_key")) & doc_id.eqNullSafe(F.col("cut_id")), F.lit(False))
    earlier = (key < F.col("cut_key")) | ((key == F.col("cut_key")) & F.coalesce(doc_id < F.col("cut_id"), doc_id.isNull()))
    return F.coalesce(earlier, F.lit(False)) & ~at_cut, at_cut


def mix_report(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How many words the mix takes of every document.

    ``docs`` has ``doc_id, text, source``. Returns per row ``doc_id, size,
    source_size, target, taken``; repeats count in ``taken``, which stays within
    twice the size. Rows that repeat an id share one place in the order; null ids,
    texts and sources are ordinary values, and a source without words gives none.
    """
    sizes = stage_table(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    # As a stored table the plan has a known size, so Spark joins it without moving the rows of a source.
    plan = stage_table(mixing_plan(sizes, seed), "plan")
    earlier, at_cut = _part(F.col("d.doc_id"), seed)
    last = F.when(earlier, F.col("size")).when(at_cut, F.least("size", "cut_words")).otherwise(0)
    return (sizes.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("epochs") + last).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, columns unchanged.

    The document in which a source's budget ends gives its first words only in that
    epoch. Texts are read once for their sizes and once for the result, never moved.
    """
    sizes = stage_table(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    plan = stage_table(mixing_plan(sizes, seed), "plan")
    earlier, at_cut = _part(F.col("d.doc_id"), seed)
    cut = F.when(at_cut & (F.col("p.cut_words") > 0), F.col("p.cut_words")).cast("long")
    copies = F.array_repeat(F.lit(None).cast("long"), (F.col("p.epochs") + earlier.cast("int")).cast("int"))
    opening = F.expr(r"array_join(slice(regexp_extract_all(text, '[\\x20\\x09-\\x0D]*[^\\x20\\x09-\\x0D]+', 0), "
                     "1, CAST(__words AS INT)), '')")
    taken = (docs.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source"))
             .select("d.*", F.explode(F.when(cut.isNull(), copies).otherwise(F.concat(copies, F.array(cut))))
                     .alias("__words"))
             .withColumn("text", F.when(F.col("__words").isNull(), F.col("text")).otherwise(opening)))
    if "n_chars" in docs.columns:
        taken = taken.withColumn("n_chars", F.when(F.col("__words").isNull(), F.col("n_chars"))
                                 .otherwise(F.length("text").cast("long")))
    return taken.drop("__words")
