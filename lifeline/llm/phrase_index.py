"""Find passages of a benchmark in a corpus with a positional inverted index.

The index has a posting for each word of the corpus: the word, its document and
its position.  Each file of it indexes the documents of one partition, in word
order.  So no posting moves while it is built, and the postings of a
very common word are spread over all files.  A phrase is looked up from its rarest word.  The
postings of that word, moved back by its place in the phrase, are the places
where the phrase may start.  They are intersected with the moved postings of the
second rarest word, and what is left with those of all its words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifeline.llm.workspace import Workspace, is_small, sent_if_small

WINDOW_WORDS = 10
# Everything in ASCII but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased, between an empty first and an
    empty last entry."""
    lower = F.translate(text.cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    return F.split(F.concat(F.lit(" "), lower, F.lit(" ")), BETWEEN_WORDS)


def build_index(docs: DataFrame, work: Workspace) -> DataFrame:
    """Write the index of ``docs`` (doc_id, text; other columns are ignored) as
    table ``index`` of ``work`` and return it as read back.

    A posting has ``term``, ``doc`` (a key of the row, so repeated doc_ids stay
    apart) and ``pos`` from 0.  Each document also has a closing entry without
    term: its ``pos`` is the number of words and only it has the doc_id.  NULL
    has no words.
    """
    numbered = docs.select(F.col("doc_id").cast("long"), words_of(F.coalesce("text", F.lit(""))).alias("words"),
                           F.monotonically_increasing_id().alias("doc"))
    postings = numbered.select("doc", "doc_id", F.size("words").alias("n"), F.posexplode("words").alias("pos", "term")) \
        .where("pos > 0")
    last = F.col("pos") == F.col("n") - 1
    postings = postings.select(F.when(~last, F.col("term")).alias("term"), "doc", (F.col("pos") - 1).alias("pos"),
                               F.when(last, F.col("doc_id")).alias("doc_id"))
    return work.save(postings.sortWithinPartitions("term"), "index")


def indexed_documents(index: DataFrame) -> DataFrame:
    """(doc, doc_id, n_words) of every document."""
    return index.where("term IS NULL").select("doc", "doc_id", F.col("pos").alias("n_words"))


def cut_windows(items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, phrase) for every run of ``length`` words in ``items``
    (item_id, text); an item with fewer words is one phrase, one without words
    gives none.  A phrase is its words joined by spaces."""
    inner = F.slice("words", 2, F.size("words") - 2)
    words = items.select("item_id", words_of(F.coalesce("text", F.lit(""))).alias("words")) \
        .select("item_id", inner.alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return words.select("item_id", "words", F.explode(starts).alias("at")) \
        .select("item_id", F.array_join(F.slice("words", F.col("at"), length), " ").alias("phrase")).distinct()


def _ranked_slots(phrases: DataFrame, index: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """(slots, numbers): ``numbers`` numbers the different phrases; ``slots`` has
    (number, n_slots, offset, term, rank) for each place of each phrase whose words all
    occur in the index.  Rank 1 is the rarest word."""
    numbers = work.save(phrases.select("phrase").distinct()
                        .select("phrase", F.monotonically_increasing_id().alias("number")), "numbers")
    slots = numbers.withColumn("words", F.split("phrase", " ")) \
        .select("number", F.size("words").alias("n_slots"), F.posexplode("words").alias("offset", "term"))
    terms = work.save(slots.select("term").distinct(), "terms")
    counts = index.join(sent_if_small(terms), "term", "left_semi").groupBy("term").agg(F.count("*").alias("n_term"))
    by_phrase = Window.partitionBy("number")
    ranked = slots.join(work.save(counts, "term-counts"), "term") \
        .withColumn("present", F.count("*").over(by_phrase)) \
        .withColumn("rank", F.row_number().over(by_phrase.orderBy("n_term", "offset"))) \
        .where("present = n_slots").drop("present", "n_term")
    return work.save(ranked, "ranked-slots"), numbers


def _postings_for(places: DataFrame, index: DataFrame, work: Workspace, name: str) -> DataFrame:
    """The postings of the terms and documents in ``places``.  A list of terms or
    documents too long to send around is left out, since a join on both follows."""
    postings = index.where("term IS NOT NULL").select("term", "doc", "pos")
    for column in ("term", "doc"):
        wanted = work.save(places.select(column).distinct(), f"{name}-{column}")
        if is_small(wanted):
            postings = postings.join(F.broadcast(wanted), column, "left_semi")
    return postings


def find_phrases(index: DataFrame, phrases: DataFrame, work: Workspace) -> DataFrame:
    """(phrase, n_slots, doc, start) for every exact occurrence of ``phrases``
    (phrase: words joined by single spaces)."""
    slots, numbers = _ranked_slots(phrases, index, work)
    rarest = work.save(slots.where("rank = 1").select("number", "n_slots", "offset", "term"), "rarest")
    found = index.join(sent_if_small(rarest), "term") \
        .select("number", "n_slots", "doc", (F.col("pos") - F.col("offset")).alias("start")).where("start >= 0")
    found = work.save(found, "starts-1")
    for name, ranks in (("starts-2", F.lit(2)), ("starts-all", F.col("n_slots"))):
        asked = work.save(slots.where(F.col("rank") <= ranks).select("number", "offset", "term"), f"{name}-slots")
        places = found.join(sent_if_small(asked), "number") \
            .select("number", "n_slots", "doc", "start", (F.col("start") + F.col("offset")).alias("pos"), "term")
        places = work.save(places, f"{name}-places")
        found = places.join(_postings_for(places, index, work, name), ["doc", "pos", "term"]) \
            .groupBy("number", "n_slots", "doc", "start").agg(F.count("*").alias("met")) \
            .where(F.col("met") == F.least(ranks, "n_slots")).drop("met")
        found = work.save(found, name)
        work.drop(f"{name}-places")
    return found.join(sent_if_small(numbers), "number").select("phrase", "n_slots", "doc", "start")


def find_near(index: DataFrame, phrases: DataFrame, within: int, work: Workspace) -> DataFrame:
    """(phrase, doc, start, end) for stretches of at most ``within`` words that
    hold all words of a phrase in any order: the shortest one, and of these the first,
    around each posting of the phrase's rarest word.

    The postings near it are found by cells of ``within`` positions, so a group
    never holds more than three cells.
    """
    slots, numbers = _ranked_slots(phrases, index, work)
    terms = slots.join(numbers, "number").groupBy("phrase", "term").agg(F.min("rank").alias("rank"))
    asked = terms.join(terms.groupBy("phrase").agg(F.count("*").alias("n_terms")), "phrase")
    cell = F.floor(F.col("pos") / within)
    anchors = index.join(asked.where("rank = 1"), "term") \
        .select("phrase", "n_terms", "doc", F.col("pos").alias("anchor"),
                F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"))
    near = anchors.join(terms.select("phrase", "term"), "phrase") \
        .join(index.select("term", "doc", "pos", cell.alias("cell")), ["doc", "cell", "term"]) \
        .groupBy("phrase", "n_terms", "doc", "anchor") \
        .agg(F.array_sort(F.collect_list(F.struct("pos", "term"))).alias("near"))

    def stretch(first):
        """From ``first`` to the earliest place where no word is missing."""
        rest = F.filter("near", lambda p: (p["pos"] >= first["pos"]) & (p["pos"] < first["pos"] + within))
        ends = F.transform(F.array_distinct(F.transform(rest, lambda p: p["term"])), lambda term: F.array_min(
            F.transform(F.filter(rest, lambda p: p["term"] == term), lambda p: p["pos"])))
        end = F.greatest(F.array_max(ends), F.col("anchor"))
        return F.when((F.size(ends) == F.col("n_terms")) & (first["pos"] <= F.col("anchor"))
                      & (end < first["pos"] + within),
                      F.struct((end - first["pos"]).alias("size"), first["pos"].alias("start"), end.alias("end")))

    best = near.select("phrase", "doc", F.array_min(F.transform("near", stretch)).alias("best"))
    return best.where("best IS NOT NULL").select("phrase", "doc", "best.start", "best.end").distinct()


def benchmark_overlap(docs: DataFrame, items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """For every row of ``docs`` (doc_id, text) what it shares with ``items``
    (item_id, text): ``n_words``, ``n_hit`` (its words inside a shared run of
    ``length`` words, or inside a whole shorter item), ``spans`` (start and end
    of each stretch of such words) and ``items`` (ids of the items found, as
    sorted strings; an item without id marks words but is not listed).

    NULL and empty texts have no words.  Repeated rows are judged each; rows
    that repeat an item_id are one item.  Without items or documents the
    result has no hits or no rows.
    """
    work = Workspace(docs.sparkSession, "benchmark-overlap")
    index = build_index(docs, work)
    windows = work.save(cut_windows(items, length), "windows")
    found = work.save(find_phrases(index, windows, work), "found")

    # A span starts where no earlier occurrence reaches.
    ordered = Window.partitionBy("doc").orderBy("start", "end")
    reach = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    spans = found.select("doc", "start", (F.col("start") + F.col("n_slots")).alias("end")).distinct() \
        .withColumn("opens", F.when(F.coalesce(reach < F.col("start"), F.lit(True)), 1).otherwise(0)) \
        .withColumn("span", F.sum("opens").over(ordered)) \
        .groupBy("doc", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    hits = spans.groupBy("doc").agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"),
                                    F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    held = found.select("doc", "phrase").distinct().join(windows, "phrase") \
        .groupBy("doc").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    result = indexed_documents(index).join(hits, "doc", "left").join(held, "doc", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    result = work.save(result, "result")
    work.keep_only("result")
    return result


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each row of ``documents`` shares with the ``benchmark`` table."""
    found = benchmark_overlap(spark.read.parquet(f"{base_dir}/documents.parquet"),
                              spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")
