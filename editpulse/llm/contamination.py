"""Find passages of benchmark items in documents with a positional inverted index.

The index lists, for each term of the benchmark, the positions at which documents have it. A phrase
is looked up from its rarest term: each of that term's postings, less the term's place in the phrase,
is a possible start. The lists of further terms, each shifted by its own place, then leave only the
starts at which all terms meet. Common words, whose lists are the longest, are only read for the few
documents that are still in question.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.llm.strings import lower_ascii
from editpulse.llm.tables import read_documents, stored

WINDOW_WORDS = 10
# In a near match, each word may be so many places away from where the phrase has it.
SLACK = 1
# ASCII characters other than digits and letters separate words; all others belong to them.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A text is split with a separator put at both ends, so the empty term stands at position 0 and behind the
# last word, which has position n. As a term of its own it tells the number of words.
END = -1


def terms(text: Column) -> Column:
    """The words of a text with A-Z in lower case, between two empty ones; null has no words."""
    return F.split(F.concat(F.lit(" "), lower_ascii(F.coalesce(text, F.lit(""))), F.lit(" ")), SEPARATORS)


def phrases(items: DataFrame, size: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """(phrase, words) of all different windows of ``size`` words, and (phrase, item_id) of the items that have them.

    An item of fewer words is one window; one without words has none.
    """
    words = items.select("item_id", F.filter(terms(F.col("text")), lambda w: w != "").alias("words")).where("size(words) > 0")
    windows = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1))), lambda i: F.slice("words", i, size))
    windows = words.select("item_id", F.explode(windows).alias("words")).distinct()
    different = stored(windows.select("words").distinct().withColumn("phrase", F.monotonically_increasing_id()), "phrases")
    return different, stored(windows.join(different, "words").select("phrase", "item_id"), "phrase-items")


def index_documents(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The stored index: (term, row, doc_id, pos) for each place where a row of ``docs`` has a term of ``vocabulary`` (word, term).

    Each row of ``docs`` is a text of its own, even if it repeats a doc_id. Files are sorted by term, so
    looking up a few terms skips most of them.
    """
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    places = numbered.select("doc_id", "row", F.posexplode(terms(F.col("text"))).alias("pos", "word"))
    postings = places.join(vocabulary, "word").select("term", "row", "doc_id", "pos")
    return stored(postings.sortWithinPartitions("term", "row", "pos"), "postings")


def find_phrases(index: DataFrame, parts: DataFrame, slack: int = SLACK) -> DataFrame:
    """(row, start, phrase, size, exact) of each place where all terms of a phrase meet.

    ``parts`` has (phrase, size, place, term) for each word of each phrase. In an exact match, every term is
    in its place; in the others, at most ``slack`` places from it, as seen from the phrase's rarest term.
    """
    frequency = index.groupBy("term").agg(F.count("*").alias("postings"))
    rarest_first = Window.partitionBy("phrase").orderBy("postings", "place")
    known = parts.join(frequency, "term").withColumn("rank", F.row_number().over(rarest_first))
    complete = F.count("*").over(Window.partitionBy("phrase")) == F.col("size")
    parts = stored(known.withColumn("complete", complete).where("complete").drop("complete", "postings"), "phrase-terms")

    rarest = parts.where("rank = 1")
    start = (F.col("pos") - F.col("place")).alias("start")
    found = index.join(rarest, "term").select("row", start, "phrase", "size", F.lit(True).alias("exact"))
    second = parts.where("rank = 2")
    lists = index.join(second.select("term").distinct(), "term", "left_semi")
    found = stored(_narrow(found, second, lists, 1, 2, slack), "matches")
    # Stored for its true size: only then does Spark see whether it is small enough to leave the index unshuffled.
    in_question = stored(found.where("size > 2").select("row").distinct(), "in-question")
    return stored(_narrow(found, parts.where("rank > 2"), index.join(in_question, "row", "left_semi"), 2, None, slack), "matches")


def _narrow(found: DataFrame, parts: DataFrame, lists: DataFrame, met: int, upto: int | None, slack: int) -> DataFrame:
    """The matches in ``found`` that also have the terms in ``parts`` where they belong.

    The ``met`` rarest terms of each phrase are met already; ``parts`` has those after them, ``upto`` a rank or all.
    """
    place = F.expr("shiftleft(1L, place)")
    expected = (
        found.where(F.col("size") > met)
        .join(parts.drop("size"), "phrase")
        .select("row", "start", "phrase", "size", "exact", "term", place.alias("place"), (F.col("start") + F.col("place")).alias("at"))
        .withColumn("off", F.explode(F.array(*[F.lit(x) for x in range(-slack, slack + 1)])))
        .withColumn("pos", F.col("at") + F.col("off"))
    )
    # One bit for each place of the phrase: those where the term was found, and where it was found exactly.
    near = F.bit_count(F.bit_or("place"))
    exact = F.bit_count(F.bit_or(F.when(F.col("off") == 0, F.col("place")).otherwise(F.lit(0).cast("long"))))
    narrowed = (
        expected.join(lists.select("row", "pos", "term"), ["row", "pos", "term"])
        .groupBy("row", "start", "phrase", "size", "exact")
        .agg(near.alias("near_terms"), exact.alias("exact_terms"))
        .where(F.col("near_terms") == (F.col("size") if upto is None else F.lit(upto)) - met)
        .withColumn("exact", F.col("exact") & (F.col("exact_terms") == F.col("near_terms")))
    )
    return narrowed.select("row", "start", "phrase", "size", "exact").unionByName(found.where(F.col("size") <= met))


def benchmark_contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, slack: int = SLACK) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): which ``items`` (item_id, text) it has passages of.

    doc_id; n_words; n_hit, its words inside windows of ``size`` words that an item has, too; n_items and
    items_sha256, how many and which items these are; contaminated; n_near_items, the items of which it has a
    window whose words may each be ``slack`` places off. Null and empty texts have no words and are clean.
    Rows that repeat a doc_id are looked at one by one. Items that repeat an item_id count once, and a null
    item_id counts as an empty one.
    """
    windows, owners = phrases(items, size)
    places = windows.select("phrase", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    words = places.select("word").distinct().withColumn("term", F.monotonically_increasing_id())
    end = docs.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(END).cast("long").alias("term"))
    vocabulary = stored(words.unionByName(end), "vocabulary")
    index = index_documents(docs, vocabulary)
    matches = find_phrases(index.where(F.col("term") != END), places.join(vocabulary, "word").drop("word"), slack)

    hit = matches.where("exact").select("row", F.explode(F.expr("sequence(start, start + size - 1)")).alias("pos")).distinct()
    hits = hit.groupBy("row").agg(F.count("*").alias("n_hit"))
    item = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item")
    met = matches.groupBy("row", "phrase").agg(F.max("exact").alias("exact")).join(owners, "phrase")
    met = met.groupBy("row", item).agg(F.max("exact").alias("exact"))
    exact_items = F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("item")))).alias("items")
    found = met.groupBy("row").agg(F.count("*").alias("n_near_items"), exact_items)

    n_words = (F.max("pos") - 1).cast("long").alias("n_words")
    texts = index.where(F.col("term") == END).groupBy("row").agg(F.first("doc_id").alias("doc_id"), n_words)
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return texts.join(hits, "row", "left").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have passages of which benchmark items, over the whole documents and benchmark tables."""
    return benchmark_contamination(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
