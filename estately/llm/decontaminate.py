"""Benchmark passages in documents, found with spaced seeds and verified word by word.

A seed is a fixed mask over neighbouring words: some positions count, the others may hold any
word, so a passage is found although single words of it were replaced. Seeds of the benchmark
are joined with those at every word of every document. Each hit fixes how the two texts lie
against each other; there they are compared word by word, and a stretch counts as a copy if
it is long enough and most of its words agree.

Only DataFrame functions are used, so all work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.llm.tables import written
from estately.plans.common import load

#: Word positions of each mask that must agree. Of 13 words in a row any two may be replaced:
#: one of the masks still fits at one of the words.
MASKS = ((0, 1, 2, 3, 6, 7), (0, 1, 3, 5, 6, 7))
#: The masks for windows of fewer than 13 words. From 10 words on any two may be replaced, from
#: 5 words on any one: three, or two, runs of three words lie side by side, and of 5 words the
#: second mask fits around the middle one.
SHORT_MASKS = ((0, 1, 2), (0, 1, 3))
#: Fewest words of a window that ``MASKS`` are enough for.
LONG_WINDOW = 13
#: The masks of each length of window: fewest words, most words and masks.
WINDOWS = ((LONG_WINDOW, 1 << 30, MASKS), (3, LONG_WINDOW - 1, SHORT_MASKS), (2, 2, ((0, 1),)), (1, 1, ((0,),)))
#: Words of the window that must agree; a shorter item is compared whole.
MIN_WORDS = 13
#: Least share of the words of a window that agree.
MIN_AGREEMENT = 0.8
#: Most benchmark seeds that are sent to every executor; more are joined by a shuffle.
MAX_BROADCAST_SEEDS = 1_000_000


#: Scripts that don't put spaces between words: Thai and Lao, Burmese, Khmer, Japanese kana, and
#: Chinese characters with their extensions. The first range passes over other texts quickly.
_UNSPACED = (r"(?=[\x{E00}-\x{3FFFF}])"
             r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
             r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]")


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, in lower case and without punctuation; null has none.

    In scripts without spaces every character is a word.
    """
    # each step is used once: Spark would work out a shared one again for every use
    apart = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _UNSPACED, " $0 ")
    bare = F.trim(F.regexp_replace(apart, r"[\p{Punct}\x00-\x20]+", " "))
    return F.transform(F.array_remove(F.split(bare, " "), ""), lambda w: F.xxhash64(w))


def _seeds(words: Column, masks) -> Column:
    """The seeds at every word, those of the first mask first, then those of the next."""
    def seeds(number: int, mask) -> Column:
        return F.transform(words, lambda _, i: F.xxhash64(
            F.lit(number), *(F.get(words, i + F.lit(k)) for k in mask)))

    return F.concat(*(seeds(number, mask) for number, mask in enumerate(masks)))


def _best_window(same: Column, width: Column) -> Column:
    """The most agreeing words in a window of ``width`` words."""
    count = lambda part: F.aggregate(part, F.lit(0), lambda n, x: n + x.cast("int"))
    starts = F.sequence(F.lit(1), F.greatest(F.size(same) - width + 1, F.lit(1)))
    return F.array_max(F.transform(starts, lambda i: count(F.slice(same, i, width))))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                       item_id: str = "item_id", text: str = "text",
                       min_words: int = MIN_WORDS,
                       min_agreement: float = MIN_AGREEMENT) -> DataFrame:
    """One row ``doc_id, item_id, n_item_words, n_matched`` per document and benchmark item
    that it holds a copy of.

    A copy is a window of ``min_words`` words, or a whole shorter item, of which the share
    ``min_agreement`` agrees word by word. ``n_matched`` is the number of agreeing words where
    the item fits the document best. Documents without an id are not reported; rows that
    repeat an id are reported as one. No item with a word is left out: one of a single word is
    found wherever the word occurs. Null and wordless texts hold nothing.
    """
    items = written(
        benchmark.select(F.col(item_id).alias("item_id"), word_hashes(F.col(text)).alias("item"))
        .where(F.size("item") > 0)
        .select("item_id", "item", F.xxhash64("item").alias("key")), "items")
    window = F.least(F.size("item"), F.lit(min_words))
    lengths = [row.n for row in items.select(window.alias("n")).distinct().collect()]
    used = [(least, most, mask) for least, most, group in WINDOWS for mask in group
            if any(least <= n <= most for n in lengths)] or [(1, 1, (0,))]
    masks = [mask for *_, mask in used]
    of_mask = lambda values: F.get(F.array(*map(F.lit, values)), F.col("mask"))
    wanted = written(
        items.select("key", "item", F.posexplode(_seeds(F.col("item"), masks)).alias("p", "seed"))
        .select("key", "seed", (F.col("p") % F.size("item")).alias("at"), F.size("item").alias("n"),
                window.alias("window"), F.floor(F.col("p") / F.size("item")).cast("int").alias("mask"))
        .where((F.col("at") + of_mask([mask[-1] + 1 for mask in masks]) <= F.col("n"))
               & F.col("window").between(of_mask([x[0] for x in used]), of_mask([x[1] for x in used])))
        .select("seed", "key", "at", "n").distinct(), "seeds")
    few = wanted.count() <= MAX_BROADCAST_SEEDS

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")) \
        .where("doc_id is not null")
    hits = (docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
            .select("doc_id", F.size("words").alias("size"),
                    F.posexplode(_seeds(F.col("words"), masks)).alias("p", "seed"))
            .join(F.broadcast(wanted) if few else wanted, "seed")
            .select("doc_id", "key", "n", (F.col("p") % F.col("size") - F.col("at")).alias("shift"))
            .distinct())
    hits = written(hits.groupBy("doc_id").agg(F.collect_list(F.struct("key", "n", "shift")).alias("hits")),
                   "hits")

    words = F.col("words")
    beside = (docs.join(hits, "doc_id").select("doc_id", "hits", word_hashes(F.col("text")).alias("words"))
              .select("doc_id", F.explode(F.transform("hits", lambda h: F.struct(
                  h["key"].alias("key"), h["shift"].alias("shift"),
                  F.slice(words, F.greatest(h["shift"], F.lit(0)) + 1, h["n"]).alias("part"))))
                  .alias("h")).select("doc_id", "h.*"))
    start = F.greatest(-F.col("shift"), F.lit(0)) + 1
    same = F.zip_with("part", F.slice("item", start, F.size("item")),
                      lambda a, b: F.coalesce(a == b, F.lit(False)))
    width = F.least(F.size("item"), F.lit(min_words))
    return (beside.join(items, "key").withColumn("same", same)
            .where(_best_window(F.col("same"), width) >= min_agreement * width)
            .groupBy("doc_id", "item_id", F.size("item").alias("n_item_words"))
            .agg(F.max(F.size(F.filter("same", lambda x: x))).alias("n_matched")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """The rows of ``docs`` without a copy of a benchmark passage, columns unchanged.

    Rows are told apart by id and text, so those without an id or with a repeated one are judged
    by their own text.
    """
    key = "_row"
    while key in docs.columns:
        key += "_"
    keyed = docs.withColumn(key, F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text")))
    found = benchmark_overlaps(keyed, benchmark, key, text=text)
    return keyed.join(found.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti") \
        .select(docs.columns)


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a copy of a benchmark item, with the item."""
    return benchmark_overlaps(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
