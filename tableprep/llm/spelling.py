"""Words grouped with their spelling variants.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  All prefixes of the vocabulary are the nodes of a trie, all suffixes
those of a trie of reversed words, and both are numbered.  A word cut at some
place is a pair of node numbers, and so is a word that skips the character there:

* two words that skip a character and give the same pair differ in that character;
* a word that skips one and a word cut in two that give the same pair differ by it.

Joining equal pairs thus finds exactly the near words.  At most one word for each
character of the alphabet shares a pair, however large the vocabulary is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.session import cut_lineage, shuffled

# Latin letters with and without accents, as a Java regular expression.
LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_words(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, word)`` for every run of letters in every text, A-Z lower-cased.
    Null and empty texts have none."""
    words = docs.select(F.col(key), F.explode(F.regexp_extract_all(F.col(text), F.lit(LETTERS), 0)).alias("word"))
    plain = F.octet_length("word") == F.length("word")
    return words.withColumn("word", F.when(plain, F.lower("word")).otherwise(
        F.translate("word", CAPITALS, CAPITALS.lower())))


def spelling_variants(words: DataFrame, min_chars: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every distinct word of the column ``word`` with the form it is a variant of.

    ``words`` has one row for each occurrence; nulls and other columns are
    ignored.  Words under ``min_chars`` characters or ``min_count`` occurrences
    are left out.  Returns word, form, root, n (occurrences), n_near (near words)
    and form_n.  ``form`` is the most frequent near word (among equals the first
    in code-point order) if it occurs at least ``ratio`` times as often, else
    null; ``root`` is what following forms leads to, the word itself without one.
    """
    counted = cut_lineage(words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
                          .where(F.col("n") >= min_count), "vocabulary")
    near = near_words(counted)
    best = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best"))
    found = cut_lineage(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), best["word"].alias("form"),
        (-best["less"]).alias("form_n")), "near-words")
    roots = follow(found.where("form is not null").select("word", F.col("form").alias("root")))
    return (found.join(shuffled(roots), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _numbered(parts: DataFrame, name: str) -> DataFrame:
    """The nodes of a trie, given by all strings that lead to one; written, so
    that their numbers stay and the strings most words share can be split in joins."""
    return shuffled(cut_lineage(parts.distinct().withColumn(f"{name}_node", F.monotonically_increasing_id()), f"{name}-nodes"))


def word_pairs(vocabulary: DataFrame) -> DataFrame:
    """Every word at every place as a pair of trie nodes: word, n, prefix_node,
    suffix_node, skips (a character is left out between the two) and first (it
    is the first of a run of equal characters, all of which give the same word
    when left out)."""
    word, length = F.col("word"), F.length("word")

    def cut(at: Column, skipped: int, first: Column) -> Column:
        return F.struct(word.substr(F.lit(1), at).alias("prefix"), word.substr(at + 1 + skipped, length).alias("suffix"),
                        F.lit(skipped == 1).alias("skips"), first.alias("first"))

    whole = F.transform(F.sequence(F.lit(0), length), lambda at: cut(at, 0, F.lit(False)))
    skipping = F.transform(F.sequence(F.lit(0), length - 1), lambda at: cut(
        at, 1, (at == 0) | (word.substr(at, F.lit(1)) != word.substr(at + 1, F.lit(1)))))
    cuts = vocabulary.select("word", "n", F.inline(F.concat(whole, skipping)))
    for side in ("prefix", "suffix"):
        cuts = cuts.join(_numbered(vocabulary.select(F.inline(whole)).select(side), side), side)
    return cuts.select("word", "n", "prefix_node", "suffix_node", "skips", "first")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word of ``vocabulary(word, n)`` with near words their number
    ``n_near`` and the ``best`` one: ``less`` (its n, negative) and ``word``."""
    member = F.struct((-F.col("n")).alias("less"), "word", "skips", "first")
    groups = (word_pairs(vocabulary).groupBy("prefix_node", "suffix_node")
              .agg(F.sort_array(F.collect_list(member)).alias("members")).where(F.size("members") > 1))

    def others(one: Column) -> Column:
        return F.filter("members", lambda other: (one["word"] != other["word"]) & (
            (one["skips"] & other["skips"]) | F.when(one["skips"], one["first"]).otherwise(other["first"])))

    near = groups.select(F.inline(F.transform("members", lambda one: F.struct(
        one["word"].alias("word"), others(one).alias("others"))))).where(F.size("others") > 0)
    first = F.struct(F.col("others")[0]["less"].alias("less"), F.col("others")[0]["word"].alias("word"))
    return near.groupBy("word").agg(F.sum(F.size("others")).alias("n_near"), F.min(first).alias("best"))


def follow(links: DataFrame) -> DataFrame:
    """``links(word, root)`` with each root replaced by where its own link leads,
    and so on to the end.  Each step doubles the distance, so that a few are
    enough; links must not lead in a circle."""
    while True:
        links = cut_lineage(links, "word-forms")
        onwards = links.select(F.col("word").alias("root"), F.col("root").alias("onwards"))
        moved = links.join(shuffled(onwards), "root", "left")
        if moved.where("onwards is not null").isEmpty():
            return links
        links = moved.select("word", F.coalesce("onwards", "root").alias("root"))
