"""Fingerprints of documents that survive edits, from the words behind common words.

Articles, prepositions and the like are spread evenly through running text but
are rare in menus and lists.  Each of them anchors a chain of the content words
that follow it.  The hashes of a text's chains are its fingerprint: an edit
changes only the chains around it.  Two fingerprints are as alike as the Jaccard
similarity of their sets; sets whose sizes lie too far apart are never compared.

Everything here is a column expression, so Spark runs it without Python.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHAIN = 3  # content words in a chain

#: Common words of English, German, French and Spanish that anchor a chain.
ANCHORS = sorted(set("""
a an and are as at be been but by for from had has have he her his in is it its not of on or that the their they this
to was were which with
am auf aus bei das dem den der des die ein eine einem einen einer es für im ist mit nicht sich sie sind und von war zu
au aux avec ce cette dans de du elle en est et il la le les leur ne par pas plus pour que qui sa se son sur un une
al con como del el era los las lo más no para pero por se su sus una y
""".split()))


def _signature(text: Column) -> Column:
    return F.hash(text)


def chain_signatures(text: Column, chain: int = CHAIN) -> Column:
    """The sorted distinct hashes of a text's chains, ``array<int>``; never empty.

    Case and punctuation don't matter.  The start of a text is an anchor too; a
    text without content words is one chain as it stands.  Null is an empty text.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    # An anchor shrinks to a star before the next content word.
    marked = F.array_join(F.transform(words, lambda w: F.when(w.isin(ANCHORS), "*").otherwise(w)), " ")
    content = F.split(F.concat(F.lit("*"), F.replace(marked, F.lit("* "), F.lit("*"))), " ")

    def chains(parts: Column) -> Column:
        # Passing the words through a one-element array evaluates them once.
        return F.transform(parts, lambda word, i: F.when(word.startswith("*"), F.translate(
            F.concat_ws(" ", word, *[F.get(parts, i + k) for k in range(1, chain)]), "*", "")))

    found = F.flatten(F.transform(F.array(content), chains))
    hashes = F.transform(F.filter(found, lambda c: c.isNotNull() & (c != "")), _signature)
    distinct = F.transform(F.array(hashes), lambda h: F.when(F.size(h) > 0, F.sort_array(F.array_distinct(h)))
                           .otherwise(F.array(_signature(text))))
    return F.get(distinct, 0)


def fingerprint_text(signatures: Column) -> Column:
    """Signatures as one string of eight hexadecimal digits each."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(
        F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.05) -> Column:
    """Jaccard similarity of two signature sets; 0.0 where it is below ``least``.

    Sets are partitioned by size.  Those whose partitions don't touch can't reach
    ``least`` and are not compared.
    """
    def partition(signatures: Column) -> Column:
        return F.floor(F.log(F.size(signatures).cast("double")) / log(1 / least))

    shared = F.size(F.array_intersect(a, b))
    alike = shared / (F.size(a) + F.size(b) - shared)
    near = F.abs(partition(a) - partition(b)) <= 1
    return F.when(near, F.transform(F.array(alike), lambda s: F.when(s >= least, s).otherwise(0.0))[0]).otherwise(0.0)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``signatures`` and ``fingerprint``; equal texts have equal fingerprints.

    Every row is kept with its columns, except that columns of these two names are
    replaced.  Null texts are empty ones.
    """
    marked = docs.withColumn("signatures", chain_signatures(F.col("text")))
    return marked.withColumn("fingerprint", fingerprint_text(F.col("signatures")))
