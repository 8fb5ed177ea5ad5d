"""Tokens, n-grams, vocabulary and TF-IDF in long form.

A participant document is its messages joined by one space, so its tokens
are the tokens of its messages in order.  They are gathered per run of
``CHUNK_MESSAGES`` positions, whose terms are counted on the spot.  Nearly every
document is one run, so only texts are shuffled, never their many terms.  In
longer documents one more bigram joins the last and first tokens of neighbouring
runs, and the counts of all runs are added up: a very long dialog is spread
over many tasks.

The vocabulary holds at most ``max_features`` terms (40,000 by default).
That bound is what allows it to be sent to the documents, whose terms are then
weighted where they lie, and it bounds each document's TF-IDF row, which is kept
as one sorted array.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsift.functions.columns import PARTICIPANT_KEY

# Messages per run whose terms are counted together.
CHUNK_MESSAGES = 8192

# A token: a maximal run of two or more letters, digits or underscores, in
# any script, found after Unicode lower-casing.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

DEFAULT_MIN_DF = 2
DEFAULT_MAX_FEATURES = 40000
# Largest vocabulary that the TF-IDF join broadcasts; larger ones shuffle.
BROADCAST_VOCABULARY_LIMIT = 200000


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a text (NULL text gives no tokens)."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def bigrams(toks: Column) -> Column:
    """Adjacent token pairs joined by one space."""
    n = F.greatest(F.size(toks) - 1, F.lit(0))
    return F.zip_with(F.slice(toks, 1, n), F.slice(toks, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))


def terms(toks: Column) -> Column:
    """Unigrams followed by bigrams."""
    return F.concat(toks, bigrams(toks))


def _counted(items: Column) -> Column:
    """The distinct strings of an array as structs (term, count), in order."""
    def lengths(ordered: Column) -> Column:
        starts = F.filter(F.transform(ordered, lambda x, i: F.when((i == 0) | (x != F.get(ordered, i - 1)), i)),
                          lambda i: i.isNotNull())
        return F.transform(F.array(starts), lambda at: F.zip_with(
            at, F.concat(F.slice(at, 2, F.size(at)), F.array(F.size(ordered))),
            lambda i, end: F.struct(F.get(ordered, i).alias("term"), (end - i).cast("bigint").alias("count"))))[0]

    # Bound to a lambda's variable, the array is sorted once and not for every element.  The
    # slice is one longer than the starts when there are none.
    found = F.transform(F.array(F.sort_array(items)), lengths)[0]
    return F.filter(found, lambda e: e["term"].isNotNull())


def by_length(messages: DataFrame, key=PARTICIPANT_KEY, order: str | Column = "pos") -> tuple[DataFrame, DataFrame]:
    """Messages of keys that have all of theirs in the first ``CHUNK_MESSAGES`` positions, and those of all other keys.

    One task can take a whole document of the first kind.
    """
    order = F.col(order) if isinstance(order, str) else order
    outside = ~F.floor(order / F.lit(CHUNK_MESSAGES)).eqNullSafe(F.lit(0))
    # Such a dialog has more than CHUNK_MESSAGES positions, so their keys are few enough to broadcast.
    longer = F.broadcast(messages.filter(outside).select(*[F.col(k).alias(f"_long_{k}") for k in key]).distinct())
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_long_{k}")) for k in key])
    return messages.join(longer, same, "left_anti"), messages.join(longer, same, "left_semi")


def message_terms(messages: DataFrame, key=PARTICIPANT_KEY, order: str | Column = "pos",
                  text: str = "text", chunk: Column | None = None, copies: bool = False) -> DataFrame:
    """(key..., terms, whole) of the documents formed by joining each key's message texts in ``order``
    order with one space.

    ``terms`` is an array of (term, count).  A document has one row, which is ``whole``, or several that
    share no term.
    ``chunk`` numbers bounded runs of messages that follow each other in that order; by default,
    runs of ``CHUNK_MESSAGES`` positions.  With ``copies``, a key's rows of equal order and text are one
    message, so repeated deliveries need no shuffle of their own.
    """
    gather = F.collect_set if copies else F.collect_list
    order = F.col(order) if isinstance(order, str) else order
    said = F.struct(order.alias("o"), F.coalesce(F.col(text), F.lit("")).alias("t"))

    def run_tokens(rows: DataFrame, *by: str) -> DataFrame:
        texts = F.array_sort(gather("_m")).getField("t")
        return rows.groupBy(*by).agg(texts.alias("_texts")).select(*by, tokens(F.array_join("_texts", " ")).alias("_t"))

    if chunk is not None:
        return _added_runs(run_tokens(messages.select(*key, chunk.alias("_chunk"), said.alias("_m")), *key, "_chunk"), key)

    short, longer = by_length(messages, key, order)
    whole = run_tokens(short.select(*key, said.alias("_m")), *key)
    runs = run_tokens(longer.select(*key, F.floor(order / F.lit(CHUNK_MESSAGES)).alias("_chunk"), said.alias("_m")),
                      *key, "_chunk")
    return whole.select(*key, _counted(terms(F.col("_t"))).alias("terms"), F.lit(True).alias("whole")) \
        .unionByName(_added_runs(runs, key))


def _added_runs(runs: DataFrame, key) -> DataFrame:
    """``message_terms`` of documents from the tokens ``_t`` of their runs."""
    inner = term_rows(runs.select(*key, _counted(terms(F.col("_t"))).alias("terms")), key)
    edges = runs.filter(F.size("_t") > 0).select(
        *key, "_chunk", F.col("_t")[0].alias("_first"), F.element_at("_t", -1).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(*key).orderBy("_chunk"))
    across = edges.select(*key, F.concat(before, F.lit(" "), F.col("_first")).alias("term"),
                          F.lit(1).cast("bigint").alias("count")).filter(F.col("term").isNotNull())
    added = inner.unionByName(across).groupBy(*key, "term").agg(F.sum("count").alias("count"))
    return added.select(*key, F.array(F.struct("term", "count")).alias("terms"), F.lit(False).alias("whole"))


def term_rows(documents: DataFrame, key=PARTICIPANT_KEY) -> DataFrame:
    """(key..., term, count) from the ``terms`` of documents."""
    # A plain inline would first be filtered by the size of the array, which counts all terms twice.
    return documents.select(*key, F.inline_outer("terms")).filter(F.col("term").isNotNull())


def single_terms(doc_terms: DataFrame, key=PARTICIPANT_KEY) -> DataFrame:
    """(key..., term, count) from such rows, or from those of ``message_terms``."""
    return term_rows(doc_terms, key) if "terms" in doc_terms.columns else doc_terms


def message_term_counts(messages: DataFrame, key=PARTICIPANT_KEY, order: str | Column = "pos",
                        text: str = "text", chunk: Column | None = None, copies: bool = False) -> DataFrame:
    """(key..., term, count) of the documents of ``message_terms``."""
    return term_rows(message_terms(messages, key, order, text, chunk, copies), key)


def text_term_counts(texts: DataFrame, key, text: str = "text", of=terms) -> DataFrame:
    """(key..., term, count) when each row's text is a whole document; ``of`` makes terms of its tokens."""
    # Texts meet by key before they are cut up: they are much smaller than their terms.
    documents = texts.groupBy(*key).agg(F.collect_list(text).alias("_texts"))
    found = F.flatten(F.transform("_texts", lambda t: of(tokens(t))))
    return term_rows(documents.select(*key, _counted(found).alias("terms")), key)


def fit_vocabulary(doc_terms: DataFrame, num_docs: int, min_df: int = DEFAULT_MIN_DF,
                   max_features: int = DEFAULT_MAX_FEATURES) -> DataFrame:
    """Terms in at least ``min_df`` documents, the ``max_features`` with the
    largest total count (ties to the smaller term in code-point order), with
    smoothed idf = ln((1 + N) / (1 + df)) + 1 and term_index numbering the
    kept terms in ascending term order.  ``doc_terms`` has (term, count) rows, or
    the ``terms`` of ``message_terms``.

    The cut is a distributed top-k (``TakeOrderedAndProject``); only the
    kept, bounded set is numbered in one partition.
    """
    stats = single_terms(doc_terms, []).groupBy("term").agg(
        F.count(F.lit(1)).cast("bigint").alias("df"), F.sum("count").cast("bigint").alias("tf"))
    kept = stats.filter(F.col("df") >= min_df).orderBy(F.col("tf").desc(), F.col("term").asc()) \
                .limit(max_features)
    idf = F.log((F.lit(1.0) + F.lit(float(num_docs))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    numbered = kept.withColumn("term_index", F.row_number().over(Window.orderBy("term")) - 1)
    return numbered.select("term", "df", "tf", idf.alias("idf"),
                           F.col("term_index").cast("bigint").alias("term_index"))


def _vocab_side(vocabulary: DataFrame, max_features: int | None, extra: DataFrame | None) -> DataFrame:
    """The vocabulary with its coefficients, if any, as one table to join."""
    v = vocabulary.select("term", "term_index", "idf")
    if extra is not None:
        v = v.join(extra, "term_index")
    if max_features is not None and max_features <= BROADCAST_VOCABULARY_LIMIT:
        return F.broadcast(v)
    return v


def _find_entries(batches: Iterator[pa.RecordBatch], vocabulary: pa.Table) -> Iterator[pa.RecordBatch]:
    """Documents with their vocabulary entries in place of their terms; those without any are left out.

    ``vocabulary`` is in the order of its term indices.
    """
    known = vocabulary.column("term").combine_chunks()
    idf = vocabulary.column("idf").to_numpy()
    others = [n for n in vocabulary.column_names if n not in ("term", "idf")]
    for batch in batches:
        lists = batch.column("terms")
        terms = lists.flatten()
        names = pc.struct_field(terms, "term")
        place = pc.index_in(names, known.cast(names.type))
        found = np.flatnonzero(place.is_valid().to_numpy(zero_copy_only=False))
        row = np.repeat(np.arange(len(batch)), lists.value_lengths().fill_null(0).to_numpy())[found]
        place, count = place.drop_null().to_numpy(), pc.struct_field(terms, "count").to_numpy(zero_copy_only=False)[found]
        order = np.lexsort((place, row))
        row, place, count = row[order], place[order], count[order]
        fields = {n: vocabulary.column(n).to_numpy()[place] for n in others} | {"raw": count * idf[place]}
        entries = pa.StructArray.from_arrays([pa.array(fields[n]) for n in _entry_fields(others)], names=_entry_fields(others))
        rows, sizes = np.unique(row, return_counts=True)
        ends = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
        kept = batch.drop_columns(["terms"]).take(pa.array(rows))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.ListArray.from_arrays(ends, entries)],
                                         names=[*kept.schema.names, "_e"])


def _entry_fields(others: list[str]) -> list[str]:
    return ["term_index", "raw", *(n for n in others if n != "term_index")]


def _document_entries(documents: DataFrame, vocabulary: DataFrame, key) -> DataFrame:
    """(key..., _e) from the rows of ``message_terms``: only documents in several rows are shuffled."""
    listed = vocabulary.toArrow().sort_by("term_index")
    numbers = {"term_index": T.LongType(), "raw": T.DoubleType(), "coefficient": T.DoubleType()}
    entry = T.StructType([T.StructField(n, numbers[n]) for n in _entry_fields(vocabulary.drop("term", "idf").columns)])
    schema = T.StructType([*documents.select(*key).schema, T.StructField("_e", T.ArrayType(entry))])

    def found(rows: DataFrame) -> DataFrame:
        return rows.select(*key, "terms").mapInArrow(lambda batches: _find_entries(batches, listed), schema)

    parts = found(documents.filter(~F.col("whole"))).groupBy(*key).agg(
        F.array_sort(F.flatten(F.collect_list("_e"))).alias("_e"))
    return found(documents.filter("whole")).unionByName(parts)


def _sorted_entries(doc_terms: DataFrame, vocabulary: DataFrame, key, max_features: int | None,
                    extra: DataFrame | None = None) -> DataFrame:
    """(key..., _e, _norm): each document's vocabulary entries
    (term_index, raw = count * idf[, coefficient]) sorted by term
    index, and the L2 norm of the raw weights.

    ``doc_terms`` has (key..., term, count) rows, which meet by key, or those of
    ``message_terms``, whose documents stay where they are.

    Sums over a document run over this sorted array, so equal documents
    get bit-identical results whatever the partitioning.  The array holds
    at most one entry per vocabulary term.
    """
    norm = F.sqrt(F.aggregate("_e", F.lit(0.0), lambda acc, e: acc + e["raw"] * e["raw"]))
    if "terms" in doc_terms.columns and max_features is not None and max_features <= BROADCAST_VOCABULARY_LIMIT:
        return _document_entries(doc_terms, _vocab_side(vocabulary, max_features, extra), key).withColumn("_norm", norm)
    raw = single_terms(doc_terms, key).join(_vocab_side(vocabulary, max_features, extra), "term", "inner")
    fields = [F.col("term_index"), (F.col("count") * F.col("idf")).alias("raw")]
    if extra is not None:
        fields.append(F.col("coefficient"))
    grouped = raw.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_e"))
    return grouped.withColumn("_norm", norm)


def tfidf_long(doc_terms: DataFrame, vocabulary: DataFrame, key=PARTICIPANT_KEY,
               max_features: int | None = DEFAULT_MAX_FEATURES) -> DataFrame:
    """(key..., term, term_index, weight): count * idf over vocabulary terms,
    L2-normalised per document.  Documents without vocabulary terms have no
    rows."""
    entries = _sorted_entries(doc_terms, vocabulary, key, max_features)
    weights = entries.select(*key, "_norm", F.explode("_e").alias("e")).select(
        *key, F.col("e.term_index").alias("term_index"), (F.col("e.raw") / F.col("_norm")).alias("weight"))
    # Terms are named last, so that they aren't shuffled with each document.
    return weights.join(_vocab_side(vocabulary, max_features, None), "term_index").select(
        *key, "term", "term_index", "weight")


def tfidf_arrays(doc_terms: DataFrame, vocabulary: DataFrame, key=PARTICIPANT_KEY,
                 max_features: int | None = DEFAULT_MAX_FEATURES) -> DataFrame:
    """(key..., indices, values): each document's TF-IDF entries sorted by
    term index, in one grouping."""
    entries = _sorted_entries(doc_terms, vocabulary, key, max_features)
    # The norm is repeated into an array so it is evaluated once per document,
    # not once per element inside the lambda.
    norms = F.array_repeat(F.col("_norm"), F.size("_e"))
    return entries.select(
        *key, F.transform("_e", lambda e: e["term_index"].cast("int")).alias("indices"),
        F.zip_with("_e", norms, lambda e, n: e["raw"] / n).alias("values"))


def tfidf_dot(doc_terms: DataFrame, vocabulary: DataFrame, coefficients: DataFrame, key=PARTICIPANT_KEY,
              max_features: int | None = DEFAULT_MAX_FEATURES) -> DataFrame:
    """(key..., dot): each document's normalised TF-IDF vector dotted with
    ``coefficients`` (term_index, coefficient), summed in term order."""
    entries = _sorted_entries(doc_terms, vocabulary, key, max_features, coefficients)
    dot = F.aggregate("_e", F.lit(0.0), lambda acc, e: acc + e["raw"] * e["coefficient"]) / F.col("_norm")
    return entries.select(*key, dot.alias("dot"))


def smoothed_idf(num_docs: int, df: int) -> float:
    return math.log((1.0 + num_docs) / (1.0 + df)) + 1.0
