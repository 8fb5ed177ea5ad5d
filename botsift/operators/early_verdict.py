"""A model's verdict after each message of a participant.

The document judged after ``k`` messages is their texts joined by one space.  It
is never built: a message adds some terms, and each moves the document's margin and
norm by an amount that depends only on how often the term came before.  So all
verdicts of a participant are running totals over their messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsift.functions.columns import PARTICIPANT_KEY
from botsift.operators import text as tx
from botsift.operators.running import add_earlier_totals
from botsift.operators.term_model import TermModel


def added_terms(messages: DataFrame, one_run: bool = False) -> DataFrame:
    """(participant..., _run, pos, term): each term that a message adds to the texts before it.

    The pair of a message's first word and the last word said before belongs to the message.
    With ``one_run``, no participant has messages in several runs.
    """
    words = messages.select(*PARTICIPANT_KEY, "_run", "pos", tx.tokens(F.col("text")).alias("words")).filter(F.size("words") > 0)
    runs = words.groupBy(*PARTICIPANT_KEY, "_run").agg(F.array_sort(F.collect_list(F.struct("pos", "words"))).alias("_m"))
    last_words = F.transform("_m", lambda m: F.slice(m["words"], -1, 1))
    nothing = F.array(F.array().cast("array<string>"))
    paired = runs.select(*PARTICIPANT_KEY, "_run", F.explode(F.arrays_zip(
        F.col("_m").alias("m"), F.concat(nothing, last_words).alias("before"))).alias("_p")).filter("_p.m IS NOT NULL")
    added = F.concat(F.col("_p.m.words"), tx.bigrams(F.concat("_p.before", "_p.m.words")))
    inside = paired.select(*PARTICIPANT_KEY, "_run", F.col("_p.m.pos").alias("pos"), F.explode(added).alias("term"))
    if one_run:
        return inside

    edges = runs.select(*PARTICIPANT_KEY, "_run", F.col("_m")[0]["pos"].alias("pos"), F.col("_m")[0]["words"][0].alias("_first"),
                        F.element_at(F.element_at("_m", -1)["words"], -1).alias("_last"))
    said = F.lag("_last").over(Window.partitionBy(*PARTICIPANT_KEY).orderBy("_run"))
    across = edges.select(*PARTICIPANT_KEY, "_run", "pos", F.concat(said, F.lit(" "), "_first").alias("term")).filter(
        "term IS NOT NULL")
    return inside.unionByName(across)


def verdict_after_each_message(messages: DataFrame, model: TermModel) -> DataFrame:
    """(participant..., num_messages, is_bot_probability) for the first 1, 2, ... messages of each participant.

    ``messages`` holds each message once, with a ``pos`` of its own and a text that isn't null.
    """
    short, longer = tx.by_length(messages.select(*PARTICIPANT_KEY, "pos", "text"))
    # All steps of a short document stay in the task that its texts were sent to.
    return _verdicts(short.repartition(*PARTICIPANT_KEY), model, True).unionByName(_verdicts(longer, model, False))


def _verdicts(messages: DataFrame, model: TermModel, one_run: bool) -> DataFrame:
    messages = messages.withColumn("_run", F.floor(F.col("pos") / tx.CHUNK_MESSAGES))
    run = None if one_run else "_run"
    known = added_terms(messages, one_run).join(model.terms, "term").groupBy(
        *PARTICIPANT_KEY, "_run", "pos", "term", "idf", "coefficient").agg(F.count(F.lit(1)).alias("_n"))
    known = add_earlier_totals(known, [*PARTICIPANT_KEY, "term"], run, "pos", {"_before": "_n"})
    dot = F.col("coefficient") * F.col("idf") * F.col("_n")
    # (before + n)^2 - before^2, in the square of the document's norm
    square = F.col("idf") * F.col("idf") * F.col("_n") * (2 * F.col("_before") + F.col("_n"))
    steps = known.select(*PARTICIPANT_KEY, "_run", "pos", F.lit(0).alias("_one"), dot.alias("_dot"), square.alias("_square"))
    # A message without any known term is a step too.
    steps = steps.unionByName(messages.select(*PARTICIPANT_KEY, "_run", "pos", F.lit(1).alias("_one"), F.lit(0.0).alias("_dot"),
                                              F.lit(0.0).alias("_square")))
    steps = steps.groupBy(*PARTICIPANT_KEY, "_run", "pos").agg(*[F.sum(c).alias(c) for c in ("_one", "_dot", "_square")])
    steps = add_earlier_totals(steps, PARTICIPANT_KEY, run, "pos",
                               {"_messages": "_one", "_dots": "_dot", "_squares": "_square"})
    norm = F.sqrt(F.col("_squares") + F.col("_square"))
    margin = F.lit(model.intercept) + F.coalesce(F.try_divide(F.col("_dots") + F.col("_dot"), norm), F.lit(0.0))
    return steps.select(*PARTICIPANT_KEY, (F.col("_messages") + 1).cast("bigint").alias("num_messages"),
                        (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("is_bot_probability"))


def when_settled(verdicts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row for each participant: when the verdict was first "bot", and from when on it stayed the same.

    flagged_after is null for those never called a bot.
    """
    flagged, count = F.col("is_bot_probability") >= threshold, F.col("num_messages")
    found = verdicts.groupBy(*PARTICIPANT_KEY).agg(
        F.max(count).alias("num_messages"), F.min(F.when(flagged, count)).alias("flagged_after"),
        F.max(F.when(flagged, count)).alias("_bot"), F.max(F.when(~flagged, count)).alias("_human"),
        F.max_by("is_bot_probability", count).alias("final_probability"))
    last_other = F.when(F.col("final_probability") >= threshold, F.col("_human")).otherwise(F.col("_bot"))
    return found.select(*PARTICIPANT_KEY, "num_messages", "flagged_after",
                        (F.coalesce(last_other, F.lit(0)) + 1).cast("bigint").alias("settled_after"), "final_probability")
