"""Messages, labels and participant documents.

Skew: one dialog may hold a large share of all messages.  Every shuffle here
is keyed so that such a dialog is spread over many tasks, or it is preceded
by a map-side partial aggregate:

* duplicate deliveries are removed on ``(dialog_id, pos)``, not on the dialog;
* participant documents are concatenated in two levels, first per chunk of
  ``CHUNK_MESSAGES`` list positions, then per participant over the chunks;
* joins between messages and per-participant labels are sort-merge joins
  whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.functions.columns import PARTICIPANT_KEY

# Messages per chunk in the first level of document concatenation.
CHUNK_MESSAGES = 1024

LABEL_COLUMNS = ["dialog_id", "participant_index", "is_bot", "num_estimates", "consent"]

# Candidate column names for annotator votes and agreement, in lookup order.
VOTE_COLUMNS = ("num_estimates", "n_votes", "votes_count")
AGREEMENT_COLUMNS = ("consent", "agreement", "consensus", "majority_share")


# Columns the document and text jobs read from a message.
TEXT_COLUMNS = ["dialog_id", "participant_index", "split", "pos", "text"]


def text_messages(chat_messages: DataFrame, split: str | None = None) -> DataFrame:
    """The ``TEXT_COLUMNS`` of chat messages, repeated deliveries included."""
    rows = chat_messages if split is None else chat_messages.filter(F.col("split") == split)
    return rows.select(*TEXT_COLUMNS)


def distinct_messages(chat_messages: DataFrame, split: str | None = None,
                      columns: list[str] | None = None) -> DataFrame:
    """Chat messages with repeated deliveries removed (a hash ``distinct``
    with a map-side partial phase).

    Rows equal in ``(dialog_id, pos)`` are copies, so when ``columns`` keeps
    those two the result has one row per message; passing only the columns
    a job needs lets the scan read just those.  Every row of a very long
    dialog has its own ``pos``, so the shuffle spreads it evenly.
    """
    df = chat_messages
    if split is not None:
        df = df.filter(F.col("split") == split)
    if columns is not None:
        df = df.select(*columns)
    return df.distinct()


def normalize_messages(chat_messages: DataFrame) -> DataFrame:
    """Distinct messages with integer keys, ``message`` NULL -> 0 and
    ``text`` NULL -> "" (text is otherwise untouched)."""
    return distinct_messages(chat_messages).select(
        "dialog_id", "split",
        F.col("pos").cast("bigint").alias("pos"),
        F.coalesce(F.col("message").cast("bigint"), F.lit(0).cast("bigint")).alias("message"),
        F.col("participant_index").cast("bigint").alias("participant_index"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )


def normalize_labels(labels: DataFrame) -> DataFrame:
    """Cast the label key and ``is_bot`` to integers."""
    return labels.withColumn("participant_index", F.col("participant_index").cast("bigint")) \
                 .withColumn("is_bot", F.col("is_bot").cast("bigint"))


def clean_labels(participant_labels: DataFrame) -> DataFrame:
    """One label row per participant.

    Exact repeats count once (NULL equals NULL); a participant left with two
    or more different rows is dropped.  The first shuffle is a ``distinct``
    whose partial aggregate collapses repeats map-side; the second groups at
    most a few distinct rows per participant.
    """
    cols = [c for c in participant_labels.columns]
    others = [c for c in cols if c not in PARTICIPANT_KEY]
    distinct_rows = participant_labels.select(*cols).distinct()
    grouped = distinct_rows.groupBy(*PARTICIPANT_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.first(c).alias(c) for c in others],
    )
    return grouped.filter(F.col("_rows") == 1).select(*cols)


def _first_present(columns: list[str], candidates: tuple[str, ...]) -> str | None:
    for name in candidates:
        if name in columns:
            return name
    return None


def consensus_condition(labels: DataFrame, num_estimates: int = 1,
                        consent_threshold: float = 0.8,
                        missing_votes: str = "pass") -> Column:
    """Votes >= n and agreement >= t, NULL failing.

    Without a vote column every row has enough votes (``missing_votes="pass"``)
    or is taken to have one vote (``"one"``).  Without an agreement column the
    agreement is 1.0.
    """
    votes_col = _first_present(labels.columns, VOTE_COLUMNS)
    agree_col = _first_present(labels.columns, AGREEMENT_COLUMNS)
    if votes_col is not None:
        votes_ok = F.col(votes_col) >= F.lit(num_estimates)
    elif missing_votes == "pass":
        votes_ok = F.lit(True)
    elif missing_votes == "one":
        votes_ok = F.lit(1 >= num_estimates)
    else:
        raise ValueError(f"missing_votes must be 'pass' or 'one', not {missing_votes!r}")
    agree = F.col(agree_col) if agree_col is not None else F.lit(1.0)
    return F.coalesce(votes_ok & (agree >= F.lit(float(consent_threshold))), F.lit(False))


def consensus_filter(labels: DataFrame, num_estimates: int = 1,
                     consent_threshold: float = 0.8, missing_votes: str = "pass") -> DataFrame:
    """Keep label rows with enough annotator votes and agreement."""
    return labels.filter(consensus_condition(labels, num_estimates, consent_threshold, missing_votes))


def label_messages(messages: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join of messages to their participant's label.

    Adaptive execution splits a participant with very many messages only when
    both sides are shuffled for the join.  Labels that were just grouped by
    participant would skip that shuffle, so they are rebalanced first.
    """
    labels = labels.select(*PARTICIPANT_KEY, "is_bot").hint("rebalance")
    return messages.join(labels, PARTICIPANT_KEY, "inner").select(
        "dialog_id", "pos", "participant_index", "text", "is_bot")


def labelled_training_messages(chat_messages: DataFrame, participant_labels: DataFrame) -> DataFrame:
    """Distinct train-split messages joined to participants with one label."""
    return label_messages(distinct_messages(chat_messages, "train", ["dialog_id", "pos", "participant_index", "text"]),
                          clean_labels(participant_labels))


def _ordered_join(pairs: Column, sep: str = " ") -> Column:
    """Join the second field of (order, text) structs in ascending order."""
    return F.array_join(F.transform(F.array_sort(pairs), lambda s: s.getField("t")), sep)


def participant_documents(messages: DataFrame, order: str = "pos") -> DataFrame:
    """One document per participant: its texts in ``order`` order, NULL as
    "", joined by one space.

    Concatenation runs in two levels so that no single task sorts all
    messages of a very long dialog: chunks of ``CHUNK_MESSAGES`` positions
    are joined first, then the (few) chunk strings of each participant.
    """
    chunk = F.floor(F.col(order) / F.lit(CHUNK_MESSAGES)).alias("_chunk")
    level1 = messages.groupBy(*PARTICIPANT_KEY, chunk).agg(
        _ordered_join(F.collect_list(F.struct(F.col(order).alias("o"),
                                              F.coalesce(F.col("text"), F.lit("")).alias("t")))
                      ).alias("_chunk_text"),
        F.count(F.lit(1)).alias("_n"),
        F.max("split").alias("split"),
    )
    return level1.groupBy(*PARTICIPANT_KEY).agg(
        F.max("split").alias("split"),
        _ordered_join(F.collect_list(F.struct(F.col("_chunk").alias("o"),
                                              F.col("_chunk_text").alias("t")))).alias("text_concat"),
        F.sum("_n").cast("bigint").alias("num_messages"),
    )


def training_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train documents joined to (already filtered) labels."""
    return documents.filter(F.col("split") == "train").join(
        labels.select(*PARTICIPANT_KEY, "is_bot", "num_estimates", "consent"),
        PARTICIPANT_KEY, "inner",
    ).select(*PARTICIPANT_KEY, "text_concat", "is_bot", "num_estimates", "consent")


def scoring_documents(test_index: DataFrame, documents: DataFrame) -> DataFrame:
    """Every test index row with its test-split document, "" when silent."""
    docs = documents.filter(F.col("split") == "test").select(*PARTICIPANT_KEY, "text_concat")
    return test_index.join(docs, PARTICIPANT_KEY, "left").select(
        "ID", *PARTICIPANT_KEY, F.coalesce(F.col("text_concat"), F.lit("")).alias("text_concat"))


def label_coverage(chat_messages: DataFrame, participant_labels: DataFrame) -> DataFrame:
    """Train participants whose messages cannot be used and label rows that
    describe no messages.

    issue is ``no_label`` (messages, no label row), ``conflicting_label``
    (messages, two or more distinct label rows) or ``no_messages``.
    """
    speakers = distinct_messages(chat_messages, "train", [*PARTICIPANT_KEY, "pos"]).groupBy(*PARTICIPANT_KEY).agg(
        F.count(F.lit(1)).alias("num_messages"))
    label_cols = [c for c in participant_labels.columns]
    per_row = participant_labels.groupBy(*label_cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_participant = per_row.groupBy(*PARTICIPANT_KEY).agg(
        F.sum("_copies").alias("num_label_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"))
    both = speakers.join(per_participant, PARTICIPANT_KEY, "full_outer")
    issue = (F.when(F.col("num_messages").isNull(), F.lit("no_messages"))
              .when(F.col("num_label_rows").isNull(), F.lit("no_label"))
              .when(F.col("_distinct_rows") >= 2, F.lit("conflicting_label")))
    return both.select(
        *PARTICIPANT_KEY,
        issue.alias("issue"),
        F.coalesce(F.col("num_messages"), F.lit(0)).cast("bigint").alias("num_messages"),
        F.coalesce(F.col("num_label_rows"), F.lit(0)).cast("bigint").alias("num_label_rows"),
    ).filter(F.col("issue").isNotNull())


# The sweep grid: annotator votes 1..5 by agreement thresholds 0.5..0.9.
GRID_NUM_ESTIMATES = (1, 2, 3, 4, 5)
GRID_CONSENT = (0.5, 0.6, 0.7, 0.8, 0.9)


def consensus_threshold_coverage(labelled_participants: DataFrame,
                                 votes=GRID_NUM_ESTIMATES, thresholds=GRID_CONSENT) -> DataFrame:
    """Participants and bots kept by each (votes, agreement) setting.

    One aggregation pass computes all settings as conditional counts (no
    join with the grid), then ``stack`` turns them into one row per setting.
    """
    aggs, stack_args = [], []
    for n in votes:
        for t in thresholds:
            keep = F.coalesce((F.col("num_estimates") >= n) & (F.col("consent") >= F.lit(float(t))),
                              F.lit(False))
            rows_name, bots_name = f"_r_{n}_{int(round(t * 10))}", f"_b_{n}_{int(round(t * 10))}"
            aggs.append(F.count_if(keep).alias(rows_name))
            aggs.append(F.count_if(keep & (F.col("is_bot") == 1)).alias(bots_name))
            stack_args.append(f"cast({n} as bigint), cast({t!r} as double), {rows_name}, {bots_name}")
    wide = labelled_participants.agg(*aggs)
    expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) as (num_estimates, consent_threshold, num_rows, num_bots)"
    return wide.selectExpr(expr).select(
        "num_estimates", "consent_threshold",
        F.col("num_rows").cast("bigint").alias("num_rows"),
        F.col("num_bots").cast("bigint").alias("num_bots"))


def labelled_speakers(chat_messages: DataFrame, participant_labels: DataFrame) -> DataFrame:
    """Clean label rows of train participants with at least one message."""
    speakers = distinct_messages(chat_messages, "train", PARTICIPANT_KEY)
    return clean_labels(participant_labels).join(speakers, PARTICIPANT_KEY, "left_semi")


def class_balance(documents: DataFrame, label: str = "is_bot") -> DataFrame:
    """Rows per class, number of classes and balanced weights n / (k * n_c).

    The window runs over the per-class counts (a handful of rows), never
    over the documents.
    """
    from pyspark.sql import Window
    counts = documents.groupBy(label).agg(F.count(F.lit(1)).alias("num_rows"))
    everything = Window.partitionBy()
    return counts.select(
        F.col(label).cast("bigint").alias(label),
        F.col("num_rows").cast("bigint").alias("num_rows"),
        F.count(F.lit(1)).over(everything).cast("bigint").alias("num_classes"),
        (F.sum("num_rows").over(everything)
         / (F.count(F.lit(1)).over(everything) * F.col("num_rows"))).cast("double").alias("weight"),
    )


def transcript_turns(messages: DataFrame, width: int = CHUNK_MESSAGES) -> DataFrame:
    """Adds ``turn``: the 1-based place of each message in its dialog when
    ordered by ``message`` (NULL last), then ``pos``.

    The rank is its range's offset plus its rank inside the range, where a
    range is ``width`` consecutive message numbers of one dialog (positions,
    for messages without a number): ranges are totalled first (few rows per dialog), so a very long dialog is ranked
    by many tasks instead of one window partition.
    """
    from pyspark.sql import Window
    last = F.lit(2 ** 62).cast("bigint") + F.floor(F.col("pos") / F.lit(width))
    bucket = F.when(F.col("message").isNull(), last).otherwise(F.floor(F.col("message") / F.lit(width)))
    df = messages.withColumn("_range", bucket.cast("bigint"))
    sizes = df.groupBy("dialog_id", "_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("dialog_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    inner = Window.partitionBy("dialog_id", "_range").orderBy(F.col("message").asc_nulls_last(), F.col("pos"))
    ranked = df.join(offsets.select("dialog_id", "_range", "_offset"), ["dialog_id", "_range"]) \
        .withColumn("turn", (F.col("_offset") + F.row_number().over(inner)).cast("bigint"))
    return ranked.drop("_range", "_offset")
