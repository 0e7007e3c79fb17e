"""The history of customers' scores, extended day by day as the feed lands.

Days before the feed's last landing day are complete: their scores are stored
once, together with the sums they came from, and never written again. A run
reads only the lines that landed after the stored days and goes on from each
customer's stored sums. The last day may still grow, so it is scored anew.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from scorewright import workspace
from scorewright.functions import times
from scorewright.operators import features, history, requests
from scorewright.operators.joins import bounded_broadcast
from scorewright.plans import request_jobs
from scorewright.plans.customer_jobs import clean_feed
from scorewright.sources.state import FrozenState, load_frozen_state
from scorewright.sources.tables import folder_exists, table_id

KEY = "customer_id"
PART_SCHEMA = "path string, since date, until date, lines long"
HISTORY_COLUMNS = [KEY, "valid_from", "transactions", "risk_probability", "credit_score", "risk_category"]


def _stored_parts(spark: SparkSession, root: str, lines: dict[dt.date, int]) -> list[Row]:
    """Stored parts that follow each other and still hold as many lines as the feed has for their days."""
    if not folder_exists(spark, f"{root}/parts"):
        return []
    known = spark.read.schema(PART_SCHEMA).parquet(f"{root}/parts").orderBy("path").collect()
    chain: list[Row] = []
    while True:
        since = chain[-1].until if chain else None
        following = [
            p for p in known
            if p.since == since
            and p.lines == sum(n for day, n in lines.items() if (since is None or day > since) and day <= p.until)
        ]
        if not following:
            return chain
        chain.append(max(following, key=lambda p: p.until))


def _sums_so_far(stored: DataFrame) -> DataFrame:
    """Each customer's last stored rollup, in the form of a period's sums."""
    last = stored.groupBy(KEY).agg(F.max_by("rollup", "valid_from").alias("r"), F.max("valid_from").alias("period"))
    spread = F.pow("r.std_amount", F.lit(2)) * (F.col("r.frequency") - 1)
    sums = ["kept", "latest_micros", "frequency", "monetary", "total_amount"]
    return last.select(
        KEY, "period", *[f"r.{c}" for c in sums], F.col("r.average_amount").alias("_mean"), spread.alias("_spread")
    )


def _scored_days(sums: DataFrame, state: FrozenState, since: dt.date | None) -> DataFrame:
    """Score and rollup of every customer on each of its landing days after ``since``."""
    running = history.running_rollup(sums)
    if since:
        running = running.where(F.col("period") > F.lit(since))
    rollup = F.struct(*[c for c in running.columns if c not in (KEY, "period")])
    keys = [KEY, "period", "rollup"]
    rows = features.engineered_rows(running.withColumn("rollup", rollup), F.lit(state.snapshot_micros), keys)
    scored = features.score(features.model_matrix_from_state(rows, state, keys), state.weights, keys)
    return scored.withColumnRenamed("period", "valid_from").withColumn("transactions", F.col("rollup.frequency"))


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's score as it stood after each day on which lines of theirs landed.

    A row holds until the customer's next one. The history belongs to one feed
    and one scorer; lines added to days that are already stored make it go on
    from the day before them.
    """
    state = load_frozen_state(spark, data_dir, weights=True)
    clean = clean_feed(spark, data_dir)
    day = times.utc_date(F.col("loaded_at"))
    lines = {r.day: r["count"] for r in clean.groupBy(day.alias("day")).count().collect()}  # one row a day
    last_day = max(lines, default=dt.date.max)

    woe = state.woe.agg(F.sum(F.xxhash64("feature", "category", "woe").cast("decimal(38,0)"))).first()[0]
    scorer = (state.snapshot_micros, state.matrix_scales, state.weights, woe)
    name = hashlib.sha1(repr((table_id(spark, data_dir, "raw_transactions"), scorer)).encode()).hexdigest()[:12]
    root = workspace.table_dir(spark, "tables", "score_history", name)
    parts = _stored_parts(spark, root, {d: n for d, n in lines.items() if d < last_day})
    since = parts[-1].until if parts else None

    new = clean
    if since:
        begin = dt.datetime.combine(since + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        new = clean.where(F.col("loaded_at") >= F.lit(begin))
    sums = history.period_sums(new, day)
    if parts:
        schema = spark.read.parquet(parts[0].path).schema
        stored = spark.read.schema(schema).parquet(*[p.path for p in parts])
        sums = sums.unionByName(_sums_so_far(stored))
    path = f"{root}/rows/{uuid.uuid4().hex}"
    scored = _scored_days(sums, state, since).withColumn("complete", F.col("valid_from") < F.lit(last_day))
    rows = workspace.write_and_read(scored, path, ["complete"]).select(*HISTORY_COLUMNS)
    closed = [d for d in lines if d < last_day and (since is None or d > since)]
    if closed:
        part = (f"{path}/complete=true", since, max(closed), sum(lines[d] for d in closed))
        spark.createDataFrame([part], PART_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/parts")
    if parts:
        rows = rows.unionByName(stored.select(*HISTORY_COLUMNS))
    following = F.lead("valid_from").over(Window.partitionBy(KEY).orderBy("valid_from"))
    return rows.withColumn("valid_to", following).select(*HISTORY_COLUMNS[:2], "valid_to", *HISTORY_COLUMNS[2:])


def _sent_histories(checked: DataFrame, clean: DataFrame, state: FrozenState) -> DataFrame:
    """Per request and customer: the score sent for, the elements sent, and how many the feed did not have then."""
    sent = requests.flatten(checked.where("valid"), keep=("request_id", "copy_id"))
    # All copies of a request have the same elements, so those of one are counted.
    copies = sent.groupBy(*request_jobs.KEYS, "transaction_id", "copy_id").agg(F.count("*").alias("n"))
    sent = copies.groupBy(*request_jobs.KEYS, "transaction_id").agg(F.min_by("n", "copy_id").alias("n"))
    ids = [KEY, "transaction_id"]
    landed = clean.join(bounded_broadcast(sent.select(*ids).distinct()), ids, "left_semi")
    landed = landed.groupBy(*ids).agg(F.min("loaded_at").alias("first_landed"))
    received = requests.outcomes(checked).where("valid").select("request_id", "received_at")
    known = F.coalesce(F.col("first_landed") < F.col("received_at"), F.lit(False))
    counts = sent.join(received, "request_id").join(landed, ids, "left").groupBy(*request_jobs.KEYS).agg(
        F.any_value("received_at").alias("received_at"),
        F.sum("n").alias("sent_transactions"),
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("unmatched_transactions"),
    )
    scored = request_jobs.score_checked(checked, state).select(
        *request_jobs.KEYS,
        F.col("risk_probability").alias("sent_probability"),
        F.col("credit_score").alias("sent_score"),
    )
    return scored.join(counts, request_jobs.KEYS)


def check_request_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the histories that clients sent for scoring with the feed as it stood when they were received.

    A customer in a request has the score of the elements sent and the score of
    the lines that had landed before, which is null when there were none.
    """
    state = load_frozen_state(spark, data_dir, weights=True)
    out = workspace.run_dir(spark, "check_request_histories")
    checked = request_jobs.write_checked(
        request_jobs.checked_requests(spark, data_dir), f"{out}/requests_checked"
    )
    clean = clean_feed(spark, data_dir)
    sent = workspace.write_and_read(_sent_histories(checked, clean, state), f"{out}/sent")
    lines = clean.join(bounded_broadcast(sent.select(KEY).distinct()), KEY, "left_semi")
    lines = history.landed_before(lines, sent.select(KEY, F.col("received_at").alias("at")))
    running = history.running_rollup(history.period_sums(lines, F.col("period")))
    compared = workspace.write_and_read(history.known_at(running, sent, "received_at"), f"{out}/compared")

    found = compared.where("rollup is not null").select(*request_jobs.KEYS, "rollup.*")
    rows = features.engineered_rows(found, F.lit(state.snapshot_micros), request_jobs.KEYS)
    matrix = features.model_matrix_from_state(rows, state, request_jobs.KEYS)
    known = features.score(matrix, state.weights, request_jobs.KEYS).select(
        *request_jobs.KEYS,
        F.col("risk_probability").alias("known_probability"),
        F.col("credit_score").alias("known_score"),
    )
    return compared.join(known, request_jobs.KEYS, "left").select(
        *request_jobs.KEYS,
        "sent_transactions",
        F.coalesce("rollup.frequency", F.lit(0).cast("long")).alias("known_transactions"),
        "unmatched_transactions",
        "sent_probability",
        "known_probability",
        "sent_score",
        "known_score",
        (F.col("sent_score") - F.col("known_score")).alias("score_difference"),
    )
