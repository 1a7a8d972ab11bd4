"""Polling jobs: snapshot due videos, detect deleted videos and schedule the next polls."""

from collections import Counter
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    max_by,
    reverse,
    some,
    sort_array,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from viewtrail.analytics.snapshots import deduplicate_snapshots
from viewtrail.functions.cadence import THREE_STEP, TWO_STEP, Cadence
from viewtrail.functions.times import (
    EPOCH,
    to_utc,
    timestamp_literal,
    micros_between,
    add_micros,
)
from viewtrail.jobs.common import JobResult, quarantine
from viewtrail.jobs.merging import get_overwrites, write_changes
from viewtrail.operators.grouping import count_by_label
from viewtrail.operators.merge import assign_ids
from viewtrail.session import materialize
from viewtrail.sources import responses as api
from viewtrail.sources.warehouse import Attempt, Warehouse, Write, empty
from viewtrail.tables import SNAPSHOTS, VIDEO_COUNTERS, VIDEOS, Table, fields

POLL_STATE = ["status", "last_polled_at", "next_poll_at", "current_interval_hours"]
OUTCOMES = ["polled", "rejected", "deleted", "pending"]

RUNS_PER_REPLAY_STEP = 1024

REPLAYED_REQUESTS = Table(
    "replayed_requests",
    key=("request_id",),
    fields=fields(request_id="string", policy="string"),
)


@dataclass(frozen=True)
class PollPolicy:
    """Rules for selecting the videos to poll and updating their poll state."""

    name: str
    cadence: Cadence
    active_only: bool
    detects_deletion: bool

    def is_due(self, state: Column, run_at: Column) -> Column:
        """Return whether a video with the `POLL_STATE` struct `state` is due. Null is never due."""
        is_time_reached = state["next_poll_at"] <= run_at
        return (
            is_time_reached & (state["status"] == "active")
            if self.active_only
            else is_time_reached
        )

    def next_state(self, state: Column, outcome: Column, run_at: Column) -> Column:
        """Return the updated `state` of a video that was due in the run at `run_at`."""
        age = micros_between("published_at", run_at)
        base_state = state.withField("last_polled_at", run_at)
        polled_state = base_state.withField(
            "next_poll_at", add_micros(run_at, self.cadence.wait_micros(age))
        ).withField("current_interval_hours", self.cadence.interval_hours(age))
        deleted_state = base_state.withField("status", lit("deleted")).withField(
            "next_poll_at", lit(None).cast("timestamp")
        )
        new_state = when(outcome == "polled", polled_state).when(
            outcome == "deleted", deleted_state
        )
        return new_state.otherwise(state)


STANDARD_POLICY = PollPolicy(
    "poll", THREE_STEP, active_only=True, detects_deletion=True
)
TWO_TIER_POLICY = PollPolicy(
    "two_tier_poll", TWO_STEP, active_only=False, detects_deletion=False
)


def has_negative_counter() -> Column:
    return least(*VIDEO_COUNTERS) < 0


def due_videos(
    videos: DataFrame, as_of: datetime, policy: PollPolicy = STANDARD_POLICY
) -> DataFrame:
    return videos.filter(policy.is_due(struct(*POLL_STATE), timestamp_literal(as_of)))


def poll_answers(
    responses: DataFrame, policy: PollPolicy = STANDARD_POLICY
) -> DataFrame:
    """Parse responses into one poll result (`outcome` and counters) per run and requested video.

    The latest item sets the outcome: 'rejected' if a counter is negative, otherwise 'polled'. A
    video missing from every successful response that requested it is 'deleted'. Failed requests
    are ignored, as are items not listed in their request's ids.
    """
    reversed_items = reverse("items")
    item_index = array_position("item_ids", col("video_id")).cast("int") - 1
    fetch_order = when(col("item").isNotNull(), struct("fetched_at", "request_id"))
    outcome = (
        when(col("item").isNull(), "deleted")
        .when(has_negative_counter(), "rejected")
        .otherwise("polled")
    )
    poll_results = (
        api.parse_successful_responses(responses, api.STATISTICS_ITEM, "poll")
        .select(
            "run_at",
            "fetched_at",
            "request_id",
            "requested_ids",
            reversed_items.alias("items"),
        )
        .withColumn("item_ids", col("items.id"))
        .withColumn("video_id", explode("requested_ids"))
        .withColumn("item", get("items", item_index))
        .groupBy("video_id", "run_at")
        .agg(max_by(struct("item.statistics"), fetch_order).alias("item"))
        .withColumns(api.video_counters())
        .select("video_id", "run_at", outcome.alias("outcome"), *VIDEO_COUNTERS)
    )
    return (
        poll_results
        if policy.detects_deletion
        else poll_results.filter(col("outcome") != "deleted")
    )


def get_poll_outcomes(
    videos: DataFrame,
    responses: DataFrame,
    as_of: datetime,
    policy: PollPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each due video's outcome, new poll state and counters for the run at `as_of`."""
    poll_results = poll_answers(
        responses.filter(col("run_at") == timestamp_literal(as_of)), policy
    )
    state = policy.next_state(
        struct(*POLL_STATE), col("outcome"), timestamp_literal(as_of)
    )
    return (
        due_videos(videos, as_of, policy)
        .join(poll_results, "video_id", "left")
        .fillna("pending", "outcome")
        .withColumn("state", state)
        .select("video_id", "outcome", "state.*", *VIDEO_COUNTERS)
    )


def rescheduled(
    videos: DataFrame,
    polled: DataFrame,
    as_of: datetime,
    policy: PollPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Apply the poll results in `polled.applied`, up to `as_of`, and return the changed `videos`.

    A result applies only if the video is due for it based on its current stored state. This
    preserves any retirement, poll or postponement committed since the results were read.
    """

    def apply_result(state: Column, result: Column) -> Column:
        new_state = policy.next_state(state, result["outcome"], result["run_at"])
        return when(policy.is_due(state, result["run_at"]), new_state).otherwise(state)

    initial_state = struct(*POLL_STATE)
    return (
        due_videos(videos, as_of, policy)
        .join(polled.select("video_id", "applied"), "video_id")
        .withColumn("state", aggregate("applied", initial_state, apply_result))
        .filter(~col("state").eqNullSafe(initial_state))
        .select(*videos.drop(*POLL_STATE).columns, "state.*")
    )


def append_timeseries(
    warehouse: Warehouse, responses: DataFrame, as_of: datetime
) -> JobResult:
    """Append any missing snapshots for the run at `as_of` without updating the poll queue."""
    attempt = warehouse.attempt(STANDARD_POLICY.name, as_of)
    outcomes = materialize(get_poll_outcomes(attempt.read(VIDEOS), responses, as_of))
    poll_results = outcomes.withColumn("run_at", timestamp_literal(as_of))
    _quarantine_rejected(attempt, poll_results)
    appended = _store_snapshots(attempt, poll_results, [as_of])
    return JobResult(appended, {"snapshots_added": appended.count()})


def collect_timeseries(
    warehouse: Warehouse,
    responses: DataFrame,
    as_of: datetime,
    policy: PollPolicy = STANDARD_POLICY,
) -> JobResult:
    """Process one poll run and return a row per due video, with counters for those polled.

    Only polled and deleted videos are upserted, merged with any concurrent ingestion, backfill or
    retirement. A rerun, after an interruption or once more responses have landed, processes the
    videos that are still due and reports on the whole run.
    """
    attempt = warehouse.attempt(policy.name, as_of)
    known_overwrites = get_overwrites(attempt, VIDEOS)
    videos = attempt.read(VIDEOS)
    processed_videos = attempt.written_so_far(VIDEOS)
    outcomes = materialize(get_poll_outcomes(videos, responses, as_of, policy))
    report = count_by_label(outcomes, "outcome", OUTCOMES)

    poll_results = outcomes.withColumn("run_at", timestamp_literal(as_of))
    if report["rejected"]:
        _quarantine_rejected(attempt, poll_results)
    _store_snapshots(attempt, poll_results, [as_of])
    if report["polled"] or report["deleted"]:
        changed = poll_results.filter("outcome IN ('polled', 'deleted')")
        changed = changed.withColumn("applied", array(struct("run_at", "outcome")))
        _store_states(attempt, known_overwrites, changed, as_of, policy)

    if processed_videos is not None:
        previously_processed = processed_videos.join(outcomes, "video_id", "left_anti")
        outcomes = outcomes.unionByName(
            _stored_outcomes(attempt, previously_processed, as_of)
        )
        report = count_by_label(outcomes, "outcome", OUTCOMES)
    was_polled = col("outcome") == "polled"
    result_df = outcomes.withColumns(
        {name: when(was_polled, col(name)) for name in VIDEO_COUNTERS}
    )
    return JobResult(result_df, report)


def replay_poll_runs(
    warehouse: Warehouse, responses: DataFrame, policy: PollPolicy = STANDARD_POLICY
) -> JobResult:
    """Replay landed poll runs in order and return each video's state and new snapshot count.

    A run is processed only if it has a request that has not been replayed yet. Runs are applied in
    bounded batches, each starting from the poll queue written by the previous batch.
    """
    polls = responses.filter(col("job") == "poll")
    replayed = warehouse.read(REPLAYED_REQUESTS, missing_ok=True)
    runs = materialize(
        polls.join(replayed.filter(col("policy") == policy.name), "request_id", "left")
        .groupBy(unix_micros("run_at").alias("moment"))
        .agg(some(col("policy").isNull()).alias("is_open"))
        .dropna()
    )
    (latest_micros,) = runs.agg(zeroifnull(F.max("moment"))).first()
    attempt = warehouse.attempt(
        f"replay_{policy.name}", EPOCH + timedelta(microseconds=latest_micros)
    )

    report = Counter(dict.fromkeys(OUTCOMES[:3], 0))
    remaining_runs = pending_runs = runs.filter("is_open").select("moment")
    while batch := remaining_runs.orderBy("moment").take(RUNS_PER_REPLAY_STEP):
        run_times = [EPOCH + timedelta(microseconds=run.moment) for run in batch]
        report.update(_replay_step(attempt, polls, run_times, policy))
        remaining_runs = pending_runs.filter(col("moment") > batch[-1].moment)

    appended = attempt.written_so_far(SNAPSHOTS) or empty(warehouse.spark, SNAPSHOTS)
    counts = appended.groupBy("video_id").agg(count("*").alias("snapshots_added"))
    result_df = (
        attempt.read(VIDEOS)
        .select("video_id", *POLL_STATE)
        .join(counts, "video_id", "left")
    )
    return JobResult(result_df.fillna(0, "snapshots_added"), dict(report))


def _replay_step(
    attempt: Attempt, polls: DataFrame, runs: list[datetime], policy: PollPolicy
) -> dict[str, int]:
    """Replay `runs`, sorted ascending. Videos a run has already updated are no longer due in it."""
    run_literals = ", ".join(f"TIMESTAMP '{run.isoformat()}'" for run in runs)
    polls = polls.filter(col("run_at").between(runs[0], runs[-1])).filter(
        f"run_at IN ({run_literals})"
    )
    known_overwrites = get_overwrites(attempt, VIDEOS)
    due_df = due_videos(attempt.read(VIDEOS), runs[-1], policy)
    replayed = materialize(_replay_answers(due_df, poll_answers(polls, policy), policy))
    applied = replayed.select("video_id", inline("applied"))
    counts = count_by_label(applied, "outcome", OUTCOMES[:3])

    if counts["rejected"]:
        _quarantine_rejected(attempt, applied, across_runs=True)
    _store_snapshots(attempt, applied, runs)
    if counts["polled"] or counts["deleted"]:
        changed = replayed.filter("exists(applied, a -> a.outcome != 'rejected')")
        _store_states(attempt, known_overwrites, changed, runs[-1], policy)
    requests = polls.select("request_id", lit(policy.name).alias("policy"))
    attempt.append(REPLAYED_REQUESTS, requests)
    return counts


def _replay_answers(
    videos: DataFrame, poll_results: DataFrame, policy: PollPolicy
) -> DataFrame:
    """Return the final state of each video with results, and the results `applied` while it was due.

    Videos are independent, so each video's results (at most one per run) are aggregated in a
    single pass. Looping over the runs would rewrite the poll queue once per run.
    """
    result = struct("run_at", "outcome", *VIDEO_COUNTERS)
    results_by_video = poll_results.groupBy("video_id").agg(
        sort_array(collect_list(result)).alias("answers")
    )

    def build_accumulator(state: Column, applied: Column) -> Column:
        return struct(state.alias("state"), applied.alias("applied"))

    def apply_result(acc: Column, result: Column) -> Column:
        state, run_at = acc["state"], result["run_at"]
        next_acc = build_accumulator(
            policy.next_state(state, result["outcome"], run_at),
            array_append(acc["applied"], result),
        )
        return when(policy.is_due(state, run_at), next_acc).otherwise(acc)

    initial_acc = build_accumulator(struct(*POLL_STATE), F.slice("answers", 1, 0))
    return (
        videos.join(results_by_video, "video_id")
        .select(
            "video_id", aggregate("answers", initial_acc, apply_result).alias("end")
        )
        .select("video_id", "end.state.*", "end.applied")
    )


def _filter_by_outcome(poll_results: DataFrame, outcome: str) -> DataFrame:
    filtered = poll_results.filter(col("outcome") == outcome)
    return filtered.selectExpr("video_id", "run_at AS scraped_at", *VIDEO_COUNTERS)


def _quarantine_rejected(
    attempt: Attempt, poll_results: DataFrame, across_runs: bool = False
) -> None:
    rejected = _filter_by_outcome(poll_results, "rejected").withColumn(
        "problem", lit("negative_counter")
    )
    quarantine(attempt, rejected, SNAPSHOTS, across_runs)


def _store_snapshots(
    attempt: Attempt, poll_results: DataFrame, runs: list[datetime]
) -> DataFrame:
    """Append a snapshot for each 'polled' result that lacks one, and read back the new rows."""
    existing_keys = (
        _snapshots_during(attempt, runs).select("video_id", "scraped_at").distinct()
    )
    new_df = materialize(
        _filter_by_outcome(poll_results, "polled").join(
            existing_keys, existing_keys.columns, "left_anti"
        )
    )
    if new_df.isEmpty() and attempt.warehouse.live(SNAPSHOTS):
        return empty(new_df.sparkSession, SNAPSHOTS)
    with_ids = assign_ids(
        new_df, "id", attempt.last_id(SNAPSHOTS), order=["scraped_at", "video_id"]
    )
    return attempt.append(SNAPSHOTS, with_ids)


def _store_states(
    attempt: Attempt,
    basis: set[Write],
    changed: DataFrame,
    as_of: datetime,
    policy: PollPolicy,
) -> None:
    write_changes(
        attempt,
        VIDEOS,
        changed,
        partial(rescheduled, as_of=as_of, policy=policy),
        basis,
    )


def _snapshots_during(attempt: Attempt, runs: list[datetime]) -> DataFrame:
    """Read snapshots from the first to the last of `runs`, scanning only their date partitions."""
    snapshots = attempt.read(
        SNAPSHOTS, missing_ok=True, dates={to_utc(run).date() for run in runs}
    )
    return snapshots.filter(
        col("scraped_at").between(
            timestamp_literal(runs[0]), timestamp_literal(runs[-1])
        )
    )


def _stored_outcomes(
    attempt: Attempt, processed_videos: DataFrame, as_of: datetime
) -> DataFrame:
    """Reconstruct poll outcomes from the videos and snapshots written by an earlier attempt."""
    outcome = when(col("next_poll_at").isNull(), "deleted").otherwise("polled")
    return processed_videos.join(
        deduplicate_snapshots(_snapshots_during(attempt, [as_of])), "video_id", "left"
    ).select("video_id", outcome.alias("outcome"), *POLL_STATE, *VIDEO_COUNTERS)
