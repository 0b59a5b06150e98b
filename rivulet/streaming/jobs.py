"""Streaming jobs: each takes its input streams and a state folder, runs the
query over everything available, and returns the final result as a table.

Progress (the checkpoint), operator state and written output live in the
state folder, so calling a job again with the same folder after new input
arrived resumes exactly where the previous run stopped: nothing is counted
twice and nothing is missed.

Results are stored tables that change once per micro-batch (see
:mod:`rivulet.sinks.steps`): a replayed batch changes nothing, and the number of
files follows the size of the result, however long a query runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rivulet.functions.text import null_as_text, strip_one_cr, words
from rivulet.operators.combine import cogroup_line, join_line, labelled, merge
from rivulet.operators.enrich import lookup
from rivulet.operators.keyed import latest as latest_rows
from rivulet.operators.parse import parse_lines, short_lines
from rivulet.plans.common import arrival_levels, line_levels, utc_day
from rivulet.sinks.steps import Files, StepTables
from rivulet.sources.folder import line_positions
from rivulet.sources.topics import keyed_check
from rivulet.streaming.enrichment import ENRICHED, enriched_so_far, enrichment, release
from rivulet.streaming.runner import appended, folded, run, steps, stored_rows
from rivulet.streaming.state import DEFAULT_BUCKETS, first_versions, new_versions, running_totals, sums
from rivulet.workspace import run_folder


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _write_text(tables: StepTables, rows: Files, schema: str, folder: str) -> None:
    tables.stored(rows, schema).select("line").write.mode("overwrite").text(folder)


def _line_writer(df: DataFrame, state: str) -> DataStreamWriter:
    """Appends rows to a table and their ``line`` to a text sink."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)

    def both(tables: StepTables, batch: DataFrame, batch_id: int) -> None:
        rows = tables.write(batch)
        _write_text(tables, rows, schema, f"{state}/lines/batch={batch_id}")
        tables.publish(batch_id, add={"rows": rows})

    return steps(df, state, "rows", both)


def _actions(lines: DataFrame) -> DataFrame:
    return parse_lines(lines, ["user_id", "event_id"], ["seq"])


def _profiles(lines: DataFrame) -> DataFrame:
    return parse_lines(lines, ["user_id", "age", "city"], ["seq"])


def actions_per_user(action_lines: DataFrame, state: str) -> DataFrame:
    """Continuously updated action count per user."""
    counted = _actions(action_lines).select("user_id", F.lit(1).cast("long").alias("cnt"))
    run(folded(counted, state, ["user_id"], sums(["user_id"], "cnt")))
    return stored_rows(_spark(action_lines), state, "user_id string, cnt long")


def running_actions(action_lines: DataFrame, state: str) -> DataFrame:
    """Per valid action, its user's count so far; emitted once, never revised."""
    acts = _actions(action_lines).select("seq", "user_id", "event_id")
    run(running_totals(acts, state, "user_id", ["seq"], arrival_levels(F.col("seq"))))
    return stored_rows(_spark(action_lines), state, "seq long, user_id string, event_id string, cnt long")


def running_tick_sum(right: DataFrame, state: str) -> DataFrame:
    """Per tick, its key's running sum of readings (null keys as one group,
    null readings adding nothing); emitted once."""
    ticks = right.select("seq", "k", "v")
    run(running_totals(ticks, state, "k", ["seq"], arrival_levels(F.col("seq")), value="v", out="running_v"))
    return stored_rows(_spark(right), state, "seq long, k string, v int, running_v long")


def tick_totals(right: DataFrame, state: str) -> DataFrame:
    """Rows and summed readings per key (null keys as one group),
    continuously updated."""
    ticks = right.select("k", F.lit(1).cast("long").alias("n_rows"), F.coalesce("v", F.lit(0)).cast("long").alias("total_v"))
    run(folded(ticks, state, ["k"], sums(["k"], "n_rows", "total_v")))
    return stored_rows(_spark(right), state, "k string, n_rows long, total_v long")


def latest_tick(right: DataFrame, state: str) -> DataFrame:
    """The last tick by arrival per non-null key, whole, continuously
    maintained."""
    ticks = right.where(F.col("k").isNotNull()).select("k", "seq", "t", "v")
    run(folded(ticks, state, ["k"], lambda rows: latest_rows(rows, ["k"], "seq", ["t", "v"])))
    return stored_rows(_spark(right), state, "k string, seq long, t int, v int")


def latest_profile(profile_lines: DataFrame, state: str) -> DataFrame:
    """Continuously maintained snapshot: the newest valid line per user."""
    profs = _profiles(profile_lines).select("user_id", "seq", "age", "city")
    run(folded(profs, state, ["user_id"], lambda rows: latest_rows(rows, ["user_id"], "seq", ["age", "city"])))
    return stored_rows(_spark(profile_lines), state, "user_id string, seq long, age string, city string")


def profile_lookup(action_lines: DataFrame, snapshot: DataFrame, state: str) -> DataFrame:
    """Streaming actions enriched from a fixed snapshot (stream-static join)."""
    acts = _actions(action_lines).select("seq", "user_id", "event_id")
    enriched = lookup(acts, snapshot.select("user_id", "age", "city"), "user_id").select(
        "seq", "user_id", "event_id", "age", "city"
    )
    run(appended(enriched, state))
    return stored_rows(
        _spark(action_lines), state, "seq long, user_id string, event_id string, age string, city string"
    )


def as_of_enrich(action_lines: DataFrame, profile_lines: DataFrame, state: str, complete: bool = False) -> DataFrame:
    """Actions with the latest profile up to their ``seq``, a profile first on a
    tie; each action is written once, when the profiles have passed it.

    Actions that still wait are in the result too, with the profile known by now.
    ``complete`` says that no more profiles will come, and writes them."""
    run(enrichment(action_lines, profile_lines, state))
    tables = StepTables(_spark(action_lines), f"{state}/rows")
    if complete:
        release(tables)
    return enriched_so_far(tables)


def action_enrichment(
    action_lines: DataFrame, profile_lines: DataFrame, state: str
) -> list[DataStreamWriter]:
    """Writers of two queries: enriched actions, also as text lines below
    ``lines``, and lines too short to parse (``quarantine``). Start them with a
    trigger of your choice, to run until stopped, or pass them to
    :func:`rivulet.streaming.runner.run`. :func:`enriched_lines` reads the
    result."""
    short = short_lines(action_lines, 2, "action").unionByName(short_lines(profile_lines, 3, "profile"))
    return [
        enrichment(action_lines, profile_lines, state, emit=_enriched_text(state)),
        appended(short, state, "quarantine"),
    ]


def _enriched_text(state: str, after: str = ""):
    def emit(tables: StepTables, rows: Files, step: int) -> None:
        lines = _enriched_line(tables.stored(rows, ENRICHED)).select("line")
        lines.write.mode("overwrite").text(f"{state}/lines/batch={step}{after}")

    return emit


def _enriched_line(rows: DataFrame) -> DataFrame:
    line = F.concat_ws(",", "user_id", "event_id", null_as_text("age"), null_as_text("city"))
    return rows.select("seq", line.alias("line"))


def enriched_lines(spark: SparkSession, state: str, complete: bool = False) -> DataFrame:
    """``seq, line`` of all actions that :func:`action_enrichment` has taken up;
    see :func:`as_of_enrich` for those that still wait and for ``complete``."""
    tables = StepTables(spark, f"{state}/rows")
    if complete:
        release(tables, _enriched_text(state, "-rest"))
    return _enriched_line(enriched_so_far(tables))


def enrichment_misses(
    action_lines: DataFrame, profile_lines: DataFrame, state: str, complete: bool = False
) -> DataFrame:
    """Per user, over both streams: valid actions, actions that arrived before
    any profile of the user, and the first profile's seq."""
    actions = as_of_enrich(action_lines, profile_lines, state, complete)
    counts = actions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_actions"), F.count_if(F.col("profile_seq").isNull()).alias("n_missed")
    )
    firsts = _profiles(profile_lines).select("user_id", F.col("seq").alias("first_profile_seq"))

    def first(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id").agg(F.min("first_profile_seq").alias("first_profile_seq"))

    run(folded(firsts, state, ["user_id"], first, "first_profiles"))
    stored = stored_rows(_spark(action_lines), state, "user_id string, first_profile_seq long", "first_profiles")
    return counts.join(stored, "user_id", "left")


ARCHIVED = "event_id string, day date, seq long, received_at timestamp, user_id string"


def action_archive(action_lines: DataFrame, state: str) -> DataStreamWriter:
    """Writer of a query that archives every event once, by its first valid line,
    in a table cut by UTC day. Redeliveries add nothing, however late they come:
    each micro-batch is compared with the event ids of the archive. Lines must
    arrive in ``seq`` order."""

    def step(tables: StepTables, batch: DataFrame, batch_id: int) -> None:
        valid = parse_lines(batch, ["user_id", "event_id"], ["seq", "received_at"])
        first = F.min(F.struct("seq", "received_at", "user_id")).alias("_first")
        events = valid.groupBy("event_id").agg(first).select(
            "event_id", utc_day(F.col("_first.received_at")).alias("day"), "_first.*"
        )
        fresh = events.join(tables.read("rows", ARCHIVED).select("event_id"), "event_id", "left_anti")
        tables.publish(batch_id, add={"rows": tables.write(fresh.withColumn("_day", F.col("day")), by="_day")})

    return steps(action_lines, state, "rows", step)


def _timed(df: DataFrame, cols: list[str]) -> DataFrame:
    return (
        df.where(F.col("t").isNotNull())
        .select(*cols, F.timestamp_seconds("t").alias("ts"))
        .withWatermark("ts", "0 seconds")
    )


def _window_pairs(left: DataFrame, right: DataFrame, size: int) -> DataFrame:
    span = f"{size} seconds"
    lt = _timed(left.where(F.col("k").isNotNull()), ["seq", "k", "t"]).select(
        F.col("seq").alias("left_seq"), F.col("k").alias("lk"), F.col("t").alias("left_t"), F.window("ts", span).alias("lw")
    )
    rt = _timed(right.where(F.col("k").isNotNull()), ["seq", "k", "t", "v"]).select(
        F.col("seq").alias("right_seq"), F.col("k").alias("rk"), F.col("t").alias("right_t"), "v",
        F.window("ts", span).alias("rw"),
    )
    return lt.join(rt, (F.col("lk") == F.col("rk")) & (F.col("lw") == F.col("rw")))


def join_report(left: DataFrame, right: DataFrame, state: str, size: int = 10) -> DataStreamWriter:
    """Writer of a query that joins as :func:`window_join` does and appends one
    text line per pair (``left_seq, right_seq, line`` below ``rows``, the text
    below ``lines``). Start it with a trigger to run until stopped."""
    line = join_line(F.col("lk"), F.col("left_t"), F.col("right_t"), F.col("v"))
    return _line_writer(_window_pairs(left, right, size).select("left_seq", "right_seq", line.alias("line")), state)


def window_join(left: DataFrame, right: DataFrame, state: str, size: int = 10) -> DataFrame:
    """Stream-stream inner join by key and tumbling window with zero-delay
    watermarks (the slower input rules); pairs are emitted as soon as both
    rows are there, late rows are dropped and closed windows leave state."""
    pairs = _window_pairs(left, right, size).select(
        "left_seq", "right_seq", F.col("lk").alias("k"),
        F.unix_seconds(F.col("lw.start")).alias("window_start"),
    )
    run(appended(pairs, state))
    return stored_rows(_spark(left), state, "left_seq long, right_seq long, k string, window_start long")


def _open_windows(spark: SparkSession, state: str, name: str) -> DataFrame | None:
    """Grouping keys (``key``) and aggregates (``value``) of the windows that
    query ``name`` still holds open, read from its checkpoint. The stream's own
    state stays as it is, so a later run goes on filling these windows. ``None``
    before the first micro-batch."""
    checkpoint = f"{state}/checkpoint/{name}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/state/0/0")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    return spark.read.format("statestore").load(checkpoint)


def cogroup_report(
    left: DataFrame, right: DataFrame, state: str, size: int = 5, include_open: bool = True
) -> DataFrame:
    """Co-group report per key and tumbling window with zero-delay
    watermarks: each pane's rows are emitted as text lines once its window
    closes. With ``include_open`` the result also shows the rows of windows that
    are still open; they are emitted by the run that closes their window."""
    spark = _spark(left)

    def side(name: str, ticks: DataFrame) -> DataFrame:
        if name == "left":
            ticks = ticks.withColumn("v", F.lit(None).cast("int"))
        return _timed(ticks, ["seq", "k", "t", "v"]).withColumn("side", F.lit(name))

    def lines(window: str) -> list:
        return [
            "side", "seq", "k", F.unix_seconds(F.col(f"{window}.start")).alias("window_start"),
            cogroup_line(F.col("side"), F.col("k"), F.col("t"), F.col("v")).alias("line"),
        ]

    # Grouping by the row itself as well as the pane keeps one small state
    # entry per row, spread by hash, instead of a list per pane; every row of a
    # pane is still emitted when its window closes, and late rows are dropped.
    rows = side("left", left).unionByName(side("right", right))
    closed = rows.groupBy("k", F.window("ts", f"{size} seconds").alias("w"), "side", "seq", "t", "v").count()
    run(appended(closed.select(*lines("w")), state))
    schema = "side string, seq long, k string, window_start long, line string"
    emitted = stored_rows(spark, state, schema)
    still_open = _open_windows(spark, state, "rows") if include_open else None
    if still_open is None:
        return emitted
    names = ["k", "w", "side", "seq", "t", "v"]
    keys = still_open.select(*(F.col("key")[n].alias(a) for n, a in zip(still_open.schema["key"].dataType.names, names)))
    return emitted.unionByName(keys.select(*lines("w")))


def tick_window_totals(right: DataFrame, state: str, size: int = 5, include_open: bool = True) -> DataFrame:
    """Readings per key and tumbling window with a zero-delay watermark, each
    window emitted once when it closes. With ``include_open`` the result also
    shows the totals so far of windows that are still open."""
    spark = _spark(right)
    rows = _timed(right, ["k", "t", "v"])
    totals = rows.groupBy("k", F.window("ts", f"{size} seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.coalesce("v", F.lit(0))).alias("total_v")
    )
    out = totals.select("k", F.unix_seconds("w.start").alias("window_start"), "n_rows", "total_v")
    run(appended(out, state))
    emitted = stored_rows(spark, state, "k string, window_start long, n_rows long, total_v long")
    still_open = _open_windows(spark, state, "rows") if include_open else None
    if still_open is None:
        return emitted
    (key, window), (count, total) = (still_open.schema[c].dataType.names for c in ("key", "value"))
    return emitted.unionByName(
        still_open.select(
            F.col("key")[key].alias("k"),
            F.unix_seconds(F.col("key")[window]["start"]).alias("window_start"),
            F.col("value")[count].alias("n_rows"),
            F.col("value")[total].alias("total_v"),
        )
    )


def _occurrences(lines: DataFrame) -> DataFrame:
    return lines.select(
        "path", "modified_at", "line_no",
        F.posexplode(words(strip_one_cr("line"))).alias("pos", "word"),
    )


def word_count_rolling(listing: DataFrame, state: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Running word counts over new files (each path at its first version),
    one row per word occurrence, emitted once.

    Two chained queries, each with its own checkpoint: the first keeps
    per-path state and appends the first-version lines to a folder; the
    second streams that folder and keeps per-word counts.
    """
    spark = _spark(listing)
    lines_folder = f"{state}/first_version_lines"
    firsts = first_versions(listing, buckets)
    run(
        firsts.writeStream.format("parquet")
        .option("path", lines_folder)
        .option("checkpointLocation", f"{state}/checkpoint/first_version_lines")
    )
    occ = _occurrences(spark.readStream.schema(firsts.schema).parquet(lines_folder))
    order = ["position", "line_no", "pos"]

    def place(batch: DataFrame) -> DataFrame:
        return line_positions(batch, batch, run_folder(spark, "word_count_rolling"))

    run(running_totals(occ, state, "word", order, line_levels(F.col("position")), prepare=place))
    schema = "path string, line_no int, pos int, word string, cnt long"
    return stored_rows(spark, state, schema)


POLL = "2 seconds"


def _totals(found: DataFrame, state: str, spark: SparkSession, poll: str | None = None) -> DataFrame:
    """Total per ``word`` of ``found``, updated with every micro-batch."""
    run(folded(found.select("word", F.lit(1).cast("long").alias("cnt")), state, ["word"], sums(["word"], "cnt")), poll)
    return stored_rows(spark, state, "word string, cnt long")


def word_count_new_files(
    listing: DataFrame, state: str, poll: str | None = POLL, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Word totals over a folder polled every ``poll`` where each new file is
    read once, at its first version; updated totals are emitted per
    micro-batch."""
    return _totals(_occurrences(first_versions(listing, buckets)), state, _spark(listing), poll)


def word_count_text_folder(lines: DataFrame, state: str, poll: str | None = POLL) -> DataFrame:
    """Word totals over a stream of text lines (for example
    :func:`rivulet.sources.folder.text_folder_stream`), polled every
    ``poll``; updated totals are emitted per micro-batch."""
    return _totals(lines.select(F.explode(words("line")).alias("word")), state, _spark(lines), poll)


def word_count_rescan(listing: DataFrame, state: str, poll: str | None = POLL) -> DataFrame:
    """Word totals over a folder polled every ``poll`` where every changed
    file is read again in full; updated totals are emitted per micro-batch."""
    return _totals(_occurrences(new_versions(listing)), state, _spark(listing), poll)


def labelled_merge(int_feed: DataFrame, long_feed: DataFrame, state: str) -> DataFrame:
    """Both feeds as labelled lines, appended per micro-batch to a table and
    a text sink."""
    merged = merge([labelled(int_feed, "stream1"), labelled(long_feed, "stream2")])
    run(_line_writer(merged, state))
    return stored_rows(_spark(int_feed), state, "source string, seq long, line string")


def _once(records: DataFrame, topic: str, captured: bool) -> DataFrame:
    """Records of one topic, each position once. A capture may list a
    position again at any time, so all positions seen stay in state; a broker
    delivers each position once and needs none."""
    records = records.where(F.col("topic") == topic)
    return records.dropDuplicates(["topic", "partition", "offset"]) if captured else records


def keyed_topic_check(records: DataFrame, state: str, topic: str = "test1", captured: bool = True) -> DataFrame:
    """Records of the keyed-number topic that break its format, quarantined
    per micro-batch as they arrive: ``partition, offset, reason``. With
    ``captured`` (a capture replayed as a stream) copies of a record count once."""
    run(appended(keyed_check(_once(records, topic, captured)), state, "quarantine"))
    return stored_rows(_spark(records), state, "partition int, offset bigint, reason string", "quarantine")


def topic_word_count(records: DataFrame, state: str, topic: str = "lines", captured: bool = True) -> DataFrame:
    """Running word totals over a topic's text values. With ``captured`` (a
    capture replayed as a stream) copies of a record count once."""
    text = strip_one_cr(F.make_valid_utf8(F.col("value").cast("string")))
    values = _once(records, topic, captured).where(F.col("value").isNotNull())
    return _totals(values.select(F.explode(words(text)).alias("word")), state, _spark(records))
