"""Streaming jobs: restarts resume without loss or repeats, final results
equal the batch jobs, and watermarks drop late rows."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rivulet.plans.actions import actions, enrich_as_of, profiles
from rivulet.streaming import jobs

ACTION_SCHEMA = pa.schema([("seq", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")), ("line", pa.string())])
TICK_L = pa.schema([("seq", pa.int64()), ("k", pa.string()), ("t", pa.int32())])
TICK_R = pa.schema([("seq", pa.int64()), ("k", pa.string()), ("t", pa.int32()), ("v", pa.int32())])
LISTING = pa.schema(
    [("path", pa.string()), ("modified_at", pa.timestamp("us", tz="UTC")), ("line_no", pa.int32()), ("line", pa.string())]
)
FEED_I = pa.schema([("seq", pa.int64()), ("value", pa.int32())])
FEED_L = pa.schema([("seq", pa.int64()), ("value", pa.int64())])


def put(folder, step, schema, rows):
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)}, schema=schema)
    pq.write_table(table, os.path.join(folder, f"step{step}.parquet"))


def stream(spark, folder, schema):
    return spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)


def at(seq):
    return dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seq)


# Action and profile lines below are made up for the tests.
STEP1_ACTIONS = [(s, at(s), f"{'hot' if s % 3 else s % 5},ev{s}") for s in range(1, 60)] + [(60, at(60), "short")]
STEP2_ACTIONS = [(s, at(s), f"{'hot' if s % 2 else s % 5},ev{s}") for s in range(61, 130)] + [(130, at(130), "")]
STEP1_PROFILES = [(10, at(10), "hot,30,Oslo"), (20, at(20), "2,40,")]
STEP2_PROFILES = [(70, at(70), "hot,31,Lima"), (90, at(90), "2,41,Rome"), (91, at(91), "4,,x")]


def test_running_actions_resume(spark, scratch):
    src, state = f"{scratch}/actions", f"{scratch}/state"
    put(src, 1, ACTION_SCHEMA, STEP1_ACTIONS)
    first = jobs.running_actions(stream(spark, src, ACTION_SCHEMA), state)
    put(src, 2, ACTION_SCHEMA, STEP2_ACTIONS)
    final = jobs.running_actions(stream(spark, src, ACTION_SCHEMA), state)
    assert first.count() < final.count()
    batch = actions(spark.read.parquet(src)).select("seq", "user_id", "event_id")
    from pyspark.sql import Window

    want = batch.withColumn("cnt", F.count("*").over(Window.partitionBy("user_id").orderBy("seq")))
    assert sorted(final.collect()) == sorted(want.collect())


def test_actions_per_user_resume(spark, scratch):
    src, state = f"{scratch}/actions", f"{scratch}/state"
    put(src, 1, ACTION_SCHEMA, STEP1_ACTIONS)
    jobs.actions_per_user(stream(spark, src, ACTION_SCHEMA), state)
    put(src, 2, ACTION_SCHEMA, STEP2_ACTIONS)
    final = jobs.actions_per_user(stream(spark, src, ACTION_SCHEMA), state)
    want = actions(spark.read.parquet(src)).groupBy("user_id").agg(F.count("*").alias("cnt"))
    assert sorted(final.collect()) == sorted(want.collect())


def test_as_of_stream_equals_batch(spark, scratch):
    a, p, state = f"{scratch}/a", f"{scratch}/p", f"{scratch}/state"
    put(a, 1, ACTION_SCHEMA, STEP1_ACTIONS)
    put(p, 1, ACTION_SCHEMA, STEP1_PROFILES)
    jobs.as_of_enrich(stream(spark, a, ACTION_SCHEMA), stream(spark, p, ACTION_SCHEMA), state)
    put(a, 2, ACTION_SCHEMA, STEP2_ACTIONS)
    put(p, 2, ACTION_SCHEMA, STEP2_PROFILES)
    final = jobs.as_of_enrich(stream(spark, a, ACTION_SCHEMA), stream(spark, p, ACTION_SCHEMA), state)
    want = enrich_as_of(actions(spark.read.parquet(a)), profiles(spark.read.parquet(p)))
    assert sorted(final.collect()) == sorted(want.collect())
    assert final.where("profile_seq = 70").count() > 0


def test_new_files_versus_rescan(spark, scratch):
    src = f"{scratch}/listing"
    t0, t1, t2 = at(0), at(100), at(200)
    steps = [
        [("a", t0, 1, "x y x")],
        [("a", t1, 1, "x y x"), ("a", t1, 2, "x z")],
        [("b", t2, 1, "x"), ("b", t2, 1, "x")],  # a version listed twice
    ]
    expected_new = [{"x": 2, "y": 1}, {"x": 2, "y": 1}, {"x": 3, "y": 1}]
    expected_rescan = [{"x": 2, "y": 1}, {"x": 5, "y": 2, "z": 1}, {"x": 6, "y": 2, "z": 1}]
    for i, rows in enumerate(steps):
        put(src, i, LISTING, rows)
        new = jobs.word_count_new_files(stream(spark, src, LISTING), f"{scratch}/new_files")
        again = jobs.word_count_rescan(stream(spark, src, LISTING), f"{scratch}/rescan")
        assert {r.word: r.cnt for r in new.collect()} == expected_new[i]
        assert {r.word: r.cnt for r in again.collect()} == expected_rescan[i]


def test_rolling_word_count_resumes(spark, scratch):
    src, state = f"{scratch}/listing", f"{scratch}/state"
    put(src, 0, LISTING, [("a", at(0), 1, "x y x"), ("a", at(0), 2, "")])
    jobs.word_count_rolling(stream(spark, src, LISTING), state)
    put(src, 1, LISTING, [("b", at(5), 1, " x\r"), ("a", at(9), 1, "x x x")])
    got = sorted(tuple(r) for r in jobs.word_count_rolling(stream(spark, src, LISTING), state).collect())
    assert got == [
        ("a", 1, 0, "x", 1), ("a", 1, 1, "y", 1), ("a", 1, 2, "x", 2), ("a", 2, 0, "", 1),
        ("b", 1, 0, "", 2), ("b", 1, 1, "x", 3),
    ]


def test_window_join_drops_late_rows(spark, scratch):
    left, right, state = f"{scratch}/l", f"{scratch}/r", f"{scratch}/state"
    steps = [
        ([(1, "a", 8)], [(2, "a", 8, 1)]),
        ([(3, "a", 2)], [(4, "a", 9, 1)]),
        ([(5, "z", 10)], [(6, "y", 10, 1)]),
        ([(7, "a", 3)], [(8, "a", 4, 1)]),
    ]
    for i, (lrows, rrows) in enumerate(steps):
        put(left, i, TICK_L, lrows)
        put(right, i, TICK_R, rrows)
        got = jobs.window_join(stream(spark, left, TICK_L), stream(spark, right, TICK_R), state)
    assert sorted((r.left_seq, r.right_seq) for r in got.collect()) == [(1, 2), (1, 4), (3, 2), (3, 4)]


def test_cogroup_report_emits_every_pane_at_close(spark, scratch):
    left, right = f"{scratch}/l", f"{scratch}/r"
    put(left, 0, TICK_L, [(i, k, t) for i, (k, t) in enumerate([("a", 1), ("a", 2), ("b", 3), ("c", 4)])])
    put(right, 0, TICK_R, [(100 + i, k, t, v) for i, (k, t, v) in enumerate(
        [("a", 1, 1), ("a", 11, 1), ("b", 2, 1), ("b", 12, 1), ("c", 14, 1), ("d", 15, 1)])])
    got = jobs.cogroup_report(stream(spark, left, TICK_L), stream(spark, right, TICK_R), f"{scratch}/state")
    lines = sorted((r.window_start, r.k, r.side, r.line) for r in got.collect())
    assert [x[3] for x in lines] == ["a1", "a2", "a11", "b3", "b21", "c4", "a111", "b121", "c141", "d151"]


def test_tick_window_totals_bounds(spark, scratch):
    right = f"{scratch}/r"
    state = f"{scratch}/state"
    put(right, 0, TICK_R, [(1, "a", 1, 2), (2, "a", 3, None), (3, "a", 12, 1)])
    jobs.tick_window_totals(stream(spark, right, TICK_R), state)
    put(right, 1, TICK_R, [(4, "a", 4, 5), (5, "b", 13, 1)])  # a (t=4) is late: 12 >= 5
    got = jobs.tick_window_totals(stream(spark, right, TICK_R), state)
    assert sorted(tuple(r) for r in got.collect()) == [("a", 0, 2, 2), ("a", 10, 1, 1), ("b", 10, 1, 1)]


def test_labelled_merge_resume(spark, scratch):
    i, l_, state = f"{scratch}/i", f"{scratch}/l", f"{scratch}/state"
    put(i, 0, FEED_I, [(1, -2), (2, None), (3, 2**31 - 1)])
    put(l_, 0, FEED_L, [(4, 2**63 - 1), (5, -(2**63))])
    jobs.labelled_merge(stream(spark, i, FEED_I), stream(spark, l_, FEED_L), state)
    put(i, 1, FEED_I, [(6, 1), (7, 1)])
    got = sorted(tuple(r) for r in jobs.labelled_merge(stream(spark, i, FEED_I), stream(spark, l_, FEED_L), state).collect())
    assert got == [
        ("stream1", 1, "stream1: -2"), ("stream1", 2, "stream1: null"), ("stream1", 3, "stream1: 2147483647"),
        ("stream1", 6, "stream1: 1"), ("stream1", 7, "stream1: 1"),
        ("stream2", 4, "stream2: 9223372036854775807"), ("stream2", 5, "stream2: -9223372036854775808"),
    ]


def test_text_folder_stream_reads_new_files_once(spark, scratch):
    from rivulet.sources.folder import text_folder_stream

    folder, state = f"{scratch}/inbox", f"{scratch}/state"
    os.makedirs(folder)
    with open(f"{folder}/a.txt", "w", newline="") as fh:
        fh.write("x y x\r\n")
    got = jobs.word_count_text_folder(text_folder_stream(spark, folder), state)
    assert {r.word: r.cnt for r in got.collect()} == {"x": 2, "y": 1}
    with open(f"{folder}/b.txt", "w", newline="") as fh:
        fh.write("x\n\nz  \n")
    got = jobs.word_count_text_folder(text_folder_stream(spark, folder), state)
    assert {r.word: r.cnt for r in got.collect()} == {"x": 3, "y": 1, "z": 1, "": 1}


def test_enrichment_misses_resume(spark, scratch):
    a, p, state = f"{scratch}/a", f"{scratch}/p", f"{scratch}/state"
    put(a, 1, ACTION_SCHEMA, STEP1_ACTIONS)
    put(p, 1, ACTION_SCHEMA, STEP1_PROFILES)
    jobs.enrichment_misses(stream(spark, a, ACTION_SCHEMA), stream(spark, p, ACTION_SCHEMA), state)
    put(a, 2, ACTION_SCHEMA, STEP2_ACTIONS)
    put(p, 2, ACTION_SCHEMA, STEP2_PROFILES)
    got = jobs.enrichment_misses(stream(spark, a, ACTION_SCHEMA), stream(spark, p, ACTION_SCHEMA), state)
    acts = actions(spark.read.parquet(a)).select("user_id", "seq")
    first = profiles(spark.read.parquet(p)).groupBy("user_id").agg(F.min("seq").alias("first_profile_seq"))
    missed = F.col("first_profile_seq").isNull() | (F.col("first_profile_seq") > F.col("seq"))
    want = acts.join(first, "user_id", "left").groupBy("user_id").agg(
        F.count("*").alias("n_actions"), F.count_if(missed).alias("n_missed"), F.min("first_profile_seq").alias("first_profile_seq")
    )
    assert sorted(got.collect()) == sorted(want.collect())


def test_enrichment_does_not_depend_on_the_cut_into_batches(spark, scratch):
    # Made-up lines; user u's profiles come before, between and after its actions.
    acts = [(s, at(s), line) for s, line in [(3, "u,e1"), (10, "u,e2"), (12, "v,e3"), (20, "u,e4"), (21, "x"), (40, "u,e5")]]
    profs = [(s, at(s), line) for s, line in [(5, "u,1,A"), (12, "v,2,B"), (15, "short"), (20, "u,3,C"), (30, "u,4,D")]]
    put(f"{scratch}/all_a", 0, ACTION_SCHEMA, acts)
    put(f"{scratch}/all_p", 0, ACTION_SCHEMA, profs)
    want = sorted(
        enrich_as_of(
            actions(spark.read.parquet(f"{scratch}/all_a")), profiles(spark.read.parquet(f"{scratch}/all_p"))
        ).collect()
    )
    cuts = {
        "profiles_behind": [(2, 0), (5, 1), (6, 3), (6, 5)],
        "actions_behind": [(0, 4), (1, 5), (4, 5), (6, 5)],
        "in_turn": [(1, 1), (3, 2), (6, 5)],
    }
    for name, ends in cuts.items():
        a, p, state = (f"{scratch}/{name}/{x}" for x in ("a", "p", "state"))
        for step, ((i, j), (to_i, to_j)) in enumerate(zip([(0, 0), *ends], ends)):
            put(a, step, ACTION_SCHEMA, acts[i:to_i])
            put(p, step, ACTION_SCHEMA, profs[j:to_j])
            got = jobs.as_of_enrich(
                stream(spark, a, ACTION_SCHEMA), stream(spark, p, ACTION_SCHEMA), state, complete=to_i + to_j == 11
            )
        assert sorted(got.collect()) == want, name


def test_waiting_actions_are_shown_but_written_once(spark, scratch):
    a, p, state = f"{scratch}/a", f"{scratch}/p", f"{scratch}/state"
    put(a, 0, ACTION_SCHEMA, [(10, at(10), "u,e1")])
    put(p, 0, ACTION_SCHEMA, [(2, at(2), "u,1,A")])

    def lines():
        return [r.value for r in spark.read.text(f"{state}/lines").collect()]

    for complete in (False, True, True):
        for writer in jobs.action_enrichment(stream(spark, a, ACTION_SCHEMA), stream(spark, p, ACTION_SCHEMA), state):
            jobs.run(writer)
        got = jobs.enriched_lines(spark, state, complete).collect()
        assert [tuple(r) for r in got] == [(10, "u,e1,1,A")]
        assert lines() == (["u,e1,1,A"] if complete else [])


def test_cogroup_report_goes_on_after_a_resume(spark, scratch):
    left, right, state = f"{scratch}/l", f"{scratch}/r", f"{scratch}/state"
    last = 2**31 - 2
    put(left, 0, TICK_L, [(1, "a", 1), (2, "a", 7)])
    put(right, 0, TICK_R, [(3, "a", 8, 1)])
    first = jobs.cogroup_report(stream(spark, left, TICK_L), stream(spark, right, TICK_R), state)
    assert sorted(r.seq for r in first.collect()) == [1, 2, 3]
    put(left, 1, TICK_L, [(4, "a", 9), (5, "b", 12)])
    put(right, 1, TICK_R, [(6, "a", 11, 1), (7, "a", last, 2)])
    got = jobs.cogroup_report(stream(spark, left, TICK_L), stream(spark, right, TICK_R), state)
    assert sorted((r.seq, r.line) for r in got.collect()) == [
        (1, "a1"), (2, "a7"), (3, "a81"), (4, "a9"), (5, "b12"), (6, "a111"), (7, f"a{last}2"),
    ]


def test_topic_words_count_old_records_after_a_resume(spark, scratch):
    schema = pa.schema([
        ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")), ("key", pa.binary()), ("value", pa.binary()),
    ])
    src, state = f"{scratch}/records", f"{scratch}/state"
    put(src, 0, schema, [("lines", 0, 0, at(10 * 86400), None, b"x y")])
    jobs.topic_word_count(stream(spark, src, schema), state)
    old, again = ("lines", 1, 0, at(0), None, b"x"), ("lines", 0, 0, at(10 * 86400), None, b"x y")
    put(src, 1, schema, [old, again])
    got = jobs.topic_word_count(stream(spark, src, schema), state)
    assert {r.word: r.cnt for r in got.collect()} == {"x": 2, "y": 1}


def test_file_version_split_over_two_runs_is_read_whole(spark, scratch):
    src = f"{scratch}/listing"
    steps = [
        [("a", at(50), 1, "x"), ("b", at(5), 1, "z")],
        [("a", at(50), 1, "x"), ("a", at(50), 2, "y"), ("b", at(1), 1, "old")],  # the rest, and an older time
    ]
    for i, rows in enumerate(steps):
        put(src, i, LISTING, rows)
        new = jobs.word_count_new_files(stream(spark, src, LISTING), f"{scratch}/new_files")
        again = jobs.word_count_rescan(stream(spark, src, LISTING), f"{scratch}/rescan")
    assert {r.word: r.cnt for r in new.collect()} == {"x": 1, "y": 1, "z": 1}
    assert {r.word: r.cnt for r in again.collect()} == {"x": 1, "y": 1, "z": 1, "old": 1}


def test_late_older_profile_does_not_replace_a_newer_one(spark, scratch):
    a, p, state = f"{scratch}/a", f"{scratch}/p", f"{scratch}/state"
    put(a, 1, ACTION_SCHEMA, [(75, at(75), "u,e1")])
    put(p, 1, ACTION_SCHEMA, [(70, at(70), "u,70,new")])
    jobs.as_of_enrich(stream(spark, a, ACTION_SCHEMA), stream(spark, p, ACTION_SCHEMA), state)
    put(a, 2, ACTION_SCHEMA, [(80, at(80), "u,e2")])
    put(p, 2, ACTION_SCHEMA, [(60, at(60), "u,60,old")])
    got = jobs.as_of_enrich(stream(spark, a, ACTION_SCHEMA), stream(spark, p, ACTION_SCHEMA), state)
    assert {(r.event_id, r.profile_seq, r.city) for r in got.collect()} == {("e1", 70, "new"), ("e2", 70, "new")}


def test_archive_holds_each_event_once_in_few_files(spark, scratch):
    src, state = f"{scratch}/actions", f"{scratch}/state"
    want = {}
    for step in range(12):  # made-up lines; event e0 comes again every time, over two days
        rows = [(step * 10 + i, at(step * 9000 + i), f"u{step},e{i * step}") for i in range(3)] + [(step * 10 + 5, at(0), "x")]
        for seq, time, line in rows[:3]:
            want.setdefault(line.split(",")[1], (seq, time.date(), line.split(",")[0]))
        put(src, step, ACTION_SCHEMA, rows)
        jobs.run(jobs.action_archive(stream(spark, src, ACTION_SCHEMA), state))
        if step in (0, 8, 9, 11):
            got = jobs.stored_rows(spark, state, jobs.ARCHIVED).collect()
            assert sorted((r.event_id, r.seq, r.day, r.user_id) for r in got) == sorted((e, *v) for e, v in want.items())
    files = jobs.StepTables(spark, f"{state}/rows").files("rows")
    assert sorted(files) == ["2026-03-02", "2026-03-03"] and max(map(len, files.values())) <= 9
