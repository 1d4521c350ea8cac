"""Plans that stay cheap on large logs: what a step compares, gathers or reads more than once."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from loghours.operators.allocate import allocate
from loghours.operators.clean import clean_log
from loghours.operators.summarize import FILES_PER_PIECE, summarize_hours
from loghours.plans import advanced, analytics, reports
from loghours.plans.facts import TESTER, load, with_seen


@pytest.fixture
def plan(capsys):
    def text(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out
    return text


def test_copies_are_compared_only_after_rows_are_dealt_out(spark, small_dir, plan):
    above, _, below = plan(clean_log(load(spark, small_dir).tester, TESTER)).partition("Exchange")
    assert "Aggregate" in above and "Aggregate" not in below


def test_a_date_is_read_without_taking_it_apart(spark, small_dir, plan):
    assert "split(" not in plan(clean_log(load(spark, small_dir).tester, TESTER))


def test_labels_are_split_by_compiled_steps(spark, small_dir, plan):
    assert "lambdafunction" not in plan(allocate(load(spark, small_dir).tester.drop("hours").withColumn("hours", F.lit(1.0)), TESTER.dims))


def test_keys_of_an_entry_are_worked_out_once(spark, small_dir, plan):
    text = plan(advanced.entry_hours_anomalies(spark, small_dir))
    assert "lambdafunction" not in text and not re.search(r"Filter .*md5", text)


def test_notes_are_trimmed_before_they_are_gathered(spark, small_dir, plan):
    gathering = [step for step in plan(reports.tester_hours_by_requestor(spark, small_dir)).splitlines() if "collect_list" in step]
    assert gathering and not any("trim" in step for step in gathering)


def test_a_long_task_text_is_put_together_from_pieces(spark, plan):
    n = 3 * FILES_PER_PIECE
    files = spark.createDataFrame([(f, dt.datetime(2024, 1, 1) + dt.timedelta(days=n - f)) for f in range(n)],
                                  "file_id bigint, modified_at timestamp_ntz")
    rows = spark.createDataFrame([(f, r, "Ana", "CSO", 1.0, f"note {f}.{r}") for f in range(n) for r in (7, 5)],
                                 "file_id bigint, row_seq bigint, requestor string, team string, hours double, task_details string")
    report = summarize_hours(with_seen(rows, files), ["requestor"], breakdown=False)
    # First by note, then by a span of files.
    assert len(re.findall(r"hashpartitioning\(requestor#\d+, team#\d+, \w+#", plan(report))) == 2
    details = report.first()["task_details"].split("\n")
    assert details[1:] == [f"  • note {f}.{r}" for f in reversed(range(n)) for r in (5, 7)]


def test_entries_are_counted_without_comparing_them(spark, small_dir, plan):
    days = analytics.overbooked_tester_days(spark, small_dir, limit=5.0)
    assert "distinct" not in plan(days)
    # The entry of 2024-01-31 names T2 twice and counts once.
    assert {(str(r.day), r.tester): (r.hours, r.entries) for r in days.collect()} == {
        ("2024-01-05", "T1"): (6.0, 1), ("2024-01-05", "T2"): (6.0, 1), ("2024-01-20", "T1"): (20.0, 2), ("2024-01-31", "T2"): (6.0, 1)}


def test_files_of_a_repeated_entry_are_gathered_once(spark, small_dir, plan):
    repeated = analytics.repeated_entries_across_files(spark, small_dir)
    assert "distinct" not in plan(repeated)
    assert [(r.task_details, r.n_files, r.n_rows, r.file_ids) for r in repeated.collect()] == [("Burn-in", 2, 2, [1, 2])]


def test_the_team_of_a_requestor_is_part_of_its_group(spark, small_dir, plan):
    assert "first(team" not in plan(analytics.requestor_label_variants(spark, small_dir))
